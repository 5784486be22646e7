"""Aligned tokens against the two tokenizers' own ids."""

import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cardlake.llm import token_links
from cardlake.llm.byte_pair import vocabulary_path

PIECES = vocabulary_path("piece_bpe_32k.model")


def plain_alignment(texts):
    """Groups and links of whole texts, token by token."""
    a, b = Tokenizer.from_file(vocabulary_path()), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    for text in texts:
        if not text or "▁" in text:
            yield [], "", []
            continue
        encoded, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        ends_a, at, last_a, last_b, groups, links = {}, 0, 0, 0, [], []
        for i, token in enumerate(encoded.ids, 1):
            # A byte-level token is written with one character for each byte.
            at += len(a.id_to_token(token))
            ends_a[at] = i
        at = 0
        for j, token in enumerate(ids_b, 1):
            at += 1 if b.is_byte(token) else len(b.id_to_piece(token).replace("▁", " ").encode())
            if i := ends_a.get(at):
                groups.append(f"{','.join(map(str, encoded.ids[last_a:i]))}|{','.join(map(str, ids_b[last_b:j]))}")
                links.append((encoded.ids[i - 1], token))
                last_a, last_b = i, j
        yield (encoded.ids, ids_b), ";".join(groups), links


def test_alignment_equals_whole_texts(spark):
    rng = random.Random(7)
    parts = ["word", "Ünder", "don't", "'s", "'", "x²", "²", "5", "2024", ".", ",", "();", "\r", "\n", "\r\n", " ", " ", " ", "  ", "\t", "　", "\xa0",
             "日本", "🙂", "é", "<0x41>", "<|endoftext|>", "</s>", "_", "{\r", "\x00"]
    texts = [None, "", " ", "a ▁ b", " " * 20_000, "\n" * 20_000 + "x", *["".join(rng.choice(parts) for _ in range(40)) for _ in range(400)]]
    texts += texts[6:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "links long, text string").selectExpr("links as row", "text", "'x' as links")
    aligned = token_links.align_tokens(docs, vocabulary_path(), PIECES, keep=["row", "links"])
    wanted = list(plain_alignment(texts))
    counts = Counter(link for *_, links in wanted for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rated = {r.row: r for r in token_links.rate_links(aligned).collect()}
    for i, (ids, groups, links) in enumerate(wanted):
        r = rated[i]
        assert r.groups == groups, repr(texts[i])
        assert (r.n_a, r.n_b) == ((len(ids[0]), len(ids[1])) if ids else (0, 0))
        assert (r.n_groups, r.n_links, r.count_sum) == (len(links), len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)


def test_empty_table(spark):
    aligned = token_links.align_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path(), PIECES)
    assert token_links.rate_links(aligned).count() == 0
