"""Aligning the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.byte_pair import WORDS, Vocabulary, vocabulary_path
from cardlake.llm.frames import computed, saved, table

PIECES_REMEMBERED = 400_000
LONG_PIECE = 10_000
# A text is cut after letters, and before white space that starts with a space or a line end.
PIECES = regex.compile(r"(?s)(?=.)(?:[ \n]\s*+)?(?:[^\s\p{L}]|[^\S \n]\s*+)*+\p{L}*")


class Aligned(NamedTuple):
    """The token ids of one piece of text, and how many of each lie before every byte where tokens of both end."""

    ids_a: list[int]
    ids_b: list[int]
    ends: list[tuple[int, int]]

    def links(self) -> bytes:
        """Pairs of tokens that end together, packed. No token is empty, so each end has one."""
        return array("q", [self.ids_a[a - 1] << 32 | self.ids_b[b - 1] for a, b in self.ends]).tobytes()

    def groups(self) -> str:
        parts, last_a, last_b = [], 0, 0
        for a, b in self.ends:
            parts.append(f"{self.ids_a[last_a]}" if a == last_a + 1 else ",".join(map(str, self.ids_a[last_a:a])))
            parts.append(f"|{self.ids_b[last_b]};" if b == last_b + 1 else f"|{','.join(map(str, self.ids_b[last_b:b]))};")
            last_a, last_b = a, b
        return "".join(parts)[:-1]


class Aligner:
    """Encodes pieces of text by a byte-level and a sentence-piece vocabulary."""

    def __init__(self, file_a: str, file_b: bytes):
        vocabulary, self.b = Vocabulary(file_a), sentencepiece.SentencePieceProcessor(model_proto=file_b)
        ranks = {spelled: i for i, spelled in vocabulary.bytes_of.items() if i not in vocabulary.special.values()}
        self.merge = vocabulary.merge
        self.a = tiktoken.Encoding("texts", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.lengths = {i: len(spelled) for spelled, i in ranks.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelled = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        # Pieces are cut only where no token of the second vocabulary reaches over the cut.
        self.cuts = all(len(PIECES.findall(piece.replace("▁", " "))) == 1 and "\n" not in piece for i, piece in enumerate(pieces)
                        if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)))

    def align(self, pieces: list[str]) -> Iterator[Aligned | None]:
        """None stands for a piece that the second tokenizer changes. The first one never does."""
        encode, lengths, spelled = self.a.encode_ordinary, self.lengths, self.spelled
        # A line end is always a token of its own, which keeps the space that is added before it apart.
        for piece, (_, _, *ids_b) in zip(pieces, self.b.encode(["\n" + piece for piece in pieces], num_threads=1)):
            parts = [spelled[i] for i in ids_b]
            if b"".join(parts) != piece.encode():
                yield None
                continue
            # Very long white space overflows the encoder's own splitting.
            ids_a = encode(piece) if len(piece) < LONG_PIECE else [i for word in WORDS.findall(piece) for i in self.merge(word)]
            after_a = dict(zip(accumulate([lengths[i] for i in ids_a]), range(1, len(ids_a) + 1)))
            after_b = dict(zip(accumulate(map(len, parts)), range(1, len(ids_b) + 1)))
            yield Aligned(ids_a, ids_b, [(after_a[end], after_b[end]) for end in sorted(after_a.keys() & after_b.keys())])

    def pieces_of(self, text: str | None) -> list[str]:
        """Parts of a text, with a space before it, that both tokenizers treat alone."""
        return (PIECES.findall(" " + text) if self.cuts else [" " + text]) if text else []


@functools.lru_cache(maxsize=1)
def _aligner(file_a: str, file_b: bytes) -> Aligner:
    return Aligner(file_a, file_b)


def align_tokens(docs: DataFrame, file_a: str, file_b: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the aligned tokens of two tokenizers to each row.

    ``file_a`` is the JSON file of a byte-level tokenizer, which gets a space
    before the text, and ``file_b`` the model of a sentence-piece tokenizer,
    which adds one itself. New columns, replacing any of the same name:

    - ``n_a``, ``n_b``, ``n_groups``: tokens of each, and groups of them that cover the same bytes;
    - ``groups``: their ids as ``a1,a2|b1;a3|b2,b3``;
    - ``links``: pairs of tokens that end at the same byte, as ``a * 2**32 + b``.

    Special strings inside a text are plain text. A null or empty text has no
    tokens, and neither has one that its tokens don't spell exactly: zeros and
    empty groups and links. Repeated rows are aligned one by one.
    """
    with open(file_a, encoding="utf-8") as a, open(file_b, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def setup():
        aligner, known = _aligner(*shared.value), {}

        def compute(texts: list) -> zip:
            cut, made = [aligner.pieces_of(text) for text in texts], []
            if len(known) > PIECES_REMEMBERED:
                known.clear()
            new = list({piece for pieces in cut for piece in pieces} - known.keys())
            known.update((piece, aligned and (len(aligned.ids_a), len(aligned.ids_b), aligned.links(), aligned.groups()))
                         for piece, aligned in zip(new, aligner.align(new)))
            for pieces in cut:
                found = list(map(known.__getitem__, pieces))
                if not found or None in found:
                    made.append((0, 0, 0, "", []))
                else:
                    n_a, n_b, links, groups = zip(*found)
                    joined = np.frombuffer(b"".join(links), np.int64)
                    made.append((sum(n_a), sum(n_b), len(joined), ";".join(groups), joined))
            return zip(*made)
        return compute

    return computed(docs, text_column, [*[T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")],
                                        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))], setup, keep)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often two tokens end together, and whether the second one does so with no other more often.

    If two tokens end together, the shorter one's bytes end the longer one's. So
    the vocabularies bound the number of pairs, however large the corpus is.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    own = Window.partitionBy(F.col("link").bitwiseAND(2**32 - 1))
    return counted.withColumn("best", F.col("n") == F.max("n").over(own))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair of ids counts as often as the links of all rows hold it. ``count_sum``
    adds up the counts of a row's links, and ``n_best`` tells how many of them
    have the highest count of their second id, ties included. ``aligned`` is read
    twice, so pass a written table.
    """
    pairs = count_links(aligned).orderBy("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(pairs[c].to_numpy() for c in ("link", "n", "best")))

    def setup():
        keys, counts, best = shared.value

        def compute(rows: list) -> zip:
            at = [np.searchsorted(keys, np.array(links, np.int64)) for links in rows]
            return zip(*[(len(i), int(best[i].sum()), int(counts[i].sum())) for i in at])
        return compute

    new = [T.StructField(n, T.LongType()) for n in ("n_links", "n_best", "count_sum")]
    return computed(aligned, "links", new, setup, [c for c in aligned.columns if c != "links"])


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of all ``documents`` under two public vocabularies, with a digest of the groups."""
    aligned = align_tokens(table(spark, source_dir, "documents"), vocabulary_path(), vocabulary_path("piece_bpe_32k.model"), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(saved(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned"))
