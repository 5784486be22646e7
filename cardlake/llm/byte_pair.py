"""Encoding texts to byte-pair token ids and decoding them again."""

from __future__ import annotations

import functools
import json
import os
import tempfile
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.frames import computed, quoted, table
from cardlake.llm.lexicon import Lexicon, compile_lexicon

# How byte-level byte-pair vocabularies cut texts into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word is frequent if it makes up at least this share of a task's words, so the
# lexicon has at most 1/FREQUENT entries a task and never misses a word that is
# frequent over all texts.
FREQUENT = 1 / 20_000
LEXICON_ENTRIES = 40_000
PIECES_REMEMBERED = 200_000
# A space next to other white space or at the end of a text: words are then cut by the whole run.
_SPACES = regex.compile(r" (?:\s|$)|\s ")


def _byte_characters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """A byte-level vocabulary file: its merges, token bytes and special strings."""

    def __init__(self, file_text: str):
        content = json.loads(file_text)
        to_byte = _byte_characters()
        names = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of = {i: bytes(to_byte[c] for c in name) for name, i in names.items() if name not in self.special}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        ranks = {value: i for i, value in self.bytes_of.items() if i not in self.special.values()}
        merged = [ranks[b"".join(bytes(to_byte[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))]
                  for pair in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        # Every text given to it is one word.
        self._merges = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.splitter = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, merged pair by pair in the vocabulary's order."""
        return self._merges.encode_ordinary(word)

    def cut(self, text: str) -> list[str]:
        """Words of a text; special strings stay whole."""
        if self.splitter is None or not self.splitter.search(text):
            return WORDS.findall(text)
        words, start = [], 0
        for match in self.splitter.finditer(text):
            words += [*WORDS.findall(text[start:match.start()]), match[0]]
            start = match.end()
        return words + WORDS.findall(text[start:])


@functools.lru_cache(maxsize=1)
def _vocabulary(file_text: str) -> Vocabulary:
    return Vocabulary(file_text)


class _WordIds(dict):
    """Packed ids of text pieces, each with its leading space.

    Pieces seen lately are remembered. The words of a new one come from the
    lexicon or are merged anew.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self.older = vocabulary, lexicon, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(piece)
        if value is None:
            value = self.pack(" " + piece)
        self[piece] = value
        return value

    def pack(self, text: str) -> bytes:
        special, ids = self.vocabulary.special, []
        for word in self.vocabulary.cut(text):
            ids += [special[word]] if word in special else self.lexicon.get(word.encode()) or self.vocabulary.merge(word)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a text, cut at single spaces where every cut is one between words."""
        if _SPACES.search(text) or self.vocabulary.splitter and self.vocabulary.splitter.search(text):
            return self.pack(text)
        first, *rest = text.split(" ")
        return self.pack(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def _word_ids(file_text: str, lexicon_path: str) -> _WordIds:
    return _WordIds(_vocabulary(file_text), Lexicon(lexicon_path))


def frequent_words(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Words between white space that are frequent in the texts, at most LEXICON_ENTRIES of them, most frequent first.

    All texts are counted. Each task reports the words that make up at least
    FREQUENT of its own; a word that frequent over all texts is so in some task.
    """
    def count(batches):
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").split()
                total += len(words)
                seen.update(words)
                if len(seen) > 4 * PIECES_REMEMBERED:
                    # A frequent word keeps nearly all of its count: rare ones go.
                    seen = Counter({w: n for w, n in seen.items() if n > total * FREQUENT / 4})
        found = [(w, n) for w, n in seen.items() if n >= total * FREQUENT]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                          pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    counted = docs.select(quoted(text_column)).mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(LEXICON_ENTRIES)
    return [row["word"] for row in top.collect()]


def encode(docs: DataFrame, vocabulary_file: str, text_column: str = "text", keep: list[str] | None = None,
           decode: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and, with ``decode``, ``decoded`` to each row.

    ``vocabulary_file`` is the JSON file of a byte-level byte-pair tokenizer.
    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers;
    ``decoded`` is the text read back from them. Special strings inside a text
    become their special token. A null or empty text has no tokens and decodes
    to the empty text. Columns of those names in the input are replaced.

    Frequent words and their ids are compiled into a minimal automaton that the
    session hands to every executor as a file; other words are merged exactly.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = _vocabulary(content)
    words = {word for piece in frequent_words(docs, text_column) for word in WORDS.findall(" " + piece)}
    entries = {word.encode(): vocabulary.merge(word) for word in words}
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    # Spark serves the file from here to executors, also to later ones, and clears the folder at its end.
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    compile_lexicon(entries, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    shared = spark.sparkContext.broadcast(content)

    def setup():
        word_ids = _word_ids(shared.value, SparkFiles.get(name))
        own = word_ids.vocabulary
        bytes_of = own.bytes_of

        def compute(texts: list) -> tuple:
            packed = [word_ids.encode(text or "") for text in texts]
            if not decode:
                return [len(ids) // 4 for ids in packed], packed
            decoded = [b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                       for ids in packed]
            return [len(ids) // 4 for ids in packed], packed, decoded
        return compute

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return computed(docs, text_column, fields if decode else fields[:2], setup, keep)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all ``documents`` with digests of their ids and of the decoded texts."""
    encoded = encode(table(spark, source_dir, "documents"), vocabulary_path(), keep=["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))
