"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.components import connected_components
from cardlake.llm.frames import computed, quoted, saved, table
from cardlake.llm.places import at_places, placed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Shingle hashes kept per document, the smallest ones.
SKETCH = 32
# Least share of retained values that two similar documents have in common. At a
# similarity of 0.75 a pair falls below it about once in a million.
LEAST_SHARED = 0.34
# Documents compared in one task at a time.
BLOCK = 256
WORDS_REMEMBERED = 300_000

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(raw: bytes | None, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Letters A-Z are lower-cased and words end at ASCII white space. Fewer than
    five words make one shingle; no words make an empty set.
    """
    words = (raw or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        mixed += h[i:len(h) - width + 1 + i] * _MIX[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _MIX[4])


def _describe():
    hashes = _WordHashes()

    def compute(texts: list) -> tuple[list, list, list]:
        sets = [shingle_set(x, hashes) for x in texts]
        # An empty set is like no other, so it gets a signature of its own.
        return ([len(s) for s in sets],
                [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else os.urandom(16) for s in sets],
                [s[:SKETCH].view(np.int64) for s in sets])
    return compute


def _whole_sets():
    hashes = _WordHashes()

    def compute(texts: list) -> tuple[list, list]:
        sets = [shingle_set(x, hashes).tobytes() for x in texts]
        return [xxhash.xxh3_128_digest(s) for s in sets], sets
    return compute


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over such links) and ``kept`` (whether that is its own).
    A null or empty text links with nothing. Repeated ids are separate documents
    that share their id; a null id is ignored when the smallest is chosen, and a
    group of null ids has a null component and is kept. Other columns are ignored.

    Documents with equal sets count as one. Its retained hashes go into inverted
    lists. Only lists of a document's rarest values are followed, so many that a
    pair missing in all of them shares too little to be similar: a passage that
    many documents quote brings none of them together. Lists are compared in
    blocks of bounded size, where sketches rule pairs out and whole sets confirm
    the rest; each block reports only links that join something new.
    """
    member = F.col("id")
    rows = placed(docs.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text")))
    sets = saved(computed(rows, "text", [
        T.StructField("n_shingles", T.LongType()), T.StructField("signature", T.BinaryType()),
        T.StructField("sketch", T.ArrayType(T.LongType()))], _describe, ["id", "place"], raw=True), "shingles")
    candidates = saved(_candidates(sets), "candidates")
    # One text for each set is read again.
    first = (sets.withColumn("node", F.xxhash64("signature")).join(candidates.select("node").distinct(), "node", "left_semi")
             .groupBy("signature").agg(F.min("place").alias("place")).select("place"))
    whole = computed(at_places(rows, first), "text", [T.StructField("signature", T.BinaryType()),
                                                      T.StructField("shingles", T.BinaryType())], _whole_sets, [], raw=True)
    groups = connected_components(_links(candidates, whole))
    labelled = (sets.select(member, "n_shingles", "signature")
                .join(groups.withColumnRenamed("node", "signature"), "signature", "left")
                .withColumn("component", F.coalesce("component", "signature")))
    smallest = labelled.groupBy("component").agg(F.min(member).alias("component_id"))
    return labelled.join(smallest, "component").select(
        member.alias(id_column), "n_shingles", "component_id", member.eqNullSafe(F.col("component_id")).alias("kept"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Sets that may be similar, as ``node, pivot, block, blocks``.

    Two sets that share one of their rarest retained values share that value's
    pivot, the smallest set in its list.
    """
    distinct = (sets.filter("n_shingles > 0").groupBy("signature").agg(F.first("sketch").alias("sketch"))
                .select(F.xxhash64("signature").alias("node"), F.size("sketch").cast("byte").alias("size"),
                        F.explode("sketch").alias("value")))
    lists = distinct.groupBy("value").agg(F.count("*").alias("length"), F.min("node").alias("pivot")).filter("length > 1")
    needed = F.ceil(F.col("size") * LEAST_SHARED)
    shared = (distinct.join(lists, "value").groupBy("node", "size")
              .agg(F.sort_array(F.collect_list(F.struct("length", "value", "pivot"))).alias("lists"))
              .filter(F.size("lists") >= needed)
              .select("node", F.explode(F.array_distinct(F.expr(
                  f"slice(lists.pivot, 1, cast(size(lists) - ceil(size * {LEAST_SHARED}) + 1 as int))"))).alias("pivot")))
    members = saved(shared, "pivots")
    sizes = members.groupBy("pivot").agg(F.count("*").alias("members")).filter("members > 1")
    return members.join(sizes, "pivot").select(
        "node", "pivot", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))


def _links(candidates: DataFrame, whole: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` between set signatures, enough to connect all similar sets."""
    whole = whole.withColumn("node", F.xxhash64("signature"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    dealt = (candidates.join(whole, "node").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "signature", "shingles"))
    return dealt.groupBy("pivot", "low", "high").applyInArrow(_compare, "a binary, b binary")


def _compare(group: pa.Table) -> pa.Table:
    signatures, at = np.unique(np.array(group["signature"].to_pylist(), dtype="S16").view("V16"), return_index=True)
    blobs, blocks = group["shingles"], np.asarray(group["block"])[at]
    sets = [np.frombuffer(blobs[int(i)].as_py(), np.uint64) for i in at]
    keys = [group["signature"][int(i)].as_py() for i in at]
    mixed = group["low"][0] != group["high"][0]
    found = similar_pairs(sets, blocks if mixed else None)
    return pa.table({"a": pa.array([keys[i] for i, _ in found], pa.binary()),
                     "b": pa.array([keys[j] for _, j in found], pa.binary())})


def similar_pairs(sets: list[np.ndarray], sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Similar pairs of sets that join groups not yet joined; with ``sides``, pairs across sides only."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    none = np.uint64(2**64 - 1)
    sketch = np.full((len(sets), SKETCH), none)
    for i, s in enumerate(sets):
        sketch[i, :min(SKETCH, len(s))] = s[:SKETCH]
    values, column = np.unique(sketch, return_inverse=True)
    inverted = np.zeros((len(sets), len(values)), np.float32)
    inverted[np.arange(len(sets))[:, None], column.reshape(sketch.shape)] = 1
    inverted[:, values == none] = 0
    near = np.triu(inverted @ inverted.T > 0, 1)
    near &= 100 * np.minimum.outer(sizes, sizes) >= SIMILARITY_PERCENT * np.maximum.outer(sizes, sizes)
    if sides is not None:
        near &= sides[:, None] != sides[None, :]
    first, second = np.nonzero(near)
    estimate = np.concatenate([_estimate(sketch[first[i:i + 4096]], sketch[second[i:i + 4096]], none)
                               for i in range(0, len(first), 4096)] or [np.empty(0)])
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for k in np.argsort(-estimate, kind="stable"):
        if estimate[k] < LEAST_SHARED:
            break
        i, j = int(first[k]), int(second[k])
        if (a := top(i)) != (b := top(j)) and _similar(sets[i], sets[j]):
            root[a] = b
            links.append((i, j))
    return links


def _estimate(a: np.ndarray, b: np.ndarray, none: np.uint64) -> np.ndarray:
    """Share of common values among the smallest ones of each pair's united sketches."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = both[:, 1:] == both[:, :-1]
    rank = np.cumsum(np.concatenate([np.ones((len(both), 1), bool), ~again], axis=1), axis=1)
    counted = (rank <= SKETCH) & (both != none)
    return (again & counted[:, 1:]).sum(1) / np.maximum(np.where(counted, rank, 0).max(1), 1)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return near_duplicates(table(spark, source_dir, "documents"))
