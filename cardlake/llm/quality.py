"""Rating text quality by the labels of the most similar labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.frames import bucket_of, computed, quoted, table

# Labelled documents fitted and compared with, at most.
LABELLED = 3000
DIMENSIONS = 32
# Similarities count with this power, so close neighbours outweigh the many others.
SHARPNESS = 24
THRESHOLD = 0.3

# Terms are runs of three symbol classes. Letters fall into few classes, so terms
# describe how a text is written, in any language, more than what it is about.
_CLASS = np.zeros(256, np.int64)
for _i, _group in enumerate((b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOU", b"BCDFGHJKLMNPQRSTVWXYZ", b"0123456789", b" ", b"\t\r\n",
                             b".", b",;:", b"!?", b"'\"()-", b"|", b"#$%&*+=<>@\\^_`~{}[]/"), start=1):
    _CLASS[list(_group)] = _i
_CLASS[128:] = 14
_CLASS[192:] = 15
_TERMS = 16**3
# Further terms: how often words repeat, and how long the text is.
_EXTRA = 24


def terms(raw: bytes | None) -> np.ndarray:
    """Logarithmic term counts of a whole text, scaled to its length."""
    raw = raw or b""
    kind = _CLASS[np.frombuffer(raw, np.uint8)]
    counts = np.bincount(kind[:-2] * 256 + kind[1:-1] * 16 + kind[2:], minlength=_TERMS) if len(raw) > 2 else np.zeros(_TERMS)
    out = np.zeros(_TERMS + _EXTRA, np.float32)
    out[:_TERMS] = np.log1p(1000 * counts / max(len(raw), 1))
    words = raw.split()
    if words:
        pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
        next_same = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        out[_TERMS + int(9.99 * (1 - pairs))] = 8
        out[_TERMS + 10 + int(4.99 * min(1, 2 * next_same))] = 8
    out[_TERMS + 15 + min(8, len(words).bit_length() // 2)] = 4
    return out


class Neighbours:
    """Latent vectors of labelled documents and their labels."""

    def __init__(self, counts: np.ndarray, labels: list[int]):
        self.weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + np.float32(0.5)
        # In place: the driver holds the matrix once.
        counts *= self.weights
        self.mean = counts.mean(0)
        counts -= self.mean
        # The leading directions by repeated multiplication of a few random ones.
        found = np.random.default_rng(0).normal(size=(counts.shape[1], DIMENSIONS + 8)).astype(np.float32)
        for _ in range(12):
            found = np.linalg.qr(counts.T @ (counts @ found))[0]
        seen = counts @ found
        values, turn = np.linalg.eigh(seen.T @ seen)
        lead = [i for i in np.argsort(-values)[:DIMENSIONS] if values[i] > 1e-5 * values.max()]
        self.axes = found @ turn[:, lead]
        self.labels = np.array(labels, np.float32)
        self.vectors = self._directions(counts @ self.axes)

    def place(self, counts: np.ndarray) -> np.ndarray:
        return self._directions((counts * self.weights - self.mean) @ self.axes)

    @staticmethod
    def _directions(latent: np.ndarray) -> np.ndarray:
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, raws: list[bytes | None]) -> np.ndarray:
        """Share of label 1 among all labelled documents, weighted by cosine similarity."""
        near = self.place(np.stack([terms(x) for x in raws])) @ self.vectors.T
        votes = np.maximum(near, 0) ** SHARPNESS + 1e-12
        return np.clip((votes @ self.labels) / votes.sum(1), 0, 1).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", limit: int = LABELLED) -> Neighbours | None:
    """Learn from at most ``limit`` labelled documents outside the held-out fifth.

    They are those with the smallest hash of their id, the same at every run.
    Rows with a null id or label are left out. Without labelled rows there is no model.
    """
    known = (labels.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(label_column)).alias("label"))
             .filter(F.col("label").isNotNull() & F.col("id").isNotNull() & (bucket_of("id", 5) != 0))
             .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(limit))
    own = (docs.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text"))
           .join(F.broadcast(known), "id"))
    # Only term counts of a fixed size leave the executors, however long the texts.
    rows = (computed(own, "text", [T.StructField("terms", T.BinaryType())], lambda: lambda texts: [[terms(x).astype(np.float16).tobytes() for x in texts]],
                     ["id", "label"], raw=True).groupBy("id", "label").agg(F.min("terms").alias("terms")).orderBy("id").collect())
    if not rows:
        return None
    counts = np.empty((len(rows), _TERMS + _EXTRA), np.float32)
    for i, row in enumerate(rows):
        counts[i] = np.frombuffer(row["terms"], np.float16)
    return Neighbours(counts, [r["label"] for r in rows])


def rate_quality(docs: DataFrame, model: Neighbours | None, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to each row: the higher, the likelier its text is good.

    Every text is compared with all labelled vectors. An empty or null text is
    rated like any other; without a model all scores are 1, so nothing is
    rejected unseen. A ``score`` column in the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        own = shared.value
        return lambda texts: [own.score(texts).tolist() if own else [1.0] * len(texts)]

    return computed(docs, text_column, [T.StructField("score", T.DoubleType())], setup, keep, raw=True)


def rated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = table(spark, source_dir, "documents")
    rated = rate_quality(docs, fit_quality(docs, table(spark, source_dir, "labels")), keep=["doc_id"])
    return rated.select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
