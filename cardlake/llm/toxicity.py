"""Rating texts as toxic by how well toxic and ordinary dictionaries compress them."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.frames import bucket_of, computed, quoted, table

# Labelled documents of either kind fitted, at most.
LABELLED = 1500
# Sizes of the trained dictionaries. Toxic texts too few to train on serve whole, and ordinary ones too.
ORDINARY_BYTES, TOXIC_BYTES = 32_000, 16_000
TEXT_PER_BYTE = 20
# Toxic texts are dealt over so many dictionaries: what only one of them holds came there by chance.
TOXIC_PARTS = 3
THRESHOLD = 0.5
# Fitted rows are half toxic, most corpora far less: a false alarm weighs more than a miss.
ORDINARY_WEIGHT = 2.0
# Every window ends in this text, which all dictionaries hold: zstandard searches no matches in the
# last bytes of its input, and stores inputs that don't shrink as they are.
_TAIL = bytes(range(33, 127))
_SHORTEST = 17
_LENGTHS, _SAVED = 8, 12
# Windows remembered per task, and their greatest length: most words come again and again.
_REMEMBERED, _REMEMBERED_BYTES = 200_000, 40


def _settings(content: bytes) -> zstandard.ZstdCompressionParameters:
    """Settings under which every place of the dictionary can be found."""
    places = max(len(content).bit_length(), 15)
    return zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=places + 1, hash_log=min(places, 17), chain_log=places,
        search_log=7, target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False)


class Dictionaries:
    """One ordinary and several toxic compression dictionaries."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        kinds = [(ordinary, ORDINARY_BYTES), *[(toxic[i::TOXIC_PARTS] or toxic, TOXIC_BYTES) for i in range(TOXIC_PARTS)]]
        if all(len(texts) > 7 and sum(map(len, texts)) >= TEXT_PER_BYTE * size for texts, size in kinds):
            self.contents = [zstandard.train_dictionary(size, texts, k=16, d=6).as_bytes() for texts, size in kinds]
        else:
            self.contents = [b" ".join(texts) for texts, _ in kinds]
        self.open()

    def open(self) -> None:
        self.compressors, self.known = [], {}
        for content in self.contents:
            own = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = _settings(content + _TAIL)
            own.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=own, compression_params=settings))

    def __getstate__(self) -> dict:
        return {"contents": self.contents}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.open()

    def _length(self, part: int, word: bytes) -> int:
        return len(self.compressors[part].compress(b" " + word + b" " + _TAIL))

    def _cell(self, word: bytes) -> int:
        """A window's length with the worst toxic dictionary, and what that saves against the ordinary one."""
        cell = self.known.get(word)
        if cell is None:
            ordinary, length, cell = self._length(0, word), 0, 0
            for part in range(1, len(self.compressors)):
                # Once a dictionary saves nothing, the others no longer count.
                if length < ordinary and ordinary > _SHORTEST + 2:
                    length = max(length, self._length(part, word))
            if length < ordinary and length:
                cell = min(max(length - _SHORTEST, 0), _LENGTHS - 1) * _SAVED + min(ordinary - length, _SAVED - 1)
            if len(word) <= _REMEMBERED_BYTES:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[word] = cell
        return cell

    def features(self, raws: list[bytes | None]) -> np.ndarray:
        """How many windows of each whole text compress to which lengths."""
        cells = np.zeros((len(raws), _LENGTHS * _SAVED))
        for i, raw in enumerate(raws):
            found = [self._cell(word) for word in (raw or b"").lower().split()]
            cells[i] = np.bincount(np.array(found, int), minlength=_LENGTHS * _SAVED)
        cells = cells.reshape(len(raws), _LENGTHS, _SAVED)
        saving = cells.sum(axis=1)[:, ::-1].cumsum(axis=1)[:, ::-1]
        windows = np.maximum(saving[:, :1], 1)
        return np.hstack([np.ones((len(raws), 1)), np.log1p(saving[:, 1:]), 10 * saving[:, 1:] / windows,
                          np.log1p(cells[:, :, 3:].reshape(len(raws), -1))])


class ToxicityModel:
    """Dictionaries, and the weights that turn their windows' lengths into a probability.

    Two thirds of the texts train the dictionaries. The weights are fitted on the
    others, which the dictionaries compress as they do unknown texts.
    """

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        # Copies teach nothing new.
        toxic, ordinary = [sorted({text.lower() for text in texts}) for texts in (toxic, ordinary)]
        fitted = [texts[::3] or texts for texts in (toxic, ordinary)]
        self.dictionaries = Dictionaries(*[[text for i, text in enumerate(texts) if i % 3] or texts for texts in (toxic, ordinary)])
        x = self.dictionaries.features(fitted[0] + fitted[1])
        y = np.repeat([1.0, 0.0], [len(texts) for texts in fitted])
        self.weights = np.zeros(x.shape[1])
        weight = np.where(y > 0, 1.0, ORDINARY_WEIGHT)
        for _ in range(30):
            p = self._probability(x)
            slope = (x.T * (weight * p * (1 - p))) @ x + 0.3 * np.eye(x.shape[1])
            self.weights += np.linalg.solve(slope, x.T @ (weight * (y - p)) - 0.3 * self.weights)

    def _probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

    def score(self, raws: list[bytes | None]) -> np.ndarray:
        return self._probability(self.dictionaries.features(raws))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", limit: int = LABELLED) -> ToxicityModel | None:
    """Learn from at most ``limit`` toxic and ``limit`` ordinary documents outside the held-out fifth.

    They are those with the smallest hash of their id, and are read whole. Rows with
    a null id, label or text are left out. Unless both kinds are there, there is no model.
    """
    with_text = (docs.filter(F.col(quoted(text_column)).isNotNull())
                 .select(F.col(quoted(id_column)).alias("id")).filter(bucket_of("id", 5) != 0).distinct())
    known = (labels.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(label_column)).alias("label"))
             .filter("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
             .join(with_text, "id"))
    chosen = [known.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(limit) for label in (1, 0)]
    rows = (docs.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
            .collect())
    kinds = [[r["text"].encode() for r in rows if r["label"] == label] for label in (1, 0)]
    return ToxicityModel(*kinds) if all(kinds) else None


def rate_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to each row: the higher, the likelier its text is toxic.

    Every word of a whole text is a window, compressed with all dictionaries. An
    empty or null text has the score of a text without windows. Without a model
    all scores are 0. A ``score`` column in the input is replaced, and repeated
    rows are rated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        own = shared.value
        return lambda texts: [own.score(texts).tolist() if own else [0.0] * len(texts)]

    return computed(docs, text_column, [T.StructField("score", T.DoubleType())], setup, keep, raw=True)


def toxicity_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = table(spark, source_dir, "documents")
    rated = rate_toxicity(docs, fit_toxicity(docs, table(spark, source_dir, "labels")), keep=["doc_id"])
    return rated.select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
