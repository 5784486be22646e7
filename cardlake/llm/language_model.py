"""Log-likelihood of texts under a subword unigram model summed over all segmentations."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.frames import ROWS_AT_ONCE, bucket_of, quoted, saved, table

# The most frequent words, so many, are common. Each other word makes up less than 1/COMMON of all.
COMMON = 60_000
SMOOTHING = 0.1
FITTING_ROUNDS = 1
WORDS_COUNTED = 200_000


class Lattice:
    """Piece probabilities (natural logs) and sums over all ways to cut a word into pieces.

    Words may come in any order. In sorted order each one goes on from the sums of
    the letters that it shares with the one before.
    """

    def __init__(self, logs: dict[bytes, float], end: float):
        self.logs, self.end, self.longest = logs, end, max(map(len, logs))

    def log_probabilities(self, words: Iterable[bytes]) -> Iterator[float]:
        """Log of the summed probability of all segmentations of each word."""
        last, sums = b"", [0.0]
        for word in words:
            text = b" " + word
            del sums[_common(last, text) + 1:]
            for end in range(len(sums), len(text) + 1):
                top, terms = self._ways(text, end, sums)
                sums.append(top + math.log(sum([weight for weight, _ in terms])))
            yield sums[-1]
            last = text

    def expected_pieces(self, counted: Iterable[tuple[bytes, int]]) -> dict[bytes, float]:
        """How often each piece is expected in words that occur so many times."""
        found: dict[bytes, float] = {}
        last, sums, ways = b"", [0.0], [[]]
        # Expected number of boundaries at each place, over all words that start with these letters.
        through = [0.0]

        def leave(places: int) -> None:
            for end in range(len(through) - 1, places, -1):
                _, boundaries, terms = sums.pop(), through.pop(), ways.pop()
                if boundaries < 1e-6:
                    continue
                boundaries /= sum([weight for weight, _ in terms])
                for weight, start in terms:
                    through[start] += boundaries * weight
                    piece = last[start:end]
                    found[piece] = found.get(piece, 0.0) + boundaries * weight

        for word, count in counted:
            text = b" " + word
            leave(_common(last, text))
            for end in range(len(sums), len(text) + 1):
                top, terms = self._ways(text, end, sums)
                sums.append(top + math.log(sum([weight for weight, _ in terms])))
                ways.append(terms)
                through.append(0.0)
            through[-1] += count
            last = text
        leave(0)
        return found

    def _ways(self, text: bytes, end: int, sums: list[float]) -> tuple[float, list[tuple[float, int]]]:
        """The last pieces that can end here: log of the likeliest way, and each one's weight against it and start."""
        logs, longest, exp = self.logs, self.longest, math.exp
        terms = [(sums[start] + logs[piece], start) for start in range(end - longest if end > longest else 0, end)
                 if (piece := text[start:end]) in logs]
        top = max(terms)[0]
        return top, [(exp(term - top), start) for term, start in terms]


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def starting_lattice(model_file: str) -> Lattice:
    """The pieces of an existing vocabulary; a better score in the file means a likelier piece.

    Single bytes stand for what no piece covers, so every text has a probability.
    """
    own = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(own.get_score(i), own.id_to_piece(i).replace("▁", " ").encode()) for i in range(own.get_piece_size())
              if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
    # A space marks the start of a word, so pieces with one elsewhere never match.
    pieces = [piece for _, piece in sorted(pieces, key=lambda p: (-p[0], p[1])) if b" " not in piece[1:]]
    weights = {piece: 1 / (rank + 10) for rank, piece in enumerate(pieces)}
    for byte in range(256):
        weights.setdefault(bytes([byte]), 1 / len(pieces))
    return normalized(weights)


def normalized(weights: dict[bytes, float], ends: float = 1.0) -> Lattice:
    """Weights of pieces and of text ends as probabilities that add up to one."""
    total = math.log(sum(weights.values()) + ends)
    return Lattice({piece: math.log(w) - total for piece, w in weights.items()}, math.log(ends) - total)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text_column: str, training: str) -> DataFrame:
    """``word, trained, n``: occurrences of each word in training texts and in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, held = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(trained.keys() | held.keys())
            made = [pa.array(words, pa.binary()), pa.array([trained[w] for w in words], pa.int64()),
                    pa.array([trained[w] + held[w] for w in words], pa.int64())]
            trained.clear(), held.clear()
            return pa.RecordBatch.from_arrays(made, names=["word", "trained", "n"])

        for batch in batches:
            for text, train in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                (trained if train.as_py() else held).update(_words(text.as_py()))
                if len(trained) + len(held) > WORDS_COUNTED:
                    yield flush()
        yield flush()

    rows = docs.select(F.col(quoted(text_column)), F.expr(training))
    return rows.mapInArrow(count, "word binary, trained long, n long").groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n"))


def _refit(words: DataFrame, lattice: Lattice, ends: int) -> Lattice:
    """One step of expectation-maximization over every training word."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value.expected_pieces(
            pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.float64())],
                                         names=["piece", "n"])

    counted = words.filter("trained > 0").select("word", "trained").mapInArrow(expect, "piece binary, n double")
    # One row for each piece of the given vocabulary at most.
    found = {bytes(r["piece"]): r["n"] for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    return normalized({piece: found.get(piece, 0.0) + SMOOTHING for piece in lattice.logs}, ends)


def score_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text by a subword model and by a plain word model learned from the same texts.

    Words are lower-cased (A-Z) and end at ASCII white space; each text closes
    with an end token. Texts whose id has a crc32 divisible by 10 are held out of
    training. Returns one row per text: the id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (word
    model) and ``score``, both log10 probabilities. A null or empty text is just
    its end token. Repeated ids are separate texts; other columns are ignored.

    The subword model gives each word the summed probability of all its
    segmentations into pieces of ``model_file``, so a text's probability sums over
    all of its segmentations. Piece probabilities start from the vocabulary's own
    scores and are fitted to the training words. Each distinct word is scored
    once. Common words, a fixed number, go to every task; the others are joined,
    and none of them is frequent enough to fill a task.
    """
    spark = docs.sparkSession
    training = "crc32(coalesce(cast(`{}` as string), '')) % 10 != 0".format(id_column.replace("`", "``"))
    # Sorted, as the lattice reuses the sums of common word starts.
    counts = saved(count_words(docs, text_column, training).sortWithinPartitions("word"), "word-counts")
    ends = docs.agg(F.count_if(F.expr(training)).alias("trained"), F.count("*").alias("n")).first()
    totals = counts.agg(F.sum("trained").alias("trained"), F.sum("n").alias("n"), F.count_if(F.col("trained") > 0).alias("distinct")).first()
    tokens = (totals["trained"] or 0) + ends["trained"]
    distinct = totals["distinct"] + (ends["trained"] > 0)
    lattice = starting_lattice(model_file)
    for _ in range(FITTING_ROUNDS):
        lattice = _refit(counts, lattice, ends["trained"] + 1)
    shared = spark.sparkContext.broadcast(lattice)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            logs = [log / math.log(10) for log in own.log_probabilities(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.float64())], names=["word", "trained", "n", "log"])

    words = saved(counts.mapInArrow(rate, "word binary, trained long, n long, log double"), "words")
    common = {bytes(r["word"]): (r["trained"], r["log"]) for r in words.orderBy(F.desc("n"), "word").limit(COMMON).collect()}
    share = spark.sparkContext.broadcast(common)
    unseen = tokens + SMOOTHING * (distinct + 1)

    def base(count: int) -> float:
        return math.log10((count + SMOOTHING) / unseen)

    end_known, end_base = int(ends["trained"] > 0), base(ends["trained"])
    end_log = lattice.end / math.log(10)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: (int(n > 0), base(n), log) for word, (n, log) in share.value.items()}
        names = ["row", "n_tokens", "n_known", "base_score", "score", "rare"]
        kind = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part, sums, rare = batch.slice(start, ROWS_AT_ONCE), [], []
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    seen, plain, log, others = end_known, end_base, end_log, []
                    found = Counter(_words(text))
                    for word, times in found.items():
                        own = known.get(word)
                        if own is None:
                            others.append({"word": word, "times": times})
                        else:
                            seen += times * own[0]
                            plain += times * own[1]
                            log += times * own[2]
                    sums.append((found.total() + 1, seen, plain, log))
                    rare.append(others)
                columns = [pa.array(c) for c in zip(*sums)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(rare, kind), part.column(2)], names=[*names, "id"])

    # Numbered once and written, so the numbers stay.
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(quoted(text_column)).alias("text"), F.col(quoted(id_column)).alias("id"))
    kind = source.schema["id"].dataType.simpleString()
    rows = saved(source.mapInArrow(add, "row long, n_tokens long, n_known long, base_score double, score double, "
                                        f"rare array<struct<word:binary,times:long>>, id {kind}"), "scored")
    rare = (rows.select("row", F.inline("rare")).join(words.select("word", "trained", "log"), "word")
            .groupBy("row").agg(F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("known"),
                                F.sum(F.col("times") * F.log10((F.col("trained") + SMOOTHING) / unseen)).alias("plain"),
                                F.sum(F.col("times") * F.col("log")).alias("lattice")))
    zero = F.lit(0)
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), (bucket_of("id", 10) == 0).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("plain", zero)).alias("base_score"), (F.col("score") + F.coalesce("lattice", zero)).alias("score"))


def likelihood_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of all ``documents``, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return score_texts(table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
