"""Formatting conversations as one prefix tree: turns that conversations share from the start are written once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import quoted, saved

OPENING, CLOSING = "### {}: ", "</turn>\n"
# Turns by which trees are put in depth-first order; deeper ones follow their ancestors, but may mix.
ORDERED_TURNS = 64
_ESCAPED = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l"}
# A role's colon would end it early.
_PLAIN = {escape: plain for plain, escape in _ESCAPES.items()} | {"\\c": ":"}
_WRITTEN = re.compile(r"\\[\\hlc]")


def escape(text: str) -> str:
    """The text without any string that marks a turn; ``unescape`` gives it back."""
    return _ESCAPED.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _WRITTEN.sub(lambda m: _PLAIN[m[0]], text)


def _by_conversation(df: DataFrame, *order) -> DataFrame:
    return df.repartition("conversation").sortWithinPartitions("conversation", *order)


def format_conversations(turns: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Return the prefix tree and the conversations' paths through it.

    ``turns`` has one row per turn: the id, ``turn``, ``role`` and ``text``. A null
    role or text counts as empty, null ids are one conversation, and turns with
    the same number follow by role and text. Other columns are ignored.

    The tree has one row per distinct beginning of conversations: ``node``,
    ``parent``, ``formatted``, ``start`` and ``end`` (its place in the stream of all
    nodes, written depth-first), ``position`` (position id of its first character:
    what comes before it in a conversation), and ``loss_start``, ``loss_end`` (the
    assistant's text within it, or nulls). A character attends to its own node up
    to itself and to the ``attention`` intervals of the path. Paths have one row
    per turn: ``conversation``, ``depth``, ``node`` and ``attention``, the stream's
    intervals that hold the conversation up to and with this turn.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, node, route, depth, position = None, b"", b"", 0, 0
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if depth == 0 or row["conversation"] != last:
                    last, node, route, depth, position = row["conversation"], b"", b"", 0, 0
                parent = node
                role, text = row["role"] or "", row["text"] or ""
                node = hashlib.blake2b(b"\0".join([parent, str(len(role)).encode(), role.encode(), text.encode()]), digest_size=16).digest()
                route += node[:8] if depth < ORDERED_TURNS else b""
                opening, own = OPENING.format(escape(role).replace(":", "\\c")), escape(text)
                formatted = opening + own + CLOSING
                loss = len(opening) if role == "assistant" else None
                made.append((last, depth, node, parent, route, position, formatted, loss, None if loss is None else loss + len(own)))
                depth += 1
                position += len(formatted)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), kinds)], names=names)

    names = ["conversation", "depth", "node", "parent", "route", "position", "formatted", "loss_start", "loss_end"]
    rows = turns.select(F.col(quoted(id_column)).cast("long").alias("conversation"), "turn", "role", "text")
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
    chained = saved(_by_conversation(rows, "turn", "role", "text").mapInArrow(
        chain, "conversation long, depth int, node binary, parent binary, route binary, position long, formatted string, "
               "loss_start int, loss_end int"), "turns")
    shared = chained.groupBy("node").agg(*[F.first(c).alias(c) for c in ("parent", "route", "depth", "position", "formatted", "loss_start", "loss_end")])
    ordered = saved(shared.repartitionByRange("route", "depth", "node").sortWithinPartitions("route", "depth", "node")
                    .withColumn("part", F.spark_partition_id()).mapInArrow(_offsets, "part int, start long, end long, " + _fields(shared)), "tree")
    # One row per partition: where each begins in the whole stream.
    lengths = sorted(ordered.groupBy("part").agg(F.max("end").alias("length")).collect())
    begins, total = [], 0
    for part, length in lengths:
        begins.append((part, total))
        total += length
    begin = turns.sparkSession.createDataFrame(begins, "part int, begin long")
    tree = (ordered.join(F.broadcast(begin), "part").withColumn("start", F.col("start") + F.col("begin"))
            .withColumn("end", F.col("end") + F.col("begin")).drop("part", "begin", "route"))
    tree = saved(tree, "tree-placed")
    walked = (chained.select("conversation", "depth", "node").join(tree.select("node", "start", "end"), "node"))
    paths = _by_conversation(walked, "depth").mapInArrow(
        _attention, "conversation long, depth int, node binary, attention array<struct<start:long,end:long>>")
    return tree, paths


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = 0
    for batch in batches:
        starts = [at]
        for text in batch.column("formatted").to_pylist():
            starts.append(starts[-1] + len(text))
        at = starts[-1]
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(starts[:-1], pa.int64()), pa.array(starts[1:], pa.int64()),
                                          *[batch.column(c) for c in names]], names=["part", "start", "end", *names])


def _attention(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of each path so far; neighbouring ones become one."""
    held: list[dict] = []
    for batch in batches:
        made = []
        for row in batch.to_pylist():
            held = held if row["depth"] else []
            if held and held[-1]["end"] == row["start"]:
                held = [*held[:-1], {"start": held[-1]["start"], "end": row["end"]}]
            else:
                held = [*held, {"start": row["start"], "end": row["end"]}]
            made.append(held)
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("depth"), batch.column("node"),
                                          pa.array(made, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                         names=["conversation", "depth", "node", "attention"])


def read_back(tree: DataFrame, paths: DataFrame) -> DataFrame:
    """Summaries of all conversations, read from the formatted output alone.

    Per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line end, text,
    line end of each turn), ``loss_chars`` and ``loss_sha256`` (the text under the loss
    mask), ``formatted_chars`` and ``n_intervals`` (pieces of the stream attended to).
    """
    pattern = re.compile(r"### (.*?): (.*)</turn>\n", re.S)

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def close() -> tuple:
            own, n, turns, chars, loss, length, intervals = state
            return own, n, turns.hexdigest(), chars, loss.hexdigest(), length, intervals

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_intervals"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if row["depth"] == 0:
                    if state:
                        made.append(close())
                    state = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                formatted = row["formatted"]
                role, text = map(unescape, pattern.fullmatch(formatted).groups())
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    masked = unescape(formatted[row["loss_start"]:row["loss_end"]])
                    state[3] += len(masked)
                    state[4].update(masked.encode())
                state[5] += len(formatted)
                state[6] = row["n_intervals"]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), kinds)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(close(), kinds)], names=names)

    read = paths.select("conversation", "depth", "node", F.size("attention").alias("n_intervals")).join(
        tree.select("node", "formatted", "loss_start", "loss_end"), "node")
    return _by_conversation(read, "depth").mapInArrow(
        summary, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_intervals long")
