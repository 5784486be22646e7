"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one vector kept per group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.frames import quoted, saved, table

COSINE = 0.98
# Cells a label is cut into: one for every CELL vectors, at most MOST_CELLS.
CELL = 2000
MOST_CELLS = 256
# Vectors that the centres of one label are fitted on, at most.
FITTED = 4000
ROUNDS = 5
BLOCK = 1000


def spherical_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit centres of ``count`` cells: each is the direction of its vectors' sum."""
    centres = vectors[:count].copy()
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 1e-9] = sums[length > 1e-9] / length[length > 1e-9, None]
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each vector, and all cells that may hold a partner of it.

    A partner is at most sqrt(2 - 2 * COSINE) away. It lies in another cell only if
    the plane halfway between both centres is that near.
    """
    near = vectors @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centres[home][:, None, :] - centres[None, :, :], axis=2)
    reach = np.sqrt(2 - 2 * COSINE) + 1e-9
    return home, near[np.arange(len(vectors)), home][:, None] - near <= reach * apart + 1e-12


def _unit(lists: list) -> np.ndarray:
    x = np.array(lists, np.float64)
    # Squares of very large or small numbers would overflow or vanish.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is COSINE or more, and group them.

    Returns one row per vector: its id, ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id reachable, its own included) and ``kept``.
    Vectors that are null, zero, empty or hold null or non-finite numbers, and
    those without a label, link with nothing; so do vectors of different lengths.
    Repeated ids are separate vectors. Other columns are ignored.

    Centres are fitted per label on a bounded sample; every vector is then
    assigned. It is compared with its own cell and with each cell that may hold
    a partner, so no link is lost. Large cells are compared in blocks.
    """
    values = F.transform(F.col(quoted(vector_column)), lambda v: v.cast("double"))
    usable = F.coalesce((F.size(values) > 0) & ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
                        & F.exists(values, lambda v: v != 0) & F.col(quoted(label_column)).isNotNull(), F.lit(False))
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("node"), F.col(quoted(id_column)).alias("id"),
                                F.when(usable, F.struct(F.col(quoted(label_column)).alias("label"), F.size(values).alias("size"))).alias("key"),
                                F.when(usable, values).alias("vector")), "vectors")
    usable_rows = rows.filter("key is not null").select("node", "key", "vector")
    sizes = usable_rows.groupBy("key").agg(F.count("*").alias("n"))
    dealt = saved(_dealt(usable_rows, _centres(usable_rows, sizes)), "cells")
    members = dealt.groupBy("key", "cell").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    pairs = (dealt.join(members, ["key", "cell"]).withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "home", "node", "vector"))
    found = saved(pairs.groupBy("key", "cell", "low", "high").applyInArrow(_compare, "node long, links long, joined long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.filter("joined is not null").select(F.col("node").alias("a"), F.col("joined").alias("b")))
    labelled = (rows.select("node", "id").join(counts, "node", "left").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(smallest, "component").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _centres(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cell centres of each label that has more vectors than one cell takes."""
    cells = F.least(F.ceil(F.col("n") / CELL), F.lit(MOST_CELLS)).cast("int")
    # About FITTED vectors of each label, chosen by a hash, so no group is gathered whole.
    chosen = (rows.join(sizes, "key").filter(F.pmod(F.xxhash64("node", F.lit(7)), F.ceil(F.col("n") / FITTED)) == 0)
              .select("key", cells.alias("cells"), "vector"))

    def fit(group: pa.Table) -> pa.Table:
        x = _unit(group["vector"].to_pylist())
        centres = spherical_centres(x, min(group["cells"][0].as_py(), len(x)))
        return pa.table({"key": group["key"].slice(0, 1), "centres": pa.array([centres.ravel().tolist()], pa.list_(pa.float64()))})

    kind = rows.schema["key"].dataType.simpleString()
    return chosen.groupBy("key").applyInArrow(fit, f"key {kind}, centres array<double>")


def _dealt(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Each vector in its own cell (``home``) and in every other cell to be searched for partners."""
    def deal(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                keys = part.column(1).to_pylist()
                vectors, at, cell, home = part.column(2).to_pylist(), [], [], []
                for key in {tuple(k.values()) for k in keys}:
                    own = [i for i, k in enumerate(keys) if tuple(k.values()) == key]
                    x = _unit([vectors[i] for i in own])
                    centre = np.array(part.column(3)[own[0]].as_py()).reshape(-1, x.shape[1])
                    nearest, near = cells_of(x, centre)
                    i, j = np.nonzero(near)
                    # One of both cells is enough for a pair across: the one with the smaller number.
                    use = j <= nearest[i]
                    at += [own[k] for k in i[use]]
                    cell += j[use].tolist()
                    home += (j == nearest[i])[use].tolist()
                took = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0).take(took), part.column(1).take(took), part.column(2).take(took),
                                                  pa.array(cell, pa.int32()), pa.array(home, pa.bool_())],
                                                 names=["node", "key", "vector", "cell", "home"])

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.join(centres, "key").select("node", "key", "vector", "centres")
            .mapInArrow(deal, f"node long, key {kind}, vector array<double>, cell int, home boolean"))


def _compare(group: pa.Table) -> pa.Table:
    """Links of each vector within a pair of blocks, and for each a vector of its group."""
    nodes, home, block = (group[c].to_numpy() for c in ("node", "home", "block"))
    x = _unit(group["vector"].to_pylist())
    near = x @ x.T >= COSINE
    # Visitors from other cells meet only the cell's own vectors.
    near &= home[:, None] | home[None, :]
    if group["low"][0] != group["high"][0]:
        near &= block[:, None] != block[None, :]
    np.fill_diagonal(near, False)
    links = near.sum(1)
    first, second = np.nonzero(near)
    joined = nodes.copy()
    while len(first):
        low = joined.copy()
        np.minimum.at(low, first, joined[second])
        if (low == joined).all():
            break
        joined = low
    linked = links > 0
    return pa.table({"node": nodes[linked], "links": links[linked].astype(np.int64),
                     "joined": pa.array(joined[linked], mask=joined[linked] == nodes[linked])})


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``embeddings``."""
    return near_vectors(table(spark, source_dir, "embeddings"))
