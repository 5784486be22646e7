"""Rows told apart by where they lie in their files, so that long texts needn't be exchanged to pick some."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import saved

# Rows in one bitmap, as Spark's bitmap functions have it.
BLOCK = 32_768
# Bitmaps of 4 KB that may go to every task: 128 MB for a billion rows.
MOST_BITMAPS = 32_768


def placed(rows: DataFrame) -> DataFrame:
    """Add ``place``: a row's file and its number there, the same however often and in whatever splits it is read.

    Rows that don't come straight from files are written first.
    """
    try:
        at = rows.metadataColumn("_metadata")
        return rows.withColumn("place", F.struct(F.xxhash64(at["file_path"]).alias("file"), at["row_index"].alias("row")))
    except AnalysisException:
        return placed(saved(rows, "rows"))


def at_places(rows: DataFrame, places: DataFrame, drop: bool = False) -> DataFrame:
    """The placed rows whose ``place`` is among ``places``; with ``drop``, the others.

    Each task gets the places as bitmaps, one bit for each row of a file. Beyond
    MOST_BITMAPS Spark joins by its own choice.
    """
    block = F.expr(f"place.row div {BLOCK}")
    bits = saved(places.groupBy(F.col("place.file").alias("file"), block.alias("block"))
                 .agg(F.expr(f"bitmap_construct_agg(place.row % {BLOCK})").alias("bits")), "places")
    few = bits.count() <= MOST_BITMAPS
    # A byte of the bitmap by way of its two hexadecimal digits.
    marked = F.expr(f"getbit(cast(conv(hex(substring(bits, cast(place.row % {BLOCK} div 8 + 1 as int), 1)), 16, 10) as int), "
                    "cast(place.row % 8 as int)) = 1")
    same = (F.col("place.file") == F.col("file")) & (block == F.col("block")) & marked
    return rows.join(F.broadcast(bits) if few else bits, same, "left_anti" if drop else "left_semi")
