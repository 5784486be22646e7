"""Reading multi-line JSON array files with a declared schema.

Each file holds one JSON array of objects. Spark parses a multi-line file as a
whole, so files, not bytes, are the unit of parallelism: a large export should
arrive as many files. Reads fail rather than lose records: the parser runs in
FAILFAST mode, and with ``verify`` every file is first checked to be one
complete array (a JSON Lines file read as multi-line would otherwise yield
only its first record).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps are ISO-8601 text with a UTC offset, to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


class MalformedJsonFiles(ValueError):
    """Raised when a file is not one complete JSON array."""


def one_json_value(column: str) -> Column:
    """Whether a text is one complete JSON value with nothing after it.

    JSON functions stop reading at the end of the first value. Inside an array
    more values would count, and inside an object they would not parse.
    """
    alone = F.json_array_length(F.concat(F.lit("["), column, F.lit("]"))) == 1
    return F.coalesce(alone & F.try_parse_json(F.concat(F.lit('{"v":'), column, F.lit("}"))).isNotNull(), F.lit(False))


def array_lengths(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per file: its path and the length of its top-level array (NULL if it is not one complete array)."""
    files = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("path"), "value")
    return files.select("path", F.when(one_json_value("value"), F.json_array_length("value")).cast("bigint").alias("records"))


def read_json_array(spark: SparkSession, paths: str | Sequence[str], schema: str, mode: str = "FAILFAST",
                    verify: bool = True) -> DataFrame:
    """Typed rows of every object of every file, in declared column order.

    A JSON number in a string column is read as its text. With ``mode``
    'FAILFAST' a malformed record or a value of the wrong type fails the read;
    'PERMISSIVE' keeps going with NULLs.
    """
    if verify and mode == "FAILFAST":
        bad = array_lengths(spark, paths).where(F.col("records").isNull()).limit(1).collect()
        if bad:
            raise MalformedJsonFiles(f"not one complete JSON array: {bad[0]['path']}")
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("mode", mode)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("recursiveFileLookup", True)
            .json(paths))


def to_json_objects(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text, NULL fields written as null, timestamps with their offset."""
    return df.select(F.to_json(F.struct(*df.columns),
                               {"ignoreNullFields": "false",
                                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("json"))
