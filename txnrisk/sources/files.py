"""Raw feed readers and Parquet table writers.

Feeds arrive as gzip CSV with a header or as gzip files holding one JSON
array. Neither can be split inside a file, so parallelism comes from many
files; the readers accept a folder or a glob. Schemas are declared; type
inference (an extra full scan) is only a compatibility mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}


def read_csv(spark: SparkSession, path: str | Sequence[str],
             schema: StructType | None = None) -> DataFrame:
    """Read gzip or plain CSV with a header; text keeps its blanks."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def read_json_array(spark: SparkSession, path: str | Sequence[str],
                    schema: StructType | None = None) -> DataFrame:
    """Read files that each hold one JSON array, one row per element."""
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a whole table; reruns never add rows."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace a whole table laid out one folder per value of ``by``.

    Rows are clustered on the partition columns first (a rebalance, which
    adaptive execution splits for a large value and merges for small ones) so
    each folder gets few files. Partitions absent from the input disappear.
    """
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               merge_schema: bool = False) -> DataFrame:
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def exact_path(path: str) -> str:
    """``path`` for a reader, which would take some characters of a file name for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def source_path(uri: str = "_metadata.file_path") -> "F.Column":
    """The row's source file path, decoded to match file listings.

    ``uri`` names the column with the file's URI (a blank in a partition value
    shows as %20); a literal '+' is protected before decoding.
    """
    from pyspark.sql import functions as F

    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))
