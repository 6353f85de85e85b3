"""Text tables of a corpus folder and staged intermediates."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ..session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Shuffle files of the jobs inside are deleted when each job ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    This cuts the lineage, so that a lost executor costs only the current
    step, and frees the disk of the shuffles behind it. The folder is deleted
    when the Spark application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(docs: DataFrame, rows: int, among: DataFrame | None = None) -> DataFrame:
    """At most ``rows`` rows of ``docs``, the first in a hashed order of doc_id.

    Only ids are sorted; the chosen ones, ``rows`` at most, are broadcast to the
    texts. ``among`` (doc_id) limits the choice. Rows without an id take no part.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    ids = (docs if among is None else among).select("doc_id").where("doc_id is not null").orderBy(*order).limit(rows)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi").orderBy(*order).limit(rows)


def schema_with(df: DataFrame, **added: DataType) -> StructType:
    """The schema of ``df`` with more columns behind its own."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
