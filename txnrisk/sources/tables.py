"""Access to the feed tables of a lake folder.

A lake folder holds one Parquet table per feed, named ``<feed>.parquet``.
Only the columns a job selects are read: Parquet scans prune columns and take
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path

FEEDS = (
    "card_transactions", "customer_profiles", "merchant_directory", "fraud_reports",
    "device_fingerprints", "legacy_alerts", "txn_stream",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Lake:
    """The feed tables under one folder, loaded on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return load(self.spark, self.root, name)
        raise AttributeError(name)


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: tuple[str, ...] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Without ``path`` the table goes to a fresh folder under the shared
    checkpoint folder: this cuts the lineage of an expensive intermediate that
    several branches of a job read, so it is computed once; re-reads prune
    columns and filters. That folder is deleted when the Spark application
    ends. With ``path`` the table there is replaced and stays.
    """
    temporary = path is None
    path = path or work_path(spark, name)
    if partition_by:
        # Cluster rows by partition value so each folder gets few files; adaptive
        # execution splits a large value over several tasks and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if temporary:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
