"""Load-once landing of raw feed files.

Each raw file is landed once, identified by its path relative to the source
folder: a name already present in the landing table is skipped even if the
file's content changed. Landed records are the raw lines (CSV, header
excluded) or the raw array elements (JSON), each with its source file name.
The landing table is partitioned by (dataset, file_name) and written with
dynamic partition overwrite, so a rerun after a failure replaces only the
files it lands and never duplicates records. Only new files are opened: their
names, not their content, pass through the driver, as in any file listing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import exact_path, source_path
from .. import schemas
from pyspark.sql.types import LongType, StringType, StructField, StructType

LANDED = StructType([StructField("record", StringType()), StructField("dataset", StringType()),
                     StructField("file_name", StringType())])
HEADERS = {
    "card_transactions": ",".join(schemas.TRANSACTIONS.fieldNames()),
    "merchant_directory": ",".join(schemas.MERCHANTS.fieldNames()),
    "device_fingerprints": ",".join(schemas.DEVICES.fieldNames()),
}
RESULT = StructType([StructField("dataset", StringType()), StructField("file_name", StringType()),
                     StructField("action", StringType()), StructField("n_records", LongType())])


def list_files(spark: SparkSession, src: str) -> DataFrame:
    """Paths of the files under ``src`` (content is not read); a missing folder raises."""
    root = src.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(src)
             .select("path"))
    return files.select("path", F.substring_index(F.col("path"), root, -1).alias("file_name"))


def land_new_files(spark: SparkSession, src: str, landing: str,
                   formats: Mapping[str, str],
                   headers: Mapping[str, str] | None = None) -> DataFrame:
    """Land the files of each dataset folder under ``src`` that were not landed before.

    ``formats`` maps a dataset folder name to ``csv`` or ``json``. Returns one
    row per source file: dataset, file_name, action (landed or skipped) and
    n_records (0 when skipped). CSV header lines are recognised by their text,
    by default the declared column names of the feed.
    """
    headers = dict(HEADERS, **(headers or {}))
    files = list_files(spark, src).withColumn("dataset", F.substring_index("file_name", "/", 1))
    files = files.filter(F.col("dataset").isin(list(formats)))
    try:
        landed = spark.read.schema(LANDED).parquet(landing).select("dataset", "file_name").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        landed = spark.createDataFrame([], "dataset string, file_name string")
    seen = landed.withColumn("seen", F.lit(True))
    # Decide once, before writing: the landing table changes below.
    status = (files.join(seen, ["dataset", "file_name"], "left")
              .withColumn("action", F.when(F.col("seen"), "skipped").otherwise("landed"))
              .drop("seen").checkpoint())
    todo = status.filter(F.col("action") == "landed")

    root = src.rstrip("/") + "/"
    parts = []
    for dataset, kind in formats.items():
        paths = [exact_path(r["path"]) for r in todo.filter(F.col("dataset") == dataset).select("path").collect()]
        if not paths:
            continue
        if kind == "csv":
            lines = (spark.read.text(paths)
                     .select(F.col("value").alias("record"), source_path().alias("path")))
            records = lines.filter(F.col("record") != F.lit(headers[dataset]))
        else:
            whole = (spark.read.text(paths, wholetext=True)
                     .select(F.col("value"), source_path().alias("path")))
            records = whole.select(F.explode(F.from_json("value", "array<string>")).alias("record"),
                                   "path")
        parts.append(records.withColumn("dataset", F.lit(dataset)))
    if not parts:
        return status.select("dataset", "file_name", "action", F.lit(0).cast("long").alias("n_records"))
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    new = new.withColumn("file_name", F.substring_index(F.col("path"), root, -1)).select(
        "record", "dataset", "file_name")
    (new.repartition("dataset", "file_name").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dataset", "file_name")
     .parquet(landing))
    stored = spark.read.schema(LANDED).parquet(landing)
    counts = (stored.join(todo.select("dataset", "file_name"), ["dataset", "file_name"], "left_semi")
              .groupBy("dataset", "file_name").agg(F.count(F.lit(1)).alias("n_records")))
    return status.join(counts, ["dataset", "file_name"], "left").select(
        "dataset", "file_name", "action",
        F.when(F.col("action") == "landed", F.coalesce("n_records", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("n_records"))
