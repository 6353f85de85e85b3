"""Files, bytes and records per zone, dataset and partition folder of a lake.

Replaces manual listings and size checks. A lake folder holds zones
(``landing``, ``curated``, ...), each with one folder per dataset, optionally
with ``column=value`` partition folders. Listing is distributed (file content
is not read for sizes); records are counted per file: Parquet rows, CSV data
lines (header excluded) and JSON array elements. Hidden and marker files
(names starting with ``_`` or ``.``) are ignored by Spark's file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import exact_path, source_path


def _layout(path_col: str, root: str) -> list[F.Column]:
    rel = F.substring_index(F.col(path_col), root.rstrip("/") + "/", -1)
    parts = F.split(rel, "/")
    folders = F.slice(parts, F.lit(3), F.size(parts) - 3)
    partition = F.array_join(F.filter(folders, lambda p: p.contains("=")), "/")
    return [parts[0].alias("zone"), parts[1].alias("dataset"), partition.alias("partition")]


def zone_inventory(spark: SparkSession, root: str,
                   json_datasets: tuple[str, ...] = ("customer_profiles", "fraud_reports"),
                   ) -> DataFrame:
    """One row per zone, dataset and partition: n_files, n_bytes, n_rows.

    Raw files of ``json_datasets`` hold JSON arrays; other raw files are CSV
    with a header. CSV files are read line by line, so their size is no limit;
    a file that holds one JSON array is read as a whole.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.col("path"), F.col("length")))
    sized = files.select("path", "length", *_layout("path", root))
    pattern = f"{root.rstrip('/')}/*/*"
    pq = (spark.read.schema("row_marker int").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.parquet").parquet(pattern)
          .groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count(F.lit(1)).alias("n_rows")))
    # Paths are decoded once for each file, not for each of its rows.
    counts = pq.select(source_path("uri").alias("path"), "n_rows")
    raw = sized.filter(~F.col("path").endswith(".parquet"))
    folders = [r[0] for r in raw.select(F.concat_ws("/", "zone", "dataset")).distinct().collect()]
    for is_json in (True, False):
        paths = [exact_path(f"{root.rstrip('/')}/{f}") for f in folders if (f.split("/")[1] in json_datasets) == is_json]
        if not paths:
            continue
        text = (spark.read.option("recursiveFileLookup", "true").text(paths, wholetext=is_json)
                .select(F.col("_metadata.file_path").alias("uri"), "value").filter(~F.col("uri").endswith(".parquet")))
        if is_json:
            found = text.select("uri", F.size(F.from_json("value", "array<string>")).cast("long").alias("n_rows"))
        else:
            found = text.groupBy("uri").agg(F.greatest(F.count_if(F.col("value") != "") - 1, F.lit(0)).alias("n_rows"))
        counts = counts.unionByName(found.select(source_path("uri").alias("path"), "n_rows"))
    return (sized.join(counts, "path", "left")
            .groupBy("zone", "dataset", "partition")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"),
                 F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows")))
