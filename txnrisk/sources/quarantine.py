"""Parse JSON-array report files, quarantining whole files that are not valid.

One syntax error would turn a multi-line JSON file into a single corrupt row
and one mistyped field would mark every row corrupt. Instead each file is
read whole (JSON arrays cannot be split anyway), parsed as a VARIANT, and
checked: it must be one array whose elements carry exactly the report fields,
text fields as text (or null) and the amount as a number (or null). Parsed
files' rows go to the curated table; quarantined files are copied whole into
a quarantine folder, one folder per file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import source_path

from .. import schemas

TEXT_FIELDS = ("report_id", "txn_id", "timestamp", "reported_by", "fraud_type", "resolution")
NUMBER_FIELDS = ("amount_disputed",)
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field_type(element: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(element, f"$.{name}", "variant"))


def _valid_element(e: Column) -> Column:
    keys = F.json_object_keys(F.to_json(e))
    ok = F.size(keys) == len(TEXT_FIELDS) + len(NUMBER_FIELDS)
    for name in TEXT_FIELDS:
        ok = ok & F.array_contains(keys, name) & _field_type(e, name).isin("STRING", "VOID")
    for name in NUMBER_FIELDS:
        t = _field_type(e, name)
        ok = ok & F.array_contains(keys, name) & (
            t.isin(*NUMBER_TYPES, "VOID") | t.startswith("DECIMAL"))
    return F.coalesce(ok, F.lit(False))


def classify_files(spark: SparkSession, src: str) -> DataFrame:
    """One row per file under ``src``: file_name, status, n_rows, text and elements."""
    root = src.rstrip("/") + "/"
    whole = (spark.read.option("recursiveFileLookup", "true").text(src, wholetext=True)
             .select(F.substring_index(source_path(), root, -1).alias("file_name"),
                     F.col("value").alias("text")))
    v = F.try_parse_json("text")
    parsed = whole.withColumn("v", v).withColumn(
        "elements", F.when(F.schema_of_variant("v").startswith("ARRAY"),
                           F.col("v").cast("array<variant>")))
    good = F.coalesce(F.col("elements").isNotNull()
                      & F.forall("elements", _valid_element), F.lit(False))
    return parsed.select(
        "file_name", "text", "elements",
        F.when(good, "parsed").otherwise("quarantined").alias("status"),
        F.when(good, F.size("elements")).otherwise(0).cast("long").alias("n_rows"))


def json_array_quarantine(spark: SparkSession, src: str, curated: str, quarantine: str) -> DataFrame:
    """Write parsed files' rows to ``curated`` and bad files whole to ``quarantine``."""
    files = classify_files(spark, src).checkpoint()
    rows = files.filter(F.col("status") == "parsed").select(
        "file_name", F.explode("elements").alias("e"))
    typed = rows.select(*[
        F.variant_get("e", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
        for f in schemas.REPORTS.fields], "file_name")
    typed.write.mode("overwrite").parquet(curated)
    (files.filter(F.col("status") == "quarantined").select("file_name", F.col("text").alias("value"))
     .write.mode("overwrite").partitionBy("file_name").text(quarantine))
    return files.select("file_name", "status", "n_rows")
