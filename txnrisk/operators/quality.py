"""Quality gates per daily batch, their combined report, and relabel tracking.

A gate returns one row per batch: (check, batch_date, n_rows, n_failed, passed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.domains import RESOLUTIONS
from ..functions.numeric import ratio
from ..functions.text import lower_trim
from ..functions.time import utc_date
from .enrich import report_labels


def _gate(df: DataFrame, check: str, batch: Column, failed: Column) -> DataFrame:
    return df.groupBy(batch.alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(failed, F.lit(True))).alias("n_failed"),
    ).select(F.lit(check).alias("check"), "batch_date", "n_rows", "n_failed",
             (F.col("n_failed") == 0).alias("passed"))


def gate_amounts(txns: DataFrame, max_amount: float = 10000) -> DataFrame:
    """Amounts are present, positive and at most ``max_amount``."""
    a = F.col("amount")
    return _gate(txns, "amounts", utc_date("timestamp"), a.isNull() | (a <= 0) | (a > max_amount))


def gate_resolutions(reports: DataFrame) -> DataFrame:
    """Resolutions are confirmed_fraud or false_alarm; ``reports`` are standardised."""
    return _gate(reports, "resolutions", utc_date("filed_at"),
                 ~F.coalesce(lower_trim("resolution").isin(list(RESOLUTIONS)), F.lit(False)))


def gate_duplicate_ids(txns: DataFrame) -> DataFrame:
    """Every row whose txn_id occurs more than once in the whole table fails.

    Rows are counted by id and date before any shuffle, so an id sent millions
    of times comes to one row for each date it has. Rows without an id pass.
    """
    sends = txns.groupBy("txn_id", utc_date("timestamp").alias("batch_date")).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col("txn_id").isNotNull() & (F.sum("n").over(Window.partitionBy("txn_id")) > 1)
    return (sends.withColumn("n_repeated", F.when(repeated, F.col("n")).otherwise(0))
            .groupBy("batch_date").agg(F.sum("n").alias("n_rows"), F.sum("n_repeated").alias("n_failed"))
            .select(F.lit("duplicate_ids").alias("check"), "batch_date", "n_rows", "n_failed",
                    (F.col("n_failed") == 0).alias("passed")))


def gate_fraud_rate(enriched: DataFrame, lo: float = 0.005, hi: float = 0.05) -> DataFrame:
    g = enriched.groupBy(F.col("txn_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_fraud").alias("n_fraud"))
    rate = ratio(F.col("n_fraud"), F.col("n_rows"))
    return g.select(F.lit("fraud_rate").alias("check"), "batch_date", "n_rows", "n_fraud",
                    rate.alias("fraud_rate"),
                    F.coalesce((rate >= lo) & (rate <= hi), F.lit(False)).alias("passed"))


def quality_report(*gates: DataFrame) -> DataFrame:
    """One row per check and an ``all`` row; any failed batch fails the report."""
    rows = None
    for g in gates:
        part = g.select("check", "passed")
        rows = part if rows is None else rows.unionByName(part)
    per_check = rows.groupBy("check").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(~F.col("passed")).alias("n_failed_batches"))
    total = per_check.groupBy().agg(F.lit("all").alias("check"), F.coalesce(F.sum("n_batches"), F.lit(0)).alias("n_batches"),
                                    F.coalesce(F.sum("n_failed_batches"), F.lit(0)).alias("n_failed_batches"))
    out = per_check.unionByName(total)
    return out.select("check", F.col("n_batches").cast("long"),
                      F.col("n_failed_batches").cast("long"),
                      (F.col("n_failed_batches") == 0).alias("passed"))


def publishing_allowed(report: DataFrame) -> bool:
    """True when the ``all`` row of a quality report passed (one small row is read)."""
    row = report.filter(F.col("check") == "all").select("passed").first()
    return bool(row and row["passed"])


def late_report_relabel(txns: DataFrame, reports: DataFrame, day: str) -> DataFrame:
    """Transaction dates whose labels change when the reports filed on ``day`` arrive.

    ``txns`` is the cleaned transaction set, ``reports`` standardised reports.
    Only transactions named by a report filed on ``day`` can change label, so
    the comparison runs on those alone.
    """
    d = F.to_date(F.lit(day))
    filed_on = utc_date("filed_at")
    known = reports.filter(F.col("filed_at").isNotNull() & (filed_on <= d))
    new = known.filter(filed_on == d)
    touched = new.select("txn_id").distinct()
    scope = known.join(touched, "txn_id", "left_semi")
    before = report_labels(scope.filter(utc_date("filed_at") < d)).select(
        "txn_id", F.col("is_fraud").alias("before"))
    after = report_labels(scope).select("txn_id", F.col("is_fraud").alias("after"))
    changed = (after.join(before, "txn_id", "left")
               .filter(F.col("after") != F.coalesce(F.col("before"), F.lit(False)))
               .select("txn_id", F.lit(True).alias("relabelled")))
    # One pass over the transactions named by the day's reports: each row
    # carries its date, whether its label changed and one of the report ids.
    named = new.select("txn_id", "report_id").distinct().join(changed, "txn_id", "left")
    t = txns.select("txn_id", utc_date("timestamp").alias("txn_date")).join(named, "txn_id", "inner")
    per_date = t.groupBy("txn_date").agg(
        F.count_distinct(F.when(F.col("relabelled"), F.col("txn_id"))).alias("n_relabelled"),
        F.count_distinct("report_id").alias("n_new_reports"))
    return per_date.filter(F.col("n_relabelled") > 0).select("txn_date", "n_relabelled", "n_new_reports")
