"""Publishing the analytics zone and the daily refresh job.

``publish_analytics`` writes the three analytics tables. ``daily_refresh``
runs one day's batch: quality gates on the day's arrivals, then (only when
every gate passes) the fact-table partitions that the day touches are rewritten
with dynamic partition overwrite, and the other tables are replaced. A
rerun of the same day rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions import domains
from ..functions.numeric import ratio
from ..functions.time import utc_date
from ..operators import analytics, clean, enrich, quality
from ..session import work_path
from ..sources.tables import Lake
from . import core, expected_sql, features
from . import quality as quality_jobs

SUMMARY = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType()),
                      StructField("n_partitions", IntegerType())])


def _write(df: DataFrame, path: str, by: tuple[str, ...] = (), dynamic: bool = False) -> None:
    if by:
        df = df.hint("rebalance", *by)
    w = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _on_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    return df.join(dates, df["txn_date"].eqNullSafe(dates["txn_date"]), "left_semi")


def _summary(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """Row and partition counts of written tables, read back from storage."""
    parts = []
    for name in names:
        t = spark.read.parquet(f"{out}/{name}")
        n_parts = (F.count_distinct(F.coalesce(F.col("txn_date").cast("string"), F.lit("null")))
                   if "txn_date" in t.columns else F.lit(0))
        parts.append(t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                           n_parts.cast("int").alias("n_partitions")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def publish_analytics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write labelled features (by txn_date), merchant scorecards and customer profiles."""
    out = out or work_path(spark, "analytics")
    e = core.enriched_table(spark, root)
    lake = Lake(spark, root)
    _write(features.build_feature_table(e), f"{out}/labelled_features", ("txn_date",))
    _write(analytics.merchant_scorecard(e, lake.merchant_directory), f"{out}/merchant_scorecards")
    _write(analytics.customer_baselines(e), f"{out}/customer_behavior")
    return _summary(spark, out, ["labelled_features", "merchant_scorecards", "customer_behavior"])


def publish_when_passed(spark: SparkSession, root: str, out: str) -> DataFrame:
    """``publish_analytics`` behind the quality gates; returns their report.

    If any daily batch fails a gate, nothing is written and the tables that were
    published earlier stay as they are.
    """
    report = core.materialize(spark, quality_jobs.quality_report(spark, root), "quality-report")
    if quality.publishing_allowed(report):
        publish_analytics(spark, root, out)
    return report


def quarantine_reasons(features_table: DataFrame, reports: DataFrame, max_amount: float = 10000) -> DataFrame:
    """``features_table`` with ``reasons``: why a row must not be published, empty when nothing speaks against it.

    ``reports`` are standardised. A report is unsettled while none of its rows on
    the transaction has a final resolution.
    """
    settled = F.max(F.coalesce(F.col("resolution").isin(*domains.RESOLUTIONS), F.lit(False)))
    unsettled = (reports.groupBy("txn_id", "report_id").agg(settled.alias("settled")).where(~F.col("settled"))
                 .select("txn_id", F.lit(True).alias("unsettled")).distinct())
    amount = F.col("amount")
    reasons = {"amount_above_cap": amount > F.lit(max_amount), "amount_not_positive": amount <= 0,
               "missing_amount": amount.isNull(), "unsettled_report": F.col("unsettled")}
    return features_table.join(unsettled, "txn_id", "left").withColumn("reasons", F.array_compact(F.array(
        *(F.when(test, F.lit(name)) for name, test in reasons.items())))).drop("unsettled")


def publish_by_date(enriched: DataFrame, reports: DataFrame, merchants: DataFrame, out: str, max_amount: float = 10000,
                    lo: float = 0.005, hi: float = 0.05) -> DataFrame:
    """Publish the analytics zone at ``out`` date by date; returns what became of each date.

    ``enriched`` is a written fact table, ``reports`` are standardised. Rows with
    reasons against them go to ``quarantine``. What is left of a date replaces it in
    ``labelled_features`` if its fraud rate lies within ``lo`` and ``hi``, both
    included; otherwise the date stays as it was published before. Merchant
    scorecards and customer profiles are then made from the published
    transactions. A rerun replaces the same dates and tables and adds nothing.
    """
    spark = enriched.sparkSession
    rows = core.materialize(spark, quarantine_reasons(features.build_feature_table(enriched), reports, max_amount), "candidates")
    good = F.size("reasons") == 0
    rate = ratio(F.col("n_fraud"), F.col("n_rows"))
    dates = core.materialize(spark, rows.groupBy("txn_date").agg(
        F.count_if(~good).alias("n_quarantined"), F.count_if(good).alias("n_rows"),
        F.count_if(good & F.col("is_fraud")).alias("n_fraud")).withColumn("fraud_rate", rate).withColumn(
        "published", F.coalesce(F.col("fraud_rate").between(lo, hi), F.lit(False))), "publish-dates")
    _write(rows.where(~good), f"{out}/quarantine", ("txn_date",))
    passing = _on_dates(rows.where(good).drop("reasons"), dates.where("published").select("txn_date"))
    target = f"{out}/labelled_features"
    if not dates.where("published").isEmpty():
        _write(passing, target, ("txn_date",), dynamic=True)
    ids = (spark.read.schema(passing.schema).parquet(target) if _exists(spark, target) else passing).select("txn_id").distinct()
    published = core.materialize(spark, enriched.join(ids, "txn_id", "left_semi"), "published-transactions")
    _write(analytics.merchant_scorecard(published, merchants), f"{out}/merchant_scorecards")
    _write(analytics.customer_baselines(published), f"{out}/customer_behavior")
    return dates


def gated_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the analytics zone through its quality gates, each date on its own."""
    lake = Lake(spark, root)
    return publish_by_date(core.enriched_table(spark, root), clean.standardize_reports(lake.fraud_reports),
                           lake.merchant_directory, out or work_path(spark, "gated-analytics"))


def refreshed_days(spark: SparkSession, lake_out: str) -> dict[dt.date, bool]:
    """Days that were refreshed so far, and whether they passed their gates the last time."""
    path = f"{lake_out}/refresh_log"
    if not _exists(spark, path):
        return {}
    log = spark.read.parquet(path).groupBy("day").agg(F.max_by("passed", "run").alias("passed"))
    return {r["day"]: r["passed"] for r in log.collect()}  # one row for each day


def daily_refresh(spark: SparkSession, root: str, lake_out: str, day: str) -> DataFrame:
    """Refresh the analytics zone with one day's arrivals; returns what was done.

    Arrivals of ``day`` are the transactions dated that day and the reports
    filed that day. A day without arrivals passes its gates. The first refresh that
    passes fills the fact table with all dates so far. Later ones rewrite the day
    itself, the dates from which its re-sends take a transaction away, and the
    dates whose labels its reports change; only transactions of those dates are
    cleaned and joined. Features, merchant scorecards and scores, and card
    baselines are then replaced.

    Days can be refreshed in any order and again. ``refresh_log`` keeps which ones
    passed. Rows are written from everything that arrived on such days, up to the
    latest of them, so an earlier day's rerun takes nothing back. Arrivals of a
    blocked day, or of one that was never refreshed, wait for their day; rows
    without a time are always known.
    """
    lake, today = Lake(spark, root), dt.date.fromisoformat(day)
    log = refreshed_days(spark, lake_out)
    passed = sorted(d for d, ok in log.items() if ok)
    first = passed[0] if passed else today
    blocked = [d for d, ok in log.items() if not ok and d != today]

    def accepted(date: Column) -> Column:
        """Whether what arrived on a date may be used: null, filled by the first refresh, or passed since."""
        filled = (date <= F.lit(first)) & ~date.isin(blocked)
        return date.isNull() | filled | date.isin([today, *passed])

    txns = lake.card_transactions.where(accepted(utc_date("timestamp")))
    std_reports = clean.standardize_reports(lake.fraud_reports)
    known_reports = std_reports.where(accepted(utc_date("filed_at")))
    known_ids = known_reports.select(F.col("report_id").alias("_rid")).distinct()
    reports_raw = lake.fraud_reports
    reports_raw = reports_raw.join(known_ids, F.trim(reports_raw["report_id"]) == F.col("_rid"), "left_semi")
    sent = txns.select(F.trim("txn_id").alias("_id"), utc_date("timestamp").alias("txn_date"))

    def facts(dates: DataFrame | None) -> DataFrame:
        """Fact rows of the dates, from all sends of the transactions that ever had one of them."""
        rows = txns
        if dates is not None:
            ids = _on_dates(sent, dates).select("_id").distinct()
            rows = txns.join(ids, F.trim(txns["txn_id"]) == F.col("_id"), "left_semi")
        out = enrich.enrich_transactions(rows, lake.device_fingerprints, reports_raw, lake.merchant_directory,
                                         lake.customer_profiles)
        return out if dates is None else _on_dates(out, dates)

    one_day = spark.range(1).select(F.lit(today).alias("txn_date"))
    day_txns = txns.where(utc_date("timestamp") == F.lit(today))
    report = quality.quality_report(
        quality.gate_amounts(day_txns), quality.gate_resolutions(std_reports.where(utc_date("filed_at") == F.lit(today))),
        quality.gate_fraud_rate(facts(one_day)), quality.gate_duplicate_ids(day_txns))
    actions = [("gate:" + r["check"], int(r["n_batches"]), int(r["n_failed_batches"])) for r in report.collect()]
    allowed = not any(n_failed for _, _, n_failed in actions)

    def note() -> None:
        """Remember the outcome: when blocked, or else once the fact table holds the day."""
        spark.range(1).select(F.lit(today).alias("day"), F.lit(allowed).alias("passed"), F.current_timestamp().alias("run")
                              ).coalesce(1).write.mode("append").parquet(f"{lake_out}/refresh_log")

    if not allowed:
        if today not in passed:  # a day that was published keeps its earlier data
            note()
        actions.append(("blocked:publishing", 0, 0))
        return spark.createDataFrame(actions, "step string, n_items long, n_failed long")

    target, dates = f"{lake_out}/enriched_transactions", None
    if passed and _exists(spark, target):
        resent = sent.join(sent.where(F.col("txn_date") == F.lit(today)).select("_id").distinct(), "_id", "left_semi")
        relabel = quality.late_report_relabel(clean.clean_transactions(txns), known_reports, day)
        dates = core.materialize(spark, resent.select("txn_date").union(relabel.select("txn_date")).union(one_day).union(
            spark.range(1).select(F.lit(None).cast("date"))).distinct(), "refresh-dates")
        touched = core.materialize(spark, facts(dates), "refresh-rows")
        emptied = _on_dates(spark.read.parquet(target).select("txn_date").distinct(), dates).exceptAll(
            touched.select("txn_date").distinct())
        if emptied.isEmpty():
            _write(touched, target, ("txn_date",), dynamic=True)
        else:  # overwriting by date cannot remove a date that lost all its rows
            dates = None
    if dates is None:
        _write(facts(None), target, ("txn_date",))
    note()
    e = spark.read.schema(facts(None).schema).parquet(target)
    scorecard = analytics.merchant_scorecard(e, lake.merchant_directory)
    as_of = (max([today, *passed]) + dt.timedelta(days=1)).isoformat() + "T00:00:00Z"
    _write(features.build_feature_table(e), f"{lake_out}/labelled_features", ("txn_date",))
    _write(scorecard, f"{lake_out}/merchant_scorecards")
    _write(analytics.rescore_merchants(scorecard), f"{lake_out}/merchant_scores")
    _write(analytics.customer_baselines(e, as_of), f"{lake_out}/customer_behavior")
    n_dates = (e.select("txn_date").distinct() if dates is None else dates).count()
    actions.append(("rewrite:enriched_transactions", n_dates, 0))
    actions += [(f"replace:{name}", 1, 0) for name in (
        "labelled_features", "merchant_scorecards", "merchant_scores", "customer_behavior")]
    return spark.createDataFrame(actions, "step string, n_items long, n_failed long")


# Expected-result SQL (DuckDB) for gated_publish, used by the tests.
GATED_PUBLISH_SQL = "WITH " + expected_sql.LABELLED + """,
unsettled AS (
  SELECT DISTINCT txn_id FROM (
    SELECT txn_id, bool_or(coalesce(resolution IN ('confirmed_fraud', 'false_alarm'), false)) AS settled
    FROM r GROUP BY txn_id, report_id) WHERE NOT settled),
c AS (
  SELECT txn_date, is_fraud, amount IS NULL OR amount <= 0 OR amount > 10000
         OR txn_id IN (SELECT txn_id FROM unsettled WHERE txn_id IS NOT NULL) AS bad
  FROM labelled),
d AS (
  SELECT txn_date, count(*) FILTER (WHERE bad) AS n_quarantined, count(*) FILTER (WHERE NOT bad) AS n_rows,
         count(*) FILTER (WHERE NOT bad AND is_fraud) AS n_fraud
  FROM c GROUP BY txn_date)
SELECT *, n_fraud / nullif(n_rows, 0) AS fraud_rate, coalesce(n_fraud / nullif(n_rows, 0) BETWEEN 0.005 AND 0.05, false) AS published
FROM d"""
