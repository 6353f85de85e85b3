"""Physical plans: no Python on batch paths, checked broadcasts, split hot keys, no leakage."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import clean, enrich, history
from txnrisk.plans import core, features, investigate, reports, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_feature_plan_has_no_python(spark, data_dir):
    plan = _plan(features.build_feature_table(core.enriched(spark, os.path.join(data_dir, "sf0.001"))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_merchants_broadcast_only_under_the_threshold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert "BroadcastHashJoin" in _plan(core.enriched(spark, root))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(core.enriched(spark, root))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_history_is_partitioned_by_card_and_day(spark, data_dir):
    e = core.enriched(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(history.card_history(e))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert re.search(r"hashpartitioning\(card_id#\d+L?, pb#\d+L?", plan)


def test_dedup_aggregates_before_its_shuffle(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "card_transactions.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(clean.dedup_transactions(raw))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    below_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "SortAggregate" in below_exchange or "HashAggregate" in below_exchange
    assert "Window" not in plan


def test_later_rows_change_no_earlier_feature(spark, data_dir):
    e = spark.read.parquet(os.path.join(data_dir, "sf0.01", "card_transactions.parquet")).withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")).dropDuplicates(["txn_id"])
    cut = F.to_timestamp(F.lit("2026-04-01T00:00:00Z"))
    cols = ["txn_id", "count_10m", "sum_24h", "seconds_since_prev", "prior_n", "prior_mean",
            "prior_std", "n_merchants_10m", "prior_block_rows"]
    early = history.card_history(e.filter(F.col("timestamp") < cut)).select(*cols)
    full = history.card_history(e).join(e.filter(F.col("timestamp") < cut).select("txn_id"),
                                        "txn_id", "left_semi").select(*cols)
    assert early.count() == full.count() > 0
    assert early.exceptAll(full).count() == 0


@pytest.fixture
def small_skew_limits(spark):
    """Sort-merge joins only, and partitions that count as skewed at test size."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


def _hot_rows(spark, key: str):
    """Made-up transactions of which seven tenths share one value of ``key``."""
    hot = {c: F.concat(F.lit(c), F.col("id")) for c in ("txn_id", "card_id")}
    hot[key] = F.when(F.col("id") % 10 < 7, "hot").otherwise(hot[key])
    return spark.range(0, 200_000, 1, 8).select(
        *[c.alias(n) for n, c in hot.items()], F.timestamp_seconds("id").alias("timestamp"), F.col("id").cast("double").alias("amount"),
        *[F.sha2(F.concat(F.lit(c), F.col("id")), 256).alias(c) for c in ("merchant_category", "channel", "currency")])


def test_rows_of_a_hot_card_are_split_in_the_profile_join(spark, data_dir, small_skew_limits):
    profiles = spark.read.parquet(os.path.join(data_dir, "sf0.01", "customer_profiles.parquet"))
    joined = enrich.join_customers(_hot_rows(spark, "card_id"), profiles)
    assert len(joined.collect()) == 200_000
    assert "skew=true" in _plan(joined)


def test_rows_of_a_hot_id_are_split_in_validation(spark, small_skew_limits):
    tagged = clean.validate_transactions(_hot_rows(spark, "txn_id"))
    rows = tagged.collect()
    assert sum("duplicate_txn_id" in r["failed_checks"] for r in rows) == 140_000
    assert "skew=true" in _plan(tagged)


@pytest.mark.parametrize("job", [reports.customer_baselines, reports.merchant_scorecard, reports.vpn_fraud_association,
                                 reports.device_channel_risk, scoring.legacy_alert_precision])
def test_reports_without_profile_columns_join_no_profiles(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.001")
    read = [path for path in job(spark, root).inputFiles() if "profiles" in path]
    assert not read


@pytest.mark.parametrize("job", [features.amount_deviation, features.unusual_category])
def test_jobs_on_card_behaviour_need_only_transactions_and_profiles(spark, tmp_path, job):
    spark.createDataFrame(
        [("T1", "2026-03-01 10:00:00", "C1", "M1", 10.0, "USD", "retail", "US", "online", False)],
        "txn_id string, timestamp string, card_id string, merchant_id string, amount double, currency string, "
        "merchant_category string, country string, channel string, is_international boolean"
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp")).write.parquet(str(tmp_path / "card_transactions.parquet"))
    spark.createDataFrame(
        [("P1", "C1", 30, "low", 5, 100.0, "US", ["travel"], 1000, False)],
        "customer_id string, card_id string, age int, income_bracket string, account_age_months int, avg_monthly_spend double, "
        "home_country string, typical_categories array<string>, credit_limit int, domestic_only boolean"
    ).write.parquet(str(tmp_path / "customer_profiles.parquet"))
    row, = job(spark, str(tmp_path)).collect()
    assert row.asDict().get("unusual_category", True) and row.asDict().get("amount_to_monthly_spend", 0.1) == 0.1


@pytest.mark.parametrize("job", [scoring.stratified_metrics, scoring.detection_gap])
def test_evaluations_read_neither_sessions_nor_merchants(spark, data_dir, tmp_path, job):
    for feed in ("card_transactions", "customer_profiles", "fraud_reports", "legacy_alerts"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{feed}.parquet"), tmp_path / f"{feed}.parquet")
    assert job(spark, str(tmp_path)).collect() == job(spark, os.path.join(data_dir, "sf0.001")).collect() != []


def test_features_need_no_merchant_data(spark, data_dir, tmp_path):
    for feed in ("card_transactions", "customer_profiles", "fraud_reports", "device_fingerprints"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{feed}.parquet"), tmp_path / f"{feed}.parquet")
    assert features.feature_table(spark, str(tmp_path)).count() > 0


def test_features_of_cards_cut_into_spans_are_those_of_whole_cards(spark, data_dir, monkeypatch):
    facts = core.behaviour_table(spark, os.path.join(data_dir, "sf0.001"))
    whole = features.build_feature_table(facts).collect()
    monkeypatch.setattr(history, "BUSY_ROWS", 0)
    assert sorted(features.build_feature_table(facts).collect(), key=str) == sorted(whole, key=str) != []


def test_features_are_not_joined_back_to_their_rows(spark, data_dir):
    """Of the joins in the plan, none is on txn_id: each row carries what its features need."""
    facts = core.behaviour_table(spark, os.path.join(data_dir, "sf0.001"))
    plan = features.build_feature_table(facts)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join \w+, \(txn_id#\d+ = txn_id#\d+\)", plan)


@pytest.mark.parametrize("job", [
    investigate.missed_fraud_patterns,
    reports.behavior_anomalies,
    reports.rank_risk_indicators,
    features.fit_fraud_model,
])
def test_jobs_on_features_need_no_merchant_data(spark, data_dir, tmp_path, job):
    for feed in ("card_transactions", "customer_profiles", "fraud_reports", "device_fingerprints", "legacy_alerts"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{feed}.parquet"), tmp_path / f"{feed}.parquet")
    assert job(spark, str(tmp_path)).columns
