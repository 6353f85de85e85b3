"""Publishing the analytics zone and the idempotent daily refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from txnrisk.plans import core, features, merge, publish, reports

from .builders import facts, ts
from .compare import assert_same


def test_publish_counts_match_sources(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "analytics")
    got = {r["table_name"]: r for r in publish.publish_analytics(spark, root, out).collect()}
    e = core.enriched(spark, root)
    assert got["labelled_features"]["n_rows"] == features.build_feature_table(e).count()
    folders = [d for d in os.listdir(f"{out}/labelled_features") if d.startswith("txn_date=")]
    assert got["labelled_features"]["n_partitions"] == len(folders)
    assert got["merchant_scorecards"]["n_rows"] == reports.merchant_scorecard(spark, root).count()
    assert got["customer_behavior"]["n_rows"] == reports.customer_baselines(spark, root).count()
    again = {r["table_name"]: r["n_rows"] for r in publish.publish_analytics(spark, root, out).collect()}
    assert again == {k: v["n_rows"] for k, v in got.items()}


def test_a_failed_gate_leaves_published_tables_alone(spark, data_dir, tmp_path, monkeypatch):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "analytics")
    kept = spark.createDataFrame([(1,)], "published_earlier int")
    kept.write.parquet(f"{out}/merchant_scorecards")
    report = {r["check"]: r["passed"] for r in publish.publish_when_passed(spark, root, out).collect()}
    assert report["all"] is False
    assert os.listdir(out) == ["merchant_scorecards"]
    assert spark.read.parquet(f"{out}/merchant_scorecards").collect() == kept.collect()
    passed = spark.createDataFrame([("all", 1, 0, True)], "check string, n_batches long, n_failed_batches long, passed boolean")
    monkeypatch.setattr(publish.quality_jobs, "quality_report", lambda *_: passed)
    publish.publish_when_passed(spark, root, out)
    assert "merchant_id" in spark.read.parquet(f"{out}/merchant_scorecards").columns


def test_refresh_rerun_changes_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    lake = str(tmp_path / "lake")
    blocked = {r["step"] for r in publish.daily_refresh(spark, root, lake, "2026-03-01").collect()}
    assert "blocked:publishing" in blocked and not os.path.exists(f"{lake}/enriched_transactions")
    steps = {r["step"]: r for r in publish.daily_refresh(spark, root, lake, "2026-03-02").collect()}
    assert steps["gate:all"]["n_failed"] == 0 and "rewrite:enriched_transactions" in steps
    first = spark.read.parquet(f"{lake}/enriched_transactions").collect()
    publish.daily_refresh(spark, root, lake, "2026-03-02").collect()
    second = spark.read.parquet(f"{lake}/enriched_transactions").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    dates = {r["txn_date"] for r in first if r["txn_date"]}
    assert max(dates).isoformat() == "2026-03-02"
    days = spark.read.parquet(f"{lake}/enriched_transactions").filter(F.col("txn_date") == "2026-03-02")
    assert days.count() > 0


TXN = ("txn_id", "timestamp_seconds(unix_seconds(to_timestamp(at))) AS timestamp", "'CARD-0000000001' AS card_id",
       "'MERCH-100001' AS merchant_id", "amount", "'USD' AS currency", "'retail' AS merchant_category", "'US' AS country",
       "'online' AS channel", "false AS is_international")
FACTS = ["txn_id", "timestamp", "amount", "txn_date", "is_fraud", "n_reports"]


def write_feeds(spark, source, root, sends, reports):
    """Made-up transactions (id, time, amount) and reports, beside a few rows of the other feeds."""
    for name in ("customer_profiles", "merchant_directory", "device_fingerprints"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(50).write.parquet(f"{root}/{name}.parquet")
    schema = spark.read.parquet(f"{source}/card_transactions.parquet").schema
    rows = spark.createDataFrame(sends, "txn_id string, at string, amount double").selectExpr(*TXN)
    spark.createDataFrame(rows.collect(), schema).write.parquet(f"{root}/card_transactions.parquet")
    schema = spark.read.parquet(f"{source}/fraud_reports.parquet").schema
    spark.createDataFrame(reports, schema).write.parquet(f"{root}/fraud_reports.parquet")


def made_up_days(days):
    """A hundred transactions a day, two of them reported as fraud: one at once and one the next day."""
    sends = [(f"TXN-{d}{i:03d}", f"2026-03-0{d} 10:{i // 60:02d}:{i % 60:02d}", 10.0 + i) for d in days for i in range(100)]
    reports = [(f"FR-{d}{i}", f"TXN-{d}00{i}", f"2026-03-0{d + i - 1}T12:00:00", "customer", "card_not_present", 11.0,
                "confirmed_fraud") for d in days for i in (1, 2)]
    return sends, reports


def same_facts(spark, lake, root):
    got = spark.read.parquet(f"{lake}/enriched_transactions").select(FACTS).collect()
    want = core.enriched(spark, root).select(FACTS).collect()
    return sorted(map(repr, got)) == sorted(map(repr, want))


def test_refreshed_days_equal_a_table_from_scratch(spark, data_dir, tmp_path):
    """A re-send across midnight, a row without a time, and a day without transactions."""
    root, lake = str(tmp_path / "raw"), str(tmp_path / "lake")
    sends, reports = made_up_days((1, 2))
    sends += [("TXN-1005", "2026-03-02 09:00:00", 77.0), ("TXN-9999", None, 5.0)]
    write_feeds(spark, os.path.join(data_dir, "sf0.001"), root, sends, reports)
    for day in ("2026-03-01", "2026-03-02", "2026-03-03"):
        steps = [r["step"] for r in publish.daily_refresh(spark, root, lake, day).collect()]
        assert "rewrite:enriched_transactions" in steps, steps
    assert spark.read.parquet(f"{lake}/enriched_transactions").count() == 201 and same_facts(spark, lake, root)
    assert spark.read.parquet(f"{lake}/customer_behavior").count() == 1


def test_days_refresh_in_any_order(spark, data_dir, tmp_path):
    """The second day is blocked by a negative amount, mended after the third, and the first then runs again."""
    source, lake = os.path.join(data_dir, "sf0.001"), str(tmp_path / "lake")
    sends, reports = made_up_days((1, 2, 3))
    reports.pop()  # filed on the fourth day
    sends += [("TXN-1005", "2026-03-02 09:00:00", 77.0), ("TXN-1006", "2026-03-03 09:00:00", 78.0)]
    bad, good = str(tmp_path / "bad"), str(tmp_path / "good")
    write_feeds(spark, source, bad, [(i, t, -5.0 if i == "TXN-2050" else a) for i, t, a in sends], reports)
    write_feeds(spark, source, good, sends, reports)
    for root, day, step in ((bad, 1, "rewrite:enriched_transactions"), (bad, 2, "blocked:publishing"),
                            (bad, 3, "rewrite:enriched_transactions")):
        assert step in [r["step"] for r in publish.daily_refresh(spark, root, lake, f"2026-03-0{day}").collect()]
    got = spark.read.parquet(f"{lake}/enriched_transactions").groupBy(F.dayofmonth("txn_date")).count().collect()
    assert {tuple(r) for r in got} == {(1, 99), (3, 101)}  # TXN-1005 has not left the first day yet
    for day in (2, 1):
        publish.daily_refresh(spark, good, lake, f"2026-03-0{day}").collect()
        assert same_facts(spark, lake, good)


def test_gated_publish_equals_sql(spark, data_dir, tmp_path):
    for sample in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sample)
        assert_same(publish.gated_publish(spark, root, str(tmp_path / sample)), root, publish.GATED_PUBLISH_SQL)


def test_a_failing_date_keeps_its_earlier_data(spark, data_dir, tmp_path):
    """Made-up fact rows: in the second run one date has too much fraud, the other has new amounts and a bad row."""
    out, merchants = str(tmp_path / "zone"), spark.read.parquet(os.path.join(data_dir, "sf0.001", "merchant_directory.parquet"))
    reports = spark.createDataFrame([("r1", "2-7", "pending"), ("r2", "2-8", "pending"), ("r2", "2-8", "false_alarm")],
                                    "report_id string, txn_id string, resolution string")

    def rows(amount, frauds):
        return facts(spark, [{"txn_id": f"{d}-{i}", "timestamp": f"2026-03-0{d}T10:00:{i:02d}", "txn_date": dt.date(2026, 3, d),
                              "amount": amount, "is_fraud": i < (frauds if d == 1 else 1), "merchant_id": "M-1"}
                             for d in (1, 2) for i in range(40)])

    def published():
        found = spark.read.parquet(f"{out}/labelled_features").groupBy("txn_date", "amount").count().collect()
        return {(r["txn_date"].day, int(r["amount"]), r["count"]) for r in found}

    first = publish.publish_by_date(rows(5, 1), reports.limit(0), merchants, out).collect()
    assert [tuple(r)[1:] for r in first] == [(0, 40, 1, 0.025, True)] * 2 and published() == {(1, 5, 40), (2, 5, 40)}
    for _ in range(2):  # a rerun adds nothing
        second = {r["txn_date"].day: tuple(r)[1:] for r in publish.publish_by_date(rows(6, 9), reports, merchants, out).collect()}
        assert second == {1: (0, 40, 9, 0.225, False), 2: (1, 39, 1, 1 / 39, True)}
        assert published() == {(1, 5, 40), (2, 6, 39)}
        bad = spark.read.parquet(f"{out}/quarantine").select("txn_id", "reasons").collect()
        assert [tuple(r) for r in bad] == [("2-7", ["unsettled_report"])]
        assert spark.read.parquet(f"{out}/merchant_scorecards").count() and spark.read.parquet(f"{out}/customer_behavior").count()


def test_an_export_moves_a_streamed_transaction(spark):
    """Made-up rows: the export has the transaction on another date and without a channel."""
    columns = "txn_id string, timestamp timestamp, card_id string, merchant_id string, amount decimal(18,2), currency string," \
              " merchant_category string, country string, channel string, is_international boolean"
    streamed = spark.createDataFrame([(i, ts("2026-03-01T23:59:00"), "C", "M", None, "USD", "retail", "US", "atm", None) for i in "ab"], columns)
    batch = spark.createDataFrame([("a", ts("2026-03-02T00:01:00"), "C", "M", None, "USD", "retail", "US", None, None)], columns)
    got = merge.merge_transactions(batch, streamed).select("txn_id", F.dayofmonth("txn_date"), "channel", "source").collect()
    assert {tuple(r) for r in got} == {("a", 2, None, "both"), ("b", 1, "atm", "stream")}
