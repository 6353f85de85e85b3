"""Rules, scoring laws, labels and the one-row-per-transaction joins."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from txnrisk.functions import rules
from txnrisk.operators import clean, enrich, scoring

from .builders import facts, ts


def test_high_amount_is_strict_and_exact(spark):
    df = spark.createDataFrame([(1500.00, 500.0), (1500.01, 500.0), (None, 500.0), (10.0, None)],
                               "amount double, spend double")
    got = [r[0] for r in df.select(rules.high_amount(F.col("amount"), F.col("spend"))).collect()]
    assert got == [False, True, False, False]


def test_score_laws(spark):
    names = sorted(rules.RULE_WEIGHTS)
    subsets = [list(c) for k in range(len(names) + 1) for c in itertools.combinations(names, k)]
    df = spark.createDataFrame([(s,) for s in subsets], "r array<string>")
    cols = rules.score_columns(F.col("r"))
    rows = [(tuple(r["r"]), r["s"], r["a"]) for r in df.select(
        "r", cols["risk_score"].alias("s"), cols["recommended_action"].alias("a")).collect()]
    order = {"approve": 0, "review": 1, "block": 2}
    for (r1, s1, a1), (r2, s2, a2) in itertools.product(rows, rows):
        if set(r1) <= set(r2):
            assert s1 <= s2
        if s1 < s2:
            assert order[a1] <= order[a2]
    assert all((s == 0) == (len(r) == 0) and (a == "approve") == (len(r) == 0) for r, s, a in rows)
    assert all(0 <= s <= 100 for _, s, _ in rows)


def test_score_transactions_lists_sorted_rules(spark):
    df = spark.createDataFrame(
        [("T1", "C", True, True, False), ("T2", "C", False, False, False)],
        "txn_id string, card_id string, velocity boolean, high_amount boolean, "
        "domestic_only_international boolean")
    got = {r["txn_id"]: r for r in scoring.score_transactions(df).collect()}
    assert got["T1"]["triggered_rules"] == ["high_amount", "velocity"]
    assert got["T2"]["triggered_rules"] == [] and got["T2"]["recommended_action"] == "approve"


def _reports(spark, rows):
    return spark.createDataFrame(rows, "report_id string, txn_id string, timestamp string, "
                                       "reported_by string, fraud_type string, "
                                       "amount_disputed double, resolution string")


def test_label_cases(spark):
    txns = facts(spark, [{"txn_id": t, "timestamp": "2026-03-01T10:00:00", "amount": 1}
                         for t in ("NONE", "ALARM", "BOTH")]).select("txn_id", "timestamp")
    reps = _reports(spark, [
        ("R1", "ALARM", "2026-03-02T00:00:00", "bank", "counterfeit", 1.0, "false_alarm"),
        ("R2", "BOTH", "2026-03-03 00:00:00Z", "bank", "counterfeit", 1.0, " FALSE_ALARM "),
        ("R3", "BOTH", "04/03/2026 10:30", "bank", "Account_Takeover", 1.0, "Confirmed_Fraud"),
        ("R4", "GHOST", "2026-03-03T00:00:00", "bank", "counterfeit", 1.0, "confirmed_fraud")])
    got = {r["txn_id"]: r for r in enrich.label_fraud(txns, clean.standardize_reports(reps)).collect()}
    assert [got[t]["is_fraud"] for t in ("NONE", "ALARM", "BOTH")] == [False, False, True]
    assert got["BOTH"]["n_reports"] == 2 and got["NONE"]["n_reports"] == 0
    assert got["BOTH"]["fraud_type"] == "account_takeover"
    assert got["BOTH"]["confirmed_at"].replace(tzinfo=None).isoformat() == "2026-03-04T10:30:00"
    assert len(got) == 3


def test_filed_at_formats(spark):
    df = spark.createDataFrame([(s,) for s in (
        "2026-03-01T10:00:00", "2026-03-01 10:00:00", "2026-03-01T10:00:00Z", " 2026-03-01 10:00:00Z ",
        "01/03/2026 10:00", "n/a", None, "2026-03-01T10:00:00ZZ")], "t string")
    from txnrisk.functions.time import parse_filed_at
    got = [r[0] for r in df.select(parse_filed_at("t")).collect()]
    assert all(g is not None and g.replace(tzinfo=None) == ts("2026-03-01T10:00:00").replace(tzinfo=None)
               for g in got[:5])
    assert got[5:] == [None, None, None]


def test_sessions_reduce_to_one_row(spark):
    txns = facts(spark, [{"txn_id": t, "timestamp": "2026-03-01T10:00:00"} for t in ("T0", "T1", "T3")]
                 ).select("txn_id")
    dev = spark.createDataFrame([
        ("S1", "T1", "Mobile ", "iOS", "Safari", "US", "X", False, True, 1),
        ("S1", "T1", "Mobile ", "iOS", "Safari", "US", "X", False, True, 1),
        ("S5", "T3", "desktop", "Linux", "Chrome", "DE", "Y", None, True, 4),
        ("S3", "T3", "tablet", "iOS", "Safari", "FR", "Z", True, False, 2),
        ("S4", "T3", None, None, None, None, None, False, None, None),
        ("S9", "NOPE", "mobile", "iOS", "Safari", "US", "X", True, True, 1)],
        "session_id string, txn_id string, device_type string, os string, browser string, "
        "ip_country string, ip_city string, is_vpn boolean, is_known_device boolean, "
        "login_attempt_count int")
    got = {r["txn_id"]: r for r in enrich.join_devices(txns, dev).collect()}
    assert len(got) == 3
    assert got["T0"]["session_count"] == 0 and got["T0"]["any_vpn"] is None
    assert got["T1"]["session_count"] == 1 and got["T1"]["device_type"] == "mobile"
    t3 = got["T3"]
    assert (t3["session_count"], t3["any_vpn"], t3["all_known"], t3["max_login_attempts"]) == (3, True, False, 4)
    assert t3["device_type"] == "tablet"


def test_unknown_card_and_merchant_keep_their_row(spark):
    raw = spark.createDataFrame(
        [("T1", ts("2026-03-01T10:00:00"), "CARD-X", "M-X", 10.0, "usd", "Retail ", "us", "ONLINE", True)],
        "txn_id string, timestamp timestamp, card_id string, merchant_id string, amount double, "
        "currency string, merchant_category string, country string, channel string, "
        "is_international boolean")
    empty_dev = spark.createDataFrame([], "session_id string, txn_id string, device_type string, "
                                          "os string, browser string, ip_country string, "
                                          "ip_city string, is_vpn boolean, is_known_device boolean, "
                                          "login_attempt_count int")
    reps = _reports(spark, [])
    merchants = spark.createDataFrame([], "merchant_id string, name string, category string, "
                                          "country string, risk_score int, "
                                          "avg_transaction_amount double, monthly_volume int")
    profiles = spark.createDataFrame([], "customer_id string, card_id string, age bigint, "
                                         "income_bracket string, account_age_months bigint, "
                                         "avg_monthly_spend double, home_country string, "
                                         "typical_categories array<string>, credit_limit bigint, "
                                         "domestic_only boolean")
    e = enrich.enrich_transactions(raw, empty_dev, reps, merchants, profiles).collect()
    assert len(e) == 1
    r = e[0]
    assert (r["currency"], r["merchant_category"], r["country"], r["channel"]) == ("USD", "retail", "US", "online")
    assert r["customer_id"] is None and r["merchant_name"] is None and r["is_fraud"] is False
    flags = scoring.rule_flags(spark.createDataFrame(
        [(r["amount"], None, None, None, None)],
        "amount decimal(18,2), avg_monthly_spend double, count_10m long, "
        "is_international_calc boolean, domestic_only boolean")).collect()[0]
    assert not flags["high_amount"] and not flags["velocity"] and not flags["domestic_only_international"]
