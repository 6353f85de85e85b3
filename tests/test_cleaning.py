"""Standardising, validation, de-duplication and null handling with planted defects."""

from __future__ import annotations

from txnrisk.operators import clean

from .builders import ts

RAW = ("txn_id string, timestamp timestamp, card_id string, merchant_id string, amount double, "
       "currency string, merchant_category string, country string, channel string, "
       "is_international boolean")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_standardize_records_failed_fields(spark):
    t = ts("2026-03-01T10:00:00")
    df = _raw(spark, [(" T1 ", t, "C", "M", 5.0, " usd", "RETAIL ", "uk", "Online", None),
                      ("T2", t, "C", "M", 5.0, "XYZ", "pets", "ZZ", "phone", False),
                      ("T3", t, "C", "M", None, None, None, None, None, None)])
    got = {r["txn_id"]: r for r in clean.standardize_transactions(df).collect()}
    assert (got["T1"]["currency"], got["T1"]["merchant_category"], got["T1"]["country"],
            got["T1"]["channel"], got["T1"]["failed_fields"]) == ("USD", "retail", "UK", "online", [])
    assert got["T2"]["failed_fields"] == ["channel", "country", "currency", "merchant_category"]
    assert got["T3"]["failed_fields"] == []


def test_validate_catches_each_planted_defect(spark):
    t = ts("2026-03-01T10:00:00")
    ok = ("USD", "retail", "US", "online", False)
    df = _raw(spark, [("A", t, "C", "M", 0.0, *ok), ("B", t, "C", "M", -1.0, *ok),
                      ("C", t, "C", "M", None, *ok), ("D", t, "C", "M", 20000.0, *ok),
                      ("E", None, "C", "M", 5.0, *ok), ("F", t, "C", "M", 5.0, *ok),
                      ("F", t, "C", "M", 6.0, *ok), (None, t, "C", "M", 5.0, *ok),
                      ("G", t, "C", "M", 5.0, "USD", "retail", "US", "fax", False),
                      ("H", t, "C", "M", 5.0, *ok)])
    tagged = clean.validate_transactions(clean.standardize_transactions(df))
    got = {(r["txn_id"], tuple(r["failed_checks"])) for r in tagged.collect()}
    assert ("A", ("amount_not_positive",)) in got and ("B", ("amount_not_positive",)) in got
    assert ("C", ("missing_amount",)) in got and ("D", ("amount_above_cap",)) in got
    assert ("E", ("missing_timestamp",)) in got and ("F", ("duplicate_txn_id",)) in got
    assert (None, ("missing_txn_id",)) in got and ("G", ("invalid_channel",)) in got
    assert ("H", ()) in got
    assert tagged.filter("is_valid").count() + tagged.filter("not is_valid").count() == df.count()


def test_dedup_keeps_latest_resend_and_is_idempotent(spark):
    df = _raw(spark, [("T1", ts("2026-03-01T10:00:00"), "C", "M", 5.0, "USD", "retail", "US", "online", False),
                      ("T1", ts("2026-03-01T10:05:00"), "C", "M", 7.0, "USD", "retail", "US", "online", False),
                      ("T1", None, "C", "M", 9.0, "USD", "retail", "US", "online", False),
                      ("T2", ts("2026-03-01T10:00:00"), "C", "M", None, "USD", "retail", "US", "online", False),
                      ("T2", ts("2026-03-01T10:00:00"), "C", "M", 3.0, "USD", "retail", "US", "online", False)])
    once = clean.dedup_transactions(df)
    got = {r["txn_id"]: r["amount"] for r in once.collect()}
    assert got == {"T1": 7.0, "T2": 3.0}
    assert sorted(map(tuple, clean.dedup_transactions(once).collect())) == sorted(map(tuple, once.collect()))


def test_blanks_in_an_id_do_not_decide_between_rows_that_tie(spark):
    t = ts("2026-03-01T10:00:00")
    rows = [(" T1", t, "B", "M", 5.0, "USD", "retail", "US", "online", False), ("T1", t, "A", "M", 5.0, "USD", "retail", "US", "online", False)]
    assert [(r["txn_id"], r["card_id"]) for r in clean.clean_transactions(_raw(spark, rows)).collect()] == [("T1", "A")]


def test_null_handling_and_flattening(spark):
    df = spark.createDataFrame(
        [("C1", "K1", 30, None, 10, 100.0, "US", None, 1000, None),
         ("C2", "K2", 999, " High", 10, 100.0, None, [], 1000, True),
         ("C3", "K3", 40, "low", 10, 100.0, "US", [" Retail", "retail", "GAMBLING"], 1000, False),
         (None, "K4", 40, "low", 10, 100.0, "US", ["retail"], 1000, False)],
        "customer_id string, card_id string, age bigint, income_bracket string, "
        "account_age_months bigint, avg_monthly_spend double, home_country string, "
        "typical_categories array<string>, credit_limit bigint, domestic_only boolean")
    kept, rejected = clean.handle_nulls(df)
    got = {r["customer_id"]: r for r in kept.collect()}
    assert rejected.count() == 1 and len(got) == 3
    assert got["C1"]["income_bracket"] == "unknown" and got["C1"]["typical_categories"] == []
    assert got["C2"]["income_bracket"] == "high" and got["C2"]["age"] == 999
    flat = clean.flatten_categories(df.filter("customer_id is not null")).collect()
    per = {}
    for r in flat:
        per.setdefault(r["customer_id"], []).append((r["position"], r["category"]))
    assert per["C1"] == [(None, None)] and per["C2"] == [(None, None)]
    assert sorted(per["C3"]) == [(0, "retail"), (1, "retail"), (2, "gambling")]
