"""Properties on random small inputs: joins keep one row per transaction, validation splits all rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txnrisk.operators import clean, enrich

UTC = dt.timezone.utc
RAW = ("txn_id string, timestamp timestamp, card_id string, merchant_id string, amount double, "
       "currency string, merchant_category string, country string, channel string, "
       "is_international boolean")

# Rows made up for the tests: few ids so that repeats and re-sends are common.
row = st.tuples(
    st.sampled_from(["T1", "T2", "T3", " T3", "T4"]),
    st.one_of(st.none(), st.integers(0, 5).map(
        lambda h: dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=h))),
    st.sampled_from(["C1", "C2", "C9"]),
    st.sampled_from(["M1", "M2", "MX"]),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 5.5, 20000.0])),
    st.sampled_from(["USD", " eur", "XXX", None]),
    st.sampled_from(["retail", "RETAIL ", "pets", None]),
    st.sampled_from(["US", "uk", None]),
    st.sampled_from(["online", "ATM", "fax", None]),
    st.one_of(st.none(), st.booleans()))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_fact_table_has_one_row_per_transaction(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    dev = spark.createDataFrame([("S1", "T1", "mobile", "iOS", "Safari", "US", "X", True, True, 1),
                                 ("S2", "T1", "tablet", "iOS", "Safari", "US", "X", False, True, 2),
                                 ("S3", "T3", "desktop", "Linux", "Chrome", "DE", "Y", None, None, None)],
                                "session_id string, txn_id string, device_type string, os string, "
                                "browser string, ip_country string, ip_city string, is_vpn boolean, "
                                "is_known_device boolean, login_attempt_count int")
    reports = spark.createDataFrame([("R1", "T1", "2026-03-02T00:00:00", "bank", "counterfeit", 1.0, "confirmed_fraud"),
                                     ("R1", "T1", "2026-03-02T00:00:00", "bank", "counterfeit", 1.0, "false_alarm"),
                                     ("R2", "T2", "n/a", "bank", None, None, None)],
                                    "report_id string, txn_id string, timestamp string, reported_by string, "
                                    "fraud_type string, amount_disputed double, resolution string")
    merchants = spark.createDataFrame([("M1", "One", "retail", "US", 3, 10.0, 5)],
                                      "merchant_id string, name string, category string, country string, "
                                      "risk_score int, avg_transaction_amount double, monthly_volume int")
    profiles = spark.createDataFrame([("P1", "C1", 30, None, 5, 100.0, "US", ["retail"], 1000, True),
                                      ("P1", "C1", 30, None, 5, 100.0, "US", ["retail"], 1000, True)],
                                     "customer_id string, card_id string, age bigint, income_bracket string, "
                                     "account_age_months bigint, avg_monthly_spend double, home_country string, "
                                     "typical_categories array<string>, credit_limit bigint, domestic_only boolean")
    e = enrich.enrich_transactions(raw, dev, reports, merchants, profiles)
    ids = [r["txn_id"] for r in e.collect()]
    assert len(ids) == len(set(ids)) == len({r[0].strip() for r in rows})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_validation_splits_every_row(spark, rows):
    tagged = clean.validate_transactions(clean.standardize_transactions(spark.createDataFrame(rows, RAW)))
    valid, quarantined = clean.split_valid(tagged)
    assert valid.count() + quarantined.count() == len(rows)
    assert quarantined.filter("size(failed_checks) = 0").count() == 0
