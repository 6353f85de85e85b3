"""Small hand-built inputs for the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

FACT_SCHEMA = (
    "txn_id string, timestamp timestamp, card_id string, merchant_id string, amount decimal(18,2), "
    "currency string, merchant_category string, country string, channel string, "
    "is_international boolean, txn_date date, session_count int, any_vpn boolean, "
    "all_known boolean, max_login_attempts int, device_type string, os string, browser string, "
    "ip_country string, ip_city string, is_fraud boolean, is_reported boolean, n_reports int, "
    "fraud_type string, confirmed_at timestamp, merchant_name string, merchant_risk_score int, "
    "merchant_avg_amount double, merchant_monthly_volume int, merchant_listed_category string, "
    "customer_id string, age bigint, income_bracket string, account_age_months bigint, "
    "avg_monthly_spend double, home_country string, typical_categories array<string>, "
    "credit_limit bigint, domestic_only boolean")


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def facts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact-table rows with defaults for every column not given."""
    names = [f.split(" ")[0] for f in FACT_SCHEMA.split(", ")]
    defaults = {"card_id": "CARD-1", "merchant_id": "M-1", "merchant_category": "retail",
                "channel": "online", "country": "US", "currency": "USD", "session_count": 0,
                "is_fraud": False, "is_reported": False, "n_reports": 0}
    data = []
    for r in rows:
        full = dict(defaults, **r)
        if isinstance(full.get("timestamp"), str):
            full["timestamp"] = ts(full["timestamp"])
        if isinstance(full.get("confirmed_at"), str):
            full["confirmed_at"] = ts(full["confirmed_at"])
        if full.get("amount") is not None:
            from decimal import Decimal
            full["amount"] = Decimal(str(full["amount"]))
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, FACT_SCHEMA)
