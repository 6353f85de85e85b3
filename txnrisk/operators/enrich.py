"""Joins that build the wide, labelled transaction fact table.

Every join is a left join that returns exactly one row per transaction: the
many-sided inputs (sessions, reports) are first reduced to one row per
txn_id with partial aggregation, then joined on the key the transactions are
already partitioned by. Merchant master data is small and fixed; Spark
broadcasts it when its size estimate is under the broadcast threshold and
falls back to a sort-merge join otherwise. Profiles are joined last, on
card_id, where adaptive execution splits a hot card's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.domains import CONFIRMED
from ..functions.text import lower_trim
from ..functions.time import utc_date
from ..sources.tables import materialize
from .clean import PROFILE_COLUMNS, clean_transactions, profiles_by_card, standardize_reports

DEVICE_COLUMNS = ("session_count", "any_vpn", "all_known", "max_login_attempts", "device_type",
                  "os", "browser", "ip_country", "ip_city")
LABEL_COLUMNS = ("is_fraud", "is_reported", "n_reports", "fraud_type", "confirmed_at")
MERCHANT_COLUMNS = ("merchant_name", "merchant_risk_score", "merchant_avg_amount",
                    "merchant_monthly_volume", "merchant_listed_category")
CUSTOMER_COLUMNS = tuple(c for c in PROFILE_COLUMNS if c != "card_id")
TXN_OUT = ("txn_id", "timestamp", "card_id", "merchant_id", "amount", "currency",
           "merchant_category", "country", "channel", "is_international")
ENRICHED_COLUMNS = TXN_OUT + ("txn_date",) + DEVICE_COLUMNS + LABEL_COLUMNS + MERCHANT_COLUMNS \
    + CUSTOMER_COLUMNS


def session_summary(devices: DataFrame) -> DataFrame:
    """Device sessions reduced to one row per txn_id.

    Repeated session rows are dropped first (they are copies), so the count is
    of distinct sessions; the per-transaction aggregate then runs with partial
    aggregation, which keeps a transaction with very many sessions cheap.
    """
    sessions = devices.select(
        F.trim("txn_id").alias("txn_id"), "session_id", lower_trim("device_type").alias("device_type"),
        "os", "browser", "ip_country", "ip_city", "is_vpn", "is_known_device",
        "login_attempt_count").dropDuplicates(["txn_id", "session_id"])
    first = F.min_by(F.struct("device_type", "os", "browser", "ip_country", "ip_city"), "session_id")
    return sessions.groupBy("txn_id").agg(
        F.count(F.lit(1)).cast("int").alias("session_count"),
        F.max("is_vpn").alias("any_vpn"),
        F.min("is_known_device").alias("all_known"),
        F.max("login_attempt_count").alias("max_login_attempts"),
        first.alias("first"),
    ).select("txn_id", "session_count", "any_vpn", "all_known", "max_login_attempts", "first.*")


def report_labels(reports: DataFrame) -> DataFrame:
    """Standardised fraud reports reduced to one label row per txn_id.

    ``fraud_type`` and ``confirmed_at`` come from the earliest confirmed report
    by filing time (unknown times last, then the smallest report_id).
    """
    confirmed = F.col("resolution") == CONFIRMED
    per_report = reports.groupBy("txn_id", "report_id").agg(
        F.max(F.coalesce(confirmed, F.lit(False))).alias("confirmed"),
        F.min(F.when(confirmed, F.struct(
            F.col("filed_at").isNull().alias("unknown_time"), "filed_at", "report_id",
            "fraud_type"))).alias("first_confirmed"))
    return per_report.groupBy("txn_id").agg(
        F.max("confirmed").alias("is_fraud"),
        F.count(F.lit(1)).cast("int").alias("n_reports"),
        F.min("first_confirmed").alias("fc"),
    ).select("txn_id", "is_fraud", F.lit(True).alias("is_reported"), "n_reports",
             F.col("fc.fraud_type").alias("fraud_type"), F.col("fc.filed_at").alias("confirmed_at"))


def merchant_attributes(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        F.trim("merchant_id").alias("merchant_id"),
        F.col("name").alias("merchant_name"),
        F.col("risk_score").alias("merchant_risk_score"),
        F.col("avg_transaction_amount").alias("merchant_avg_amount"),
        F.col("monthly_volume").alias("merchant_monthly_volume"),
        F.col("category").alias("merchant_listed_category"))


def join_devices(txns: DataFrame, devices: DataFrame) -> DataFrame:
    s = session_summary(devices)
    return txns.join(s, "txn_id", "left").withColumn(
        "session_count", F.coalesce("session_count", F.lit(0)))


def label_fraud(txns: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``is_fraud`` and the label columns; ``reports`` are standardised reports."""
    return txns.join(report_labels(reports), "txn_id", "left").withColumns({
        "is_fraud": F.coalesce("is_fraud", F.lit(False)),
        "is_reported": F.coalesce("is_reported", F.lit(False)),
        "n_reports": F.coalesce("n_reports", F.lit(0)),
    })


def join_merchants(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    return txns.join(merchant_attributes(merchants), "merchant_id", "left")


def join_customers(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the cardholder's profile; ``profiles`` is raw customer_profiles.

    The reduced profiles are written first. Adaptive execution splits a hot
    card's rows over several tasks only if the other side comes straight from
    its own shuffle, not from an aggregation behind it.
    """
    p = materialize(profiles.sparkSession, profiles_by_card(profiles).select("card_key", *CUSTOMER_COLUMNS), "profiles")
    return (txns.join(p, txns["card_id"] == p["card_key"], "left").drop("card_key"))


def enrich_transactions(txns: DataFrame, devices: DataFrame, reports: DataFrame,
                        merchants: DataFrame, profiles: DataFrame) -> DataFrame:
    """The wide labelled fact table, one row per distinct txn_id of the raw feed.

    Inputs are the raw feeds. Joins on txn_id come first, while the rows are
    partitioned on that key; the card_id join comes last.
    """
    t = clean_transactions(txns).withColumn("txn_date", utc_date("timestamp"))
    t = join_devices(t, devices)
    t = label_fraud(t, standardize_reports(reports))
    t = join_merchants(t, merchants)
    t = join_customers(t, profiles)
    return t.select(*ENRICHED_COLUMNS)
