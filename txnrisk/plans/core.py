"""Building blocks shared by the jobs: the cleaned transaction set and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean, enrich
from ..sources.tables import Lake, materialize

BEHAVIOUR_COLUMNS = (
    "txn_id", "card_id", "timestamp", "amount", "merchant_id", "merchant_category", "channel", "country", "is_fraud",
    "fraud_type", "confirmed_at", "session_count", "any_vpn", "all_known", "device_type", "os", "browser", "ip_country",
    "customer_id", "avg_monthly_spend", "home_country", "typical_categories", "domestic_only")


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """The wide labelled fact table computed from the raw feeds under ``root``."""
    lake = Lake(spark, root)
    return enrich.enrich_transactions(
        lake.card_transactions, lake.device_fingerprints, lake.fraud_reports,
        lake.merchant_directory, lake.customer_profiles)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated, standardised transactions (no joins)."""
    return clean.clean_transactions(Lake(spark, root).card_transactions)


def transaction_table(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated transactions written once, for jobs that read them several times."""
    return materialize(spark, transactions(spark, root), "transactions")


def profiled_table(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the de-duplicated transactions with their cardholder's profile, written once.

    For jobs on a card's behaviour, which need no sessions, reports or merchants.
    """
    rows = enrich.join_customers(transactions(spark, root), Lake(spark, root).customer_profiles)
    return materialize(spark, rows.select(*columns), "profiled-transactions")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with fraud labels only: enough for rate reports by transaction fields."""
    lake = Lake(spark, root)
    return enrich.label_fraud(clean.clean_transactions(lake.card_transactions),
                              clean.standardize_reports(lake.fraud_reports))


def labelled_with_devices(spark: SparkSession, root: str) -> DataFrame:
    """Labelled transactions with their device context, joined while both are partitioned by txn_id."""
    return enrich.join_devices(labelled(spark, root), Lake(spark, root).device_fingerprints)


def behaviour_table(spark: SparkSession, root: str) -> DataFrame:
    """The columns of the fact table that features are made from, written once.

    None of them comes from the merchant directory, so the rows are not moved to join it.
    """
    rows = enrich.join_customers(labelled_with_devices(spark, root), Lake(spark, root).customer_profiles)
    return materialize(spark, rows.select(*BEHAVIOUR_COLUMNS), "behaviour")


def labelled_with_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Labelled transactions with merchant master data."""
    return enrich.join_merchants(labelled(spark, root), Lake(spark, root).merchant_directory)


def enriched_table(spark: SparkSession, root: str, path: str | None = None,
                   published: bool = False) -> DataFrame:
    """The fact table written once and read back.

    The published table is partitioned by txn_date; an intermediate copy for
    jobs that read the fact table several times is written without
    partitions (fewer, larger files, no partition discovery on re-read).
    """
    by = ("txn_date",) if published else ()
    return materialize(spark, enriched(spark, root), "enriched_transactions", by, path)
