"""Declared schemas of the raw feeds; reading never infers types."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TRANSACTIONS = _schema(
    ("txn_id", StringType()), ("timestamp", TimestampType()), ("card_id", StringType()),
    ("merchant_id", StringType()), ("amount", DoubleType()), ("currency", StringType()),
    ("merchant_category", StringType()), ("country", StringType()), ("channel", StringType()),
    ("is_international", BooleanType()))

CUSTOMERS = _schema(
    ("customer_id", StringType()), ("card_id", StringType()), ("age", LongType()),
    ("income_bracket", StringType()), ("account_age_months", LongType()),
    ("avg_monthly_spend", DoubleType()), ("home_country", StringType()),
    ("typical_categories", ArrayType(StringType())), ("credit_limit", LongType()),
    ("domestic_only", BooleanType()))

MERCHANTS = _schema(
    ("merchant_id", StringType()), ("name", StringType()), ("category", StringType()),
    ("country", StringType()), ("risk_score", IntegerType()),
    ("avg_transaction_amount", DoubleType()), ("monthly_volume", IntegerType()))

# The report filing time stays text: the feed sends it in several formats.
REPORTS = _schema(
    ("report_id", StringType()), ("txn_id", StringType()), ("timestamp", StringType()),
    ("reported_by", StringType()), ("fraud_type", StringType()),
    ("amount_disputed", DoubleType()), ("resolution", StringType()))

DEVICES = _schema(
    ("session_id", StringType()), ("txn_id", StringType()), ("device_type", StringType()),
    ("os", StringType()), ("browser", StringType()), ("ip_country", StringType()),
    ("ip_city", StringType()), ("is_vpn", BooleanType()), ("is_known_device", BooleanType()),
    ("login_attempt_count", IntegerType()))
