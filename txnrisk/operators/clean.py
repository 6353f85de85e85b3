"""Standardising, de-duplicating, validating and reshaping raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import domains
from ..functions.numeric import money
from ..functions.text import in_domain, lower_trim, upper_trim
from ..functions.time import parse_filed_at
from ..sources.tables import materialize

TXN_COLUMNS = ("txn_id", "timestamp", "card_id", "merchant_id", "amount", "currency",
               "merchant_category", "country", "channel", "is_international")
PROFILE_COLUMNS = ("customer_id", "card_id", "age", "income_bracket", "account_age_months",
                   "avg_monthly_spend", "home_country", "typical_categories", "credit_limit",
                   "domestic_only")
REPORT_COLUMNS = ("report_id", "txn_id", "filed_at", "reported_by", "fraud_type",
                  "amount_disputed", "resolution")


def _first_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[tuple[Column, bool]]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (column, descending), nulls last.

    The remaining columns, ascending with nulls last, break ties. This is an
    aggregation (minimum of a struct of sort keys), so copies of a hot key
    collapse in the map-side partial aggregate before any shuffle. The row is read
    back from the keys that break ties, so each value travels once.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = []
    for i, (c, descending) in enumerate([*order, *((F.col(c), False) for c in rest)]):
        fields += [c.isNull().alias(f"n{i}"), (-c if descending else c).alias(f"v{i}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    row = [F.col(f"_best.v{i}").alias(c) for i, c in enumerate(rest, len(order))]
    return best.select(*keys, *row).select(*df.columns)


def deduplicate(df: DataFrame, keys: Sequence[str],
                order: Sequence[tuple[str | Column, bool]]) -> DataFrame:
    """One row per key, the first by ``order`` ((column, descending) pairs), nulls last.

    Remaining columns break ties, ascending with nulls last. Built on partial
    aggregation, so a hot key is reduced map-side before the shuffle.
    """
    return _first_per_key(df, keys, [(F.col(c) if isinstance(c, str) else c, d) for c, d in order])


def validate(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Add ``failed_checks`` (sorted names of the checks a row fails) and ``is_valid``.

    A check expression is true when the row fails it; a null result counts as
    passed, so an unknown value fails only through a dedicated missing-value check.
    """
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in sorted(checks)]))
    return df.withColumn("failed_checks", failed).withColumn(
        "is_valid", F.size("failed_checks") == 0)


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their failed checks) of a validated frame."""
    return tagged.filter("is_valid"), tagged.filter(~F.col("is_valid"))


def transaction_text_rules() -> dict[str, Column]:
    """Typed, trimmed and domain-checked transaction columns."""
    return {
        "txn_id": F.trim("txn_id"),
        "timestamp": F.col("timestamp"),
        "card_id": F.trim("card_id"),
        "merchant_id": F.trim("merchant_id"),
        "amount": money(F.col("amount")),
        "currency": in_domain(upper_trim("currency"), domains.CURRENCIES),
        "merchant_category": in_domain(lower_trim("merchant_category"), domains.CATEGORIES),
        "country": in_domain(upper_trim("country"), domains.COUNTRIES),
        "channel": in_domain(lower_trim("channel"), domains.CHANNELS),
        "is_international": F.col("is_international"),
    }


def standardize_transactions(raw: DataFrame) -> DataFrame:
    """Fix types and normalise text, one row per input row.

    ``failed_fields`` lists, sorted, the columns that were set in the input and
    became null because they could not be typed or fell outside their domain.
    """
    rules = transaction_text_rules()
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & rules[c].isNull(), F.lit(c)) for c in sorted(rules)
    ]))
    return raw.select(*[rules[c].alias(c) for c in TXN_COLUMNS], failed.alias("failed_fields"))


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per txn_id: the latest re-send wins, then the larger amount.

    A null timestamp or amount ranks lowest. Rows still tied are identical.
    """
    return _first_per_key(
        raw.select(*TXN_COLUMNS), ["txn_id"],
        [(F.unix_micros("timestamp"), True), (F.col("amount"), True)])


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The transaction set of every downstream job: de-duplicated, then standardised.

    Keyed on the trimmed txn_id, the key of the fact table (ids that differ
    only by blanks are one transaction). The de-duplicating aggregation runs
    partially before its shuffle, so a txn_id re-sent a great many times moves
    one row per map task, and its output stays hash-partitioned on txn_id: the
    session and report joins that follow move no fact rows.
    """
    rules = transaction_text_rules()
    # Without the id as it was sent, which must not decide between rows that tie.
    keyed = raw.select(F.trim("txn_id").alias("_tid"), *TXN_COLUMNS[1:])
    deduped = _first_per_key(
        keyed, ["_tid"], [(F.unix_micros("timestamp"), True), (F.col("amount"), True)])
    return deduped.select(
        F.col("_tid").alias("txn_id"), *[rules[c].alias(c) for c in TXN_COLUMNS[1:]])


def standardize_reports(raw: DataFrame) -> DataFrame:
    """Parse filing times in every sent format and normalise report text."""
    return raw.select(
        F.trim("report_id").alias("report_id"),
        F.trim("txn_id").alias("txn_id"),
        parse_filed_at("timestamp").alias("filed_at"),
        lower_trim("reported_by").alias("reported_by"),
        lower_trim("fraud_type").alias("fraud_type"),
        money(F.col("amount_disputed")).alias("amount_disputed"),
        lower_trim("resolution").alias("resolution"),
    )


def resolution_rank(c: Column) -> Column:
    """Status order used to settle unordered status updates of one report."""
    return (F.when(c == "confirmed_fraud", 0).when(c == "false_alarm", 1)
            .when(c == "pending", 2).when(c.isNotNull(), 3).otherwise(4))


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id from standardised reports."""
    return _first_per_key(
        reports.select(*REPORT_COLUMNS), ["report_id"],
        [(resolution_rank(F.col("resolution")), False), (F.col("filed_at"), False),
         (F.col("amount_disputed"), False)])


def dedup_customers(raw: DataFrame) -> DataFrame:
    """One profile per customer_id: largest account age, then largest spend."""
    return _first_per_key(
        raw.select(*PROFILE_COLUMNS), ["customer_id"],
        [(F.col("account_age_months"), True), (F.col("avg_monthly_spend"), True)])


def profiles_by_card(raw: DataFrame) -> DataFrame:
    """dedup_customers reduced to one profile per card_id, keyed on the trimmed card.

    Cards carry one customer each; should two customers ever share a card the
    smallest customer_id wins so a join on card_id never multiplies rows. One
    shuffle on card_id serves both reductions and the join that follows.
    """
    df = raw.select(*PROFILE_COLUMNS).withColumn("card_key", F.trim("card_id"))
    return _first_per_key(
        df, ["card_key"],
        [(F.col("customer_id"), False), (F.col("account_age_months"), True),
         (F.col("avg_monthly_spend"), True)])


def handle_nulls(profiles: DataFrame, required: Sequence[str] = ("customer_id", "card_id"),
                 defaults: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split profiles into (kept, rejected) and fill documented defaults on kept rows.

    Rejected rows lack a required column. Kept rows get ``income_bracket``
    trimmed and lower-cased, ``unknown`` when missing, and an empty
    ``typical_categories`` list when missing; other values pass unchanged.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    fills = {
        "income_bracket": F.coalesce(lower_trim("income_bracket"), F.lit("unknown")),
        "typical_categories": F.coalesce(F.col("typical_categories"), F.array().cast("array<string>")),
    }
    fills.update(defaults or {})
    kept = profiles.filter(~missing).select(*[fills.get(c, F.col(c)).alias(c) for c in profiles.columns])
    return kept, profiles.filter(missing)


def validate_transactions(std: DataFrame, max_amount: float = 10000) -> DataFrame:
    """Tag each standardised transaction with the checks it fails.

    A check on an unknown value fails only through its ``missing_`` check.
    ``duplicate_txn_id`` marks every row whose txn_id occurs more than once:
    ids are counted with partial aggregation and the repeated ones written and
    joined back. Joined to a written table, the rows of a heavily repeated id
    are split over several tasks; joined to an aggregate they would not be.
    """
    repeated = (std.filter(F.col("txn_id").isNotNull()).groupBy("txn_id")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                .select("txn_id", F.lit(True).alias("_repeated")))
    std = std.join(materialize(std.sparkSession, repeated, "repeated-ids"), "txn_id", "left")
    amount = F.col("amount")
    tests = {
        "amount_above_cap": amount > F.lit(max_amount),
        "amount_not_positive": amount <= 0,
        "duplicate_txn_id": F.coalesce(F.col("_repeated"), F.lit(False)),
        "invalid_category": F.col("merchant_category").isNull(),
        "invalid_channel": F.col("channel").isNull(),
        "invalid_currency": F.col("currency").isNull(),
        "missing_amount": amount.isNull(),
        "missing_timestamp": F.col("timestamp").isNull(),
        "missing_txn_id": F.col("txn_id").isNull(),
    }
    return validate(std, tests).drop("_repeated")


def flatten_categories(customers: DataFrame) -> DataFrame:
    """One row per customer and typical category; customers without any keep one row."""
    return customers.select(
        "customer_id", "card_id",
        F.posexplode_outer("typical_categories").alias("position", "category"),
    ).select("customer_id", "card_id", F.col("position").cast("int"),
             lower_trim("category").alias("category"))
