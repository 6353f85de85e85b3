"""Per-transaction feature jobs and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import MONEY
from ..functions.time import utc_date
from ..operators import history
from . import core, expected_sql

FEATURE_COLUMNS = (
    "txn_id", "card_id", "timestamp", "txn_date", "amount", "channel", "merchant_category",
    "is_fraud", "count_10m", "sum_10m", "count_1h", "sum_1h", "count_24h", "sum_24h",
    "seconds_since_prev", "n_merchants_10m", "n_categories_10m", "prior_n", "amount_zscore",
    "amount_to_prior_mean", "amount_to_monthly_spend", "unusual_category", "first_category_use",
    "atypical_time", "any_vpn", "all_known", "prior_device_fraud", "is_international_calc",
    "ip_country_mismatch", "domestic_only")


def rolling_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per-card count and amount over the last 10 minutes, hour and day."""
    h = history.history_features(core.transaction_table(spark, root), carry=("timestamp",))
    return h.select("txn_id", "card_id", "timestamp", "count_10m", "sum_10m", "count_1h",
                    "sum_1h", "count_24h", "sum_24h", "seconds_since_prev")


def merchant_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct merchants and categories and the amount range per card over the last 10 minutes."""
    h = history.history_features(core.transaction_table(spark, root))
    return h.select("txn_id", "n_merchants_10m", "n_categories_10m", "min_amount_10m",
                    "max_amount_10m")


def amount_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each amount against the card's earlier amounts and the profile's monthly spend."""
    rows = core.profiled_table(spark, root, "txn_id", "card_id", "timestamp", "amount", "merchant_id", "merchant_category",
                               "avg_monthly_spend")
    return history.amount_deviation(history.history_features(rows, carry=("avg_monthly_spend",)))


def atypical_time(spark: SparkSession, root: str) -> DataFrame:
    """Whether a transaction falls in a 6-hour UTC block the card rarely uses."""
    return history.atypical_time(history.history_features(core.transaction_table(spark, root)))


def unusual_category(spark: SparkSession, root: str) -> DataFrame:
    """Category outside the profile's typical ones, and a card's first use of a category."""
    return history.unusual_category(core.profiled_table(
        spark, root, "txn_id", "card_id", "timestamp", "merchant_category", "customer_id", "typical_categories"))


def device_trust(spark: SparkSession, root: str) -> DataFrame:
    """Trust score per transaction with a session, from known-device status, VPN use and earlier
    confirmed fraud on the device.
    """
    return history.device_trust(core.enriched_table(spark, root))


def geo_features(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed international flag, IP-country mismatch and the domestic-only flag."""
    return history.geo_features(core.enriched(spark, root))


def velocity_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of rapid transactions on one card in which the velocity rule fires."""
    labelled = core.materialize(spark, core.labelled(spark, root), "labelled")
    return history.velocity_attacks(history.card_history(
        labelled, carry=("merchant_id", "merchant_category", "is_fraud")))


def build_feature_table(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feature of a transaction next to its label, one row per fact row.

    ``enriched`` should be a materialised fact table: it is read by several
    branches (history, busy cards, device confirmations). Each row is shuffled once,
    to the rest of its card, and carries what all features need: none is joined
    back to the row it came from.
    """
    rows = enriched.withColumns({
        "unusual_category": history.is_unusual_category(),
        "is_international_calc": history.international_calc(),
        "ip_country_mismatch": F.when(F.col("session_count") > 0, F.col("ip_country") != F.col("country"))})
    passed = ("timestamp", "channel", "merchant_category", "is_fraud", "avg_monthly_spend", "unusual_category",
              "domestic_only", "is_international_calc", "ip_country_mismatch")
    sessions = ("session_count", "device_type", "os", "browser", "any_vpn", "all_known")
    confirmed = history.card_confirmations(enriched)
    no_card = confirmed.where(F.col("card_id").isNull()).agg(F.flatten(F.collect_list("confirmations")).alias("no_card"))
    carry = tuple(dict.fromkeys((*passed, *sessions, *keep)))
    timed = history.card_history(rows, carry=carry, per_card=confirmed.where(F.col("card_id").isNotNull()))
    timed = timed.crossJoin(F.broadcast(no_card))
    dev, atyp = history.deviation_columns(), history.atypical_columns()
    of_card = F.when(F.col("card_id").isNull(), F.col("no_card")).otherwise(F.col("confirmations"))
    timed = timed.withColumns({
        "amount_to_monthly_spend": F.try_divide(F.col("amount").cast("double"), F.col("avg_monthly_spend").cast("double")),
        "amount_zscore": dev["amount_zscore"], "amount_to_prior_mean": dev["amount_to_prior_mean"],
        "atypical_time": atyp["atypical_time"], "first_category_use": history.is_first_category_use(),
        "prior_device_fraud": history.prior_device_fraud(of_card)})
    # Rows without a timestamp have no history and no place in a device's.
    untimed = rows.where(F.col("timestamp").isNull()).select(
        "txn_id", "card_id", F.col("amount").cast(MONEY).alias("amount"),
        *(c for c in carry if c not in ("any_vpn", "all_known")))
    out = timed.unionByName(untimed, allowMissingColumns=True).withColumn("txn_date", utc_date("timestamp"))
    return out.select(*FEATURE_COLUMNS, *keep)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with velocity, behaviour, device and geographic features."""
    return build_feature_table(core.behaviour_table(spark, root))


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written once and read back, for jobs that read it repeatedly."""
    return core.materialize(spark, feature_table(spark, root), "labelled_features")


# Expected-result SQL (DuckDB) for the features above, used by the tests: plain
# per-card windows, the direct statement of each feature.
_HIST = "WITH " + expected_sql.ENRICHED + """,
x AS (SELECT *, CAST(epoch("timestamp") AS BIGINT) AS s FROM e WHERE "timestamp" IS NOT NULL)"""


def _frame(seconds: int) -> str:
    return f"(PARTITION BY card_id ORDER BY s RANGE BETWEEN {seconds - 1} PRECEDING AND CURRENT ROW)"


ROLLING_VELOCITY_SQL = _HIST + f"""
SELECT txn_id, card_id, "timestamp",
       count(*) OVER {_frame(600)} AS count_10m,
       CAST(coalesce(sum(amount) OVER {_frame(600)}, 0) AS DECIMAL(18,2)) AS sum_10m,
       count(*) OVER {_frame(3600)} AS count_1h,
       CAST(coalesce(sum(amount) OVER {_frame(3600)}, 0) AS DECIMAL(18,2)) AS sum_1h,
       count(*) OVER {_frame(86400)} AS count_24h,
       CAST(coalesce(sum(amount) OVER {_frame(86400)}, 0) AS DECIMAL(18,2)) AS sum_24h,
       s - lag(s) OVER (PARTITION BY card_id ORDER BY s, txn_id) AS seconds_since_prev
FROM x
UNION ALL
SELECT txn_id, card_id, "timestamp", NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM e WHERE "timestamp" IS NULL"""

MERCHANT_DIVERSITY_SQL = _HIST + f"""
SELECT txn_id,
       CAST(count(DISTINCT merchant_id) OVER {_frame(600)} AS INTEGER) AS n_merchants_10m,
       CAST(count(DISTINCT merchant_category) OVER {_frame(600)} AS INTEGER) AS n_categories_10m,
       min(amount) OVER {_frame(600)} AS min_amount_10m,
       max(amount) OVER {_frame(600)} AS max_amount_10m
FROM x
UNION ALL
SELECT txn_id, NULL, NULL, NULL, NULL FROM e WHERE "timestamp" IS NULL"""

_PRIOR = "(PARTITION BY card_id ORDER BY s, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

AMOUNT_DEVIATION_SQL = _HIST + f""",
h AS (
  SELECT txn_id, amount, avg_monthly_spend,
         count(amount) OVER {_PRIOR} AS n,
         sum(amount) OVER {_PRIOR} AS sm,
         sum(CAST(amount AS DECIMAL(38,4)) * amount) OVER {_PRIOR} AS sq
  FROM x),
m AS (
  SELECT *, CAST(sm AS DOUBLE) / nullif(n, 0) AS prior_mean,
         CASE WHEN n >= 2 THEN sqrt(greatest(CAST(n * sq - sm * sm AS DOUBLE), 0)
                                    / (CAST(n AS DOUBLE) * (n - 1))) END AS prior_std
  FROM h)
SELECT txn_id, n AS prior_n, prior_mean, prior_std,
       CAST(amount AS DOUBLE) / nullif(prior_mean, 0) AS amount_to_prior_mean,
       CASE WHEN n >= 2 AND prior_std <> 0 THEN (CAST(amount AS DOUBLE) - prior_mean) / prior_std END
         AS amount_zscore,
       CAST(amount AS DOUBLE) / nullif(CAST(avg_monthly_spend AS DOUBLE), 0) AS amount_to_monthly_spend
FROM m
UNION ALL
SELECT txn_id, NULL, NULL, NULL, NULL, NULL, NULL
FROM e WHERE "timestamp" IS NULL"""

ATYPICAL_TIME_SQL = _HIST + f""",
b AS (SELECT *, CAST(floor(hour(timezone('UTC', "timestamp")) / 6) AS INTEGER) AS blk FROM x),
h AS (
  SELECT txn_id, blk, count(*) OVER {_PRIOR} AS n,
         CASE blk WHEN 0 THEN count(*) FILTER (WHERE blk = 0) OVER {_PRIOR}
                  WHEN 1 THEN count(*) FILTER (WHERE blk = 1) OVER {_PRIOR}
                  WHEN 2 THEN count(*) FILTER (WHERE blk = 2) OVER {_PRIOR}
                  ELSE count(*) FILTER (WHERE blk = 3) OVER {_PRIOR} END AS same
  FROM b)
SELECT txn_id, blk AS time_block,
       CASE WHEN n >= 5 THEN CAST(same AS DOUBLE) / n END AS prior_block_share,
       CASE WHEN n >= 5 THEN CAST(same AS DOUBLE) / n < 0.10 END AS atypical_time
FROM h
UNION ALL
SELECT txn_id, NULL, NULL, NULL FROM e WHERE "timestamp" IS NULL"""

UNUSUAL_CATEGORY_SQL = "WITH " + expected_sql.ENRICHED + """,
f AS (SELECT card_id, merchant_category,
             arg_min(txn_id, ("timestamp", txn_id)) AS first_txn
      FROM e WHERE "timestamp" IS NOT NULL AND merchant_category IS NOT NULL
      GROUP BY card_id, merchant_category)
SELECT e.txn_id,
       CASE WHEN e."timestamp" IS NOT NULL AND e.customer_id IS NOT NULL AND e.merchant_category IS NOT NULL
                 AND e.typical_categories IS NOT NULL
            THEN NOT coalesce(list_contains(list_transform(e.typical_categories, lambda c: lower(trim(c))),
                                            e.merchant_category), false) END AS unusual_category,
       CASE WHEN e.merchant_category IS NOT NULL AND e."timestamp" IS NOT NULL
            THEN f.first_txn = e.txn_id END AS first_category_use
FROM e LEFT JOIN f ON f.card_id = e.card_id AND f.merchant_category = e.merchant_category"""

GEO_FEATURES_SQL = "WITH " + expected_sql.ENRICHED + """
SELECT txn_id,
       CASE WHEN upper(trim(country)) IS NOT NULL AND upper(trim(home_country)) IS NOT NULL
            THEN upper(trim(country)) <> upper(trim(home_country)) END AS is_international_calc,
       is_international AS is_international_given,
       CASE WHEN session_count > 0 THEN ip_country <> country END AS ip_country_mismatch,
       domestic_only
FROM e"""


def fit_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability for transactions after the cutoff, from a model trained before it."""
    from ..operators import model

    rows = core.materialize(spark, build_feature_table(core.behaviour_table(spark, root),
                                                       keep=("confirmed_at",)), "model_features")
    return model.fit_fraud_model(rows)

DEVICE_TRUST_SQL = "WITH " + expected_sql.ENRICHED + """,
dev AS (SELECT * FROM e WHERE session_count > 0 AND "timestamp" IS NOT NULL),
pdf AS (
  SELECT d.txn_id, d.any_vpn, d.all_known,
         EXISTS (SELECT 1 FROM dev o WHERE o.txn_id <> d.txn_id AND o.is_fraud
                   AND o.confirmed_at < d."timestamp"
                   AND o.card_id IS NOT DISTINCT FROM d.card_id
                   AND o.device_type IS NOT DISTINCT FROM d.device_type
                   AND o.os IS NOT DISTINCT FROM d.os
                   AND o.browser IS NOT DISTINCT FROM d.browser) AS prior_device_fraud
  FROM dev d)
SELECT txn_id, any_vpn, all_known, prior_device_fraud,
       CAST(greatest(0, 100 - (CASE WHEN all_known IS NULL THEN 20 WHEN NOT all_known THEN 40 ELSE 0 END)
                         - (CASE WHEN any_vpn IS NULL THEN 15 WHEN any_vpn THEN 30 ELSE 0 END)
                         - (CASE WHEN prior_device_fraud THEN 30 ELSE 0 END)) AS INTEGER) AS trust_score
FROM pdf"""

VELOCITY_ATTACKS_SQL = _HIST + f""",
v AS (
  SELECT *, count(*) OVER {_frame(600)} AS count_10m,
         s - lag(s) OVER (PARTITION BY card_id ORDER BY s, txn_id) AS gap
  FROM x),
b AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY card_id ORDER BY s, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS burst
  FROM v),
g AS (
  SELECT card_id, min(s) AS s0, max(s) AS s1, count(*) AS n_txns,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
         CAST(count(DISTINCT merchant_id) AS INTEGER) AS n_merchants,
         CAST(count(DISTINCT merchant_category) AS INTEGER) AS n_categories,
         max(count_10m) AS max_count_10m, count(*) FILTER (WHERE is_fraud) AS n_fraud
  FROM b GROUP BY card_id, burst)
SELECT card_id, to_timestamp(s0) AS burst_start, to_timestamp(s1) AS burst_end, s1 - s0 AS duration_s,
       n_txns, total_amount, n_merchants, n_categories, max_count_10m, n_fraud
FROM g WHERE max_count_10m > 5"""

FEATURE_TABLE_SQL = "WITH " + expected_sql.ENRICHED + f""",
rv AS ({ROLLING_VELOCITY_SQL}), md AS ({MERCHANT_DIVERSITY_SQL}), ad AS ({AMOUNT_DEVIATION_SQL}),
uc AS ({UNUSUAL_CATEGORY_SQL}), tb AS ({ATYPICAL_TIME_SQL}), dt AS ({DEVICE_TRUST_SQL}),
gf AS ({GEO_FEATURES_SQL})
SELECT e.txn_id, e.card_id, e."timestamp", e.txn_date, e.amount, e.channel, e.merchant_category,
       e.is_fraud, rv.count_10m, rv.sum_10m, rv.count_1h, rv.sum_1h, rv.count_24h, rv.sum_24h,
       rv.seconds_since_prev, md.n_merchants_10m, md.n_categories_10m, ad.prior_n, ad.amount_zscore,
       ad.amount_to_prior_mean, ad.amount_to_monthly_spend, uc.unusual_category,
       uc.first_category_use, tb.atypical_time, dt.any_vpn, dt.all_known, dt.prior_device_fraud,
       gf.is_international_calc, gf.ip_country_mismatch, gf.domestic_only
FROM e
LEFT JOIN rv ON rv.txn_id = e.txn_id LEFT JOIN md ON md.txn_id = e.txn_id
LEFT JOIN ad ON ad.txn_id = e.txn_id LEFT JOIN uc ON uc.txn_id = e.txn_id
LEFT JOIN tb ON tb.txn_id = e.txn_id LEFT JOIN dt ON dt.txn_id = e.txn_id
LEFT JOIN gf ON gf.txn_id = e.txn_id"""
