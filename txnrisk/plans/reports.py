"""Risk reports: fraud rates by category and dimension, merchants, devices, geography, losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, clean, drift, evaluate
from ..sources.tables import Lake
from . import cleaning, core, expected_sql, features


def fraud_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Which merchant categories have the highest fraud rates."""
    return analytics.fraud_rate_by_category(core.labelled(spark, root))


def fraud_rate_by_dims(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate and lift by category, channel and merchant country, plus the overall row."""
    return analytics.fraud_rate_by(core.labelled(spark, root))


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate and lift by UTC hour of day: when in the day fraud concentrates."""
    return analytics.fraud_rate_by_hour(core.labelled(spark, root))


def device_channel_risk(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate and lift by device type, OS and browser (rows with sessions) and by channel, to
    decide where to step up authentication.
    """
    return analytics.device_channel_risk(core.labelled_with_devices(spark, root))


def vpn_fraud_association(spark: SparkSession, root: str) -> DataFrame:
    """VPN use against confirmed fraud: two-by-two counts, rates, relative risk and phi."""
    return analytics.vpn_fraud_association(core.labelled_with_devices(spark, root))


def geo_corridors(spark: SparkSession, root: str) -> DataFrame:
    """The international (home country, transaction country) corridors with the highest fraud
    rates, for enhanced monitoring.
    """
    return analytics.geo_corridors(core.enriched(spark, root))


def fraud_loss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed losses by fraud type, their shares of all losses and of all volume."""
    return analytics.fraud_loss_breakdown(core.labelled(spark, root))


def merchant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per directory merchant: volume, distinct cards, fraud count, rate and losses, and observed
    against listed average ticket.
    """
    return analytics.merchant_scorecard(core.labelled_with_merchants(spark, root),
                                        Lake(spark, root).merchant_directory)


def rescore_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stale 1-10 merchant scores with scores from observed fraud and report the
    change.
    """
    return analytics.rescore_merchants(merchant_scorecard(spark, root))


def merchant_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The merchants with the highest fraud rates among those with enough volume."""
    return analytics.merchant_watchlist(merchant_scorecard(spark, root))


def customer_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural profile per card from history before the cutoff (fraud known by then excluded).
    """
    return analytics.customer_baselines(core.labelled(spark, root))


def report_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate transaction-to-report delay per fraud type, with exact counts."""
    lake = Lake(spark, root)
    return analytics.report_lag_percentiles(clean.dedup_transactions(lake.card_transactions),
                                            clean.standardize_reports(lake.fraud_reports))


def merchant_distinct_cards_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per merchant and day: the reach figure at cluster scale."""
    lake = Lake(spark, root)
    return analytics.merchant_distinct_cards_approx(clean.dedup_transactions(lake.card_transactions))


def behavior_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deviation features ranked by standardised mean difference between fraud and normal rows,
    overall and for account takeover.
    """
    rows = features.build_feature_table(core.behaviour_table(spark, root), keep=("fraud_type",))
    return evaluate.behavior_anomalies(rows)


def rank_risk_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by information value over fixed bins: which ones separate fraud best."""
    return evaluate.rank_risk_indicators(features.feature_rows(spark, root))


def feature_drift(spark: SparkSession, root: str, **settings) -> DataFrame:
    """When to retrain the fraud model: how far each feature has moved, week by week, from the rows it was trained on."""
    return drift.feature_drift(features.feature_rows(spark, root), **settings)



# Expected-result SQL (DuckDB) for the reports above, used by the tests.
_RATE = "CAST(n_fraud AS DOUBLE) / nullif(n_txns, 0)"

FRAUD_RATE_BY_CATEGORY_SQL = "WITH " + expected_sql.LABELLED + f""",
g AS (
  SELECT merchant_category, count(*) AS n_txns, count(*) FILTER (WHERE is_fraud) AS n_fraud,
         CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount
  FROM labelled GROUP BY merchant_category)
SELECT merchant_category, n_txns, n_fraud, {_RATE} AS fraud_rate,
       ({_RATE}) / nullif(CAST(sum(n_fraud) OVER () AS DOUBLE) / sum(n_txns) OVER (), 0) AS lift,
       fraud_amount
FROM g"""

FRAUD_RATE_BY_HOUR_SQL = "WITH " + expected_sql.LABELLED + f""",
g AS (
  SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS n_txns,
         count(*) FILTER (WHERE is_fraud) AS n_fraud,
         CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount
  FROM labelled GROUP BY 1)
SELECT hour, n_txns, n_fraud, {_RATE} AS fraud_rate,
       ({_RATE}) / nullif(CAST(sum(n_fraud) OVER () AS DOUBLE) / sum(n_txns) OVER (), 0) AS lift,
       fraud_amount
FROM g"""

FRAUD_RATE_BY_DIMS_SQL = "WITH " + expected_sql.LABELLED + f""",
long AS (
  SELECT 'merchant_category' AS dimension, merchant_category AS value, is_fraud, amount FROM labelled
  UNION ALL SELECT 'channel', channel, is_fraud, amount FROM labelled
  UNION ALL SELECT 'country', country, is_fraud, amount FROM labelled
  UNION ALL SELECT 'all', NULL, is_fraud, amount FROM labelled),
g AS (
  SELECT dimension, value, count(*) AS n_txns, count(*) FILTER (WHERE is_fraud) AS n_fraud,
         CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount
  FROM long GROUP BY dimension, value)
SELECT dimension, value, n_txns, n_fraud, {_RATE} AS fraud_rate,
       ({_RATE}) / nullif(CAST(sum(n_fraud) OVER (PARTITION BY dimension) AS DOUBLE)
                          / sum(n_txns) OVER (PARTITION BY dimension), 0) AS lift,
       fraud_amount
FROM g"""

FRAUD_LOSS_BREAKDOWN_SQL = "WITH " + expected_sql.LABELLED + """,
g AS (
  SELECT fraud_type, count(*) AS n_fraud,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS loss_amount
  FROM labelled WHERE is_fraud GROUP BY fraud_type
  UNION ALL
  SELECT 'all', count(*) FILTER (WHERE is_fraud),
         CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2))
  FROM labelled),
v AS (SELECT sum(amount) AS volume FROM labelled)
SELECT fraud_type, n_fraud, loss_amount,
       CAST(loss_amount AS DOUBLE) / nullif(CAST((SELECT loss_amount FROM g WHERE fraud_type = 'all') AS DOUBLE), 0)
         AS share_of_losses,
       CAST(loss_amount AS DOUBLE) / nullif(CAST((SELECT volume FROM v) AS DOUBLE), 0) AS share_of_volume
FROM g"""

MERCHANT_SCORECARD_SQL = "WITH " + expected_sql.LABELLED + f""",
known AS (
  SELECT l.*, m.merchant_id IS NOT NULL AS is_known
  FROM labelled l LEFT JOIN merchant_directory m ON trim(m.merchant_id) = l.merchant_id),
overall AS (SELECT CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / nullif(count(*), 0) AS rate FROM labelled),
g AS (
  SELECT merchant_id, count(*) AS n_txns, count(DISTINCT card_id) AS n_cards,
         count(*) FILTER (WHERE is_fraud) AS n_fraud,
         CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount,
         avg(CAST(amount AS DOUBLE)) AS avg_amount
  FROM known WHERE is_known GROUP BY merchant_id)
SELECT trim(m.merchant_id) AS merchant_id, m.name, m.category, m.risk_score AS old_score,
       coalesce(g.n_txns, 0) AS n_txns, coalesce(g.n_cards, 0) AS n_cards,
       coalesce(g.n_fraud, 0) AS n_fraud,
       CAST(g.n_fraud AS DOUBLE) / nullif(g.n_txns, 0) AS fraud_rate,
       (CAST(g.n_fraud AS DOUBLE) / nullif(g.n_txns, 0)) / nullif((SELECT rate FROM overall), 0) AS lift,
       coalesce(g.fraud_amount, CAST(0 AS DECIMAL(18,2))) AS fraud_amount, g.avg_amount,
       CAST(m.avg_transaction_amount AS DOUBLE) AS listed_avg_amount,
       g.avg_amount / nullif(CAST(m.avg_transaction_amount AS DOUBLE), 0) AS ticket_ratio
FROM merchant_directory m LEFT JOIN g ON g.merchant_id = trim(m.merchant_id)"""

DEVICE_CHANNEL_RISK_SQL = "WITH " + expected_sql.ENRICHED + f""",
long AS (
  SELECT 'device_type' AS dimension, device_type AS value, is_fraud FROM e WHERE session_count > 0
  UNION ALL SELECT 'os', os, is_fraud FROM e WHERE session_count > 0
  UNION ALL SELECT 'browser', browser, is_fraud FROM e WHERE session_count > 0
  UNION ALL SELECT 'channel', channel, is_fraud FROM e),
overall AS (SELECT CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / nullif(count(*), 0) AS rate FROM e),
g AS (SELECT dimension, value, count(*) AS n_txns, count(*) FILTER (WHERE is_fraud) AS n_fraud
      FROM long GROUP BY dimension, value)
SELECT dimension, value, n_txns, n_fraud, {_RATE} AS fraud_rate,
       ({_RATE}) / nullif((SELECT rate FROM overall), 0) AS lift
FROM g"""

VPN_FRAUD_ASSOCIATION_SQL = "WITH " + expected_sql.ENRICHED + """,
c AS (
  SELECT count(*) FILTER (WHERE any_vpn AND is_fraud) AS a,
         count(*) FILTER (WHERE any_vpn AND NOT is_fraud) AS b,
         count(*) FILTER (WHERE NOT any_vpn AND is_fraud) AS c,
         count(*) FILTER (WHERE NOT any_vpn AND NOT is_fraud) AS d
  FROM e WHERE session_count > 0 AND any_vpn IS NOT NULL)
SELECT a AS n_vpn_fraud, b AS n_vpn_legit, c AS n_novpn_fraud, d AS n_novpn_legit,
       CAST(a AS DOUBLE) / nullif(a + b, 0) AS rate_vpn, CAST(c AS DOUBLE) / nullif(c + d, 0) AS rate_no_vpn,
       (CAST(a AS DOUBLE) / nullif(a + b, 0)) / nullif(CAST(c AS DOUBLE) / nullif(c + d, 0), 0) AS relative_risk,
       (CAST(a AS DOUBLE) * d - CAST(b AS DOUBLE) * c)
         / nullif(sqrt(CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d)), 0) AS phi
FROM c"""

GEO_CORRIDORS_SQL = "WITH " + expected_sql.ENRICHED + f""",
overall AS (SELECT CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / nullif(count(*), 0) AS rate FROM e),
g AS (SELECT home_country, country, count(*) AS n_txns, count(*) FILTER (WHERE is_fraud) AS n_fraud
      FROM e WHERE home_country IS NOT NULL AND country IS NOT NULL AND home_country <> country
      GROUP BY home_country, country HAVING count(*) >= 30),
ranked AS (SELECT *, {_RATE} AS fraud_rate, ({_RATE}) / nullif((SELECT rate FROM overall), 0) AS lift
           FROM g)
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, n_txns DESC, home_country, country) AS INTEGER)
         AS rank, home_country, country, n_txns, n_fraud, fraud_rate, lift
FROM ranked ORDER BY rank LIMIT 20"""

CUSTOMER_BASELINES_SQL = "WITH " + expected_sql.ENRICHED + """,
h AS (
  SELECT * FROM e
  WHERE "timestamp" IS NOT NULL AND "timestamp" < TIMESTAMPTZ '2026-07-04 00:00:00+00'
    AND NOT coalesce(is_fraud AND confirmed_at < TIMESTAMPTZ '2026-07-04 00:00:00+00', false)),
s AS (
  SELECT card_id, count(*) AS n_txns, avg(CAST(amount AS DOUBLE)) AS avg_amount,
         stddev_samp(CAST(amount AS DOUBLE)) AS std_amount,
         CAST(count(*) FILTER (WHERE is_international) AS DOUBLE)
           / nullif(count(is_international), 0) AS international_share
  FROM h GROUP BY card_id),
c AS (SELECT card_id, merchant_category, count(*) AS n FROM h
      WHERE merchant_category IS NOT NULL GROUP BY card_id, merchant_category),
top AS (SELECT card_id, list(merchant_category ORDER BY n DESC, merchant_category)[1:3] AS top_categories
        FROM c GROUP BY card_id),
hr AS (SELECT card_id, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS n
       FROM h GROUP BY card_id, hour),
hours AS (SELECT card_id, map_from_entries(list((hour, n))) AS hour_counts,
                 arg_min(hour, (-n, hour)) AS peak_hour
          FROM hr GROUP BY card_id)
SELECT s.card_id, n_txns, avg_amount, std_amount, coalesce(top.top_categories, []) AS top_categories,
       hour_counts, peak_hour, international_share
FROM s LEFT JOIN top ON top.card_id = s.card_id LEFT JOIN hours ON hours.card_id = s.card_id"""

MERCHANT_WATCHLIST_SQL = f"""
WITH sc AS ({MERCHANT_SCORECARD_SQL})
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, n_fraud DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, name, category, n_txns, n_fraud, fraud_rate, old_score
FROM sc WHERE n_txns >= 20 AND n_fraud >= 1
ORDER BY rank LIMIT 20"""

RESCORE_MERCHANTS_SQL = f"""
WITH sc AS ({MERCHANT_SCORECARD_SQL}),
g AS (SELECT CAST(sum(n_fraud) AS DOUBLE) / nullif(sum(n_txns), 0) AS g FROM sc),
s AS (SELECT sc.*, g.g, (n_fraud + 50 * g.g) / (n_txns + 50) AS s FROM sc, g)
SELECT merchant_id, old_score, n_txns, n_fraud, fraud_rate,
       CAST(CASE WHEN g IS NULL OR g = 0 THEN 1
                 ELSE least(10, greatest(1, round(5 * s / g))) END AS INTEGER) AS new_score,
       CAST(CASE WHEN g IS NULL OR g = 0 THEN 1
                 ELSE least(10, greatest(1, round(5 * s / g))) END AS INTEGER) - old_score AS score_change
FROM s"""

_ANOMALY = ("amount_zscore", "amount_to_prior_mean", "amount_to_monthly_spend", "count_10m",
            "count_1h", "count_24h", "seconds_since_prev", "n_merchants_10m", "unusual_category",
            "first_category_use", "atypical_time")
_IV_EXTRA = ("any_vpn", "all_known", "prior_device_fraud", "ip_country_mismatch",
             "is_international_calc", "sum_10m", "amount")
_FLAGS = ("unusual_category", "first_category_use", "atypical_time", "any_vpn", "all_known",
          "prior_device_fraud", "ip_country_mismatch", "is_international_calc")


def _unpivot(names: tuple[str, ...]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{n}' AS feature, CAST(CAST({n} AS {'INTEGER' if n in _FLAGS else 'DOUBLE'}) AS DOUBLE) "
        f"AS x, {'TRUE' if n in _FLAGS else 'FALSE'} AS is_bool, is_fraud, fraud_type FROM ft"
        for n in names)


BEHAVIOR_ANOMALIES_SQL = f"""
WITH ft AS (SELECT f.*, l.fraud_type FROM ({features.FEATURE_TABLE_SQL}) f
            JOIN ({cleaning.LABEL_FRAUD_SQL}) l ON l.txn_id = f.txn_id),
long AS ({_unpivot(_ANOMALY)}),
seg AS (SELECT 'all' AS segment, * FROM long WHERE x IS NOT NULL
        UNION ALL SELECT 'account_takeover', * FROM long
        WHERE x IS NOT NULL AND (NOT is_fraud OR fraud_type = 'account_takeover')),
g AS (SELECT segment, feature, count(*) FILTER (WHERE is_fraud) AS n_fraud,
             count(*) FILTER (WHERE NOT is_fraud) AS n_normal,
             avg(x) FILTER (WHERE is_fraud) AS mean_fraud, avg(x) FILTER (WHERE NOT is_fraud) AS mean_normal,
             var_samp(x) FILTER (WHERE is_fraud) AS vf, var_samp(x) FILTER (WHERE NOT is_fraud) AS vn
      FROM seg GROUP BY segment, feature),
s AS (SELECT *, CASE WHEN sqrt((vf + vn) / 2) <> 0 THEN (mean_fraud - mean_normal) / sqrt((vf + vn) / 2) END
                  AS smd FROM g)
SELECT segment, feature, n_fraud, n_normal, mean_fraud, mean_normal, smd,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY abs(smd) DESC NULLS LAST, feature) AS INTEGER)
         AS rank
FROM s"""

RANK_RISK_INDICATORS_SQL = f"""
WITH ft AS (SELECT f.*, NULL AS fraud_type FROM ({features.FEATURE_TABLE_SQL}) f),
long AS ({_unpivot(_ANOMALY + _IV_EXTRA)}),
rng AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature),
b AS (SELECT l.feature, l.is_fraud,
             CASE WHEN l.x IS NULL THEN -1 WHEN l.is_bool THEN CAST(l.x AS BIGINT)
                  WHEN r.hi = r.lo THEN 0
                  ELSE CAST(least(9, floor(10 * (l.x - r.lo) / (r.hi - r.lo))) AS BIGINT) END AS bin
      FROM long l JOIN rng r ON r.feature = l.feature),
c AS (SELECT feature, bin, count(*) FILTER (WHERE is_fraud) + 0.5 AS nf,
             count(*) FILTER (WHERE NOT is_fraud) + 0.5 AS nn FROM b GROUP BY feature, bin),
p AS (SELECT feature, nf / sum(nf) OVER (PARTITION BY feature) AS p,
             nn / sum(nn) OVER (PARTITION BY feature) AS q FROM c),
iv AS (SELECT feature, CAST(count(*) AS INTEGER) AS n_bins, sum((p - q) * ln(p / q)) AS iv
       FROM p GROUP BY feature)
SELECT feature, n_bins, iv, CAST(row_number() OVER (ORDER BY iv DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM iv"""

FEATURE_DRIFT_SQL = f"""
WITH ft AS (SELECT f.*, NULL AS fraud_type FROM ({features.FEATURE_TABLE_SQL}) f WHERE "timestamp" IS NOT NULL),
long AS ({_unpivot(_ANOMALY + _IV_EXTRA).replace("fraud_type FROM", 'fraud_type, "timestamp" AS seen FROM')}),
w AS (SELECT feature, x, is_bool, CASE WHEN seen >= TIMESTAMPTZ '2026-05-25 00:00:00+00'
                                       THEN CAST(date_trunc('week', timezone('UTC', seen)) AS DATE) END AS week_start FROM long),
-- Edge i is the value at rank ceil(i * n / 10) of the baseline.
r AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS k, count(*) OVER (PARTITION BY feature) AS n
      FROM w WHERE week_start IS NULL AND x IS NOT NULL AND NOT is_bool),
edges AS (SELECT feature, list(DISTINCT x) AS edges FROM r, range(1, 10) i(i) WHERE k = (i * n + 9) // 10 GROUP BY feature),
b AS (SELECT w.feature, week_start, CASE WHEN x IS NULL THEN -1 WHEN is_bool THEN CAST(x AS BIGINT)
                                         ELSE len(list_filter(coalesce(edges, []), lambda e: e < x)) END AS bin
      FROM w LEFT JOIN edges ON edges.feature = w.feature),
c AS (SELECT feature, week_start, bin, count(*) AS n FROM b GROUP BY ALL),
pairs AS (SELECT DISTINCT k.feature, k.week_start, c.bin
          FROM (SELECT DISTINCT feature, week_start FROM c WHERE week_start IS NOT NULL) k
          JOIN c ON c.feature = k.feature AND (c.week_start IS NULL OR c.week_start = k.week_start)),
s AS (SELECT g.*, coalesce(now.n, 0) AS n, coalesce(now.n, 0) + 0.5 AS p, coalesce(base.n, 0) + 0.5 AS q
      FROM pairs g LEFT JOIN c now ON now.feature = g.feature AND now.week_start = g.week_start AND now.bin = g.bin
      LEFT JOIN c base ON base.feature = g.feature AND base.week_start IS NULL AND base.bin = g.bin),
t AS (SELECT *, p / sum(p) OVER y AS ps, q / sum(q) OVER y AS qs FROM s WINDOW y AS (PARTITION BY feature, week_start))
SELECT feature, week_start, CAST(sum(n) AS BIGINT) AS n_rows, sum((ps - qs) * ln(ps / qs)) AS psi,
       sum((ps - qs) * ln(ps / qs)) > 0.2 AS drifted
FROM t GROUP BY feature, week_start"""
