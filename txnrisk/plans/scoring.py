"""Rule, scoring and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import enrich, evaluate, history, scoring
from ..sources.tables import Lake
from . import core, expected_sql

# Legacy engine stand-ins: the amount cap and the blacklisted countries.
LEGACY_MAX_AMOUNT = 10000.0
LEGACY_BLACKLIST = ("NG", "RU")
# The only trailing window that a rule reads.
RULE_WINDOWS = {"10m": 600}


def rule_inputs(enriched: DataFrame) -> DataFrame:
    """The fact rows with what the rules read: count_10m and the geographic signals."""
    hist = history.card_history(enriched, windows=RULE_WINDOWS).select("txn_id", "count_10m")
    return enriched.withColumns({
        "is_international_calc": history.international_calc(),
        "ip_country_mismatch": F.when(F.col("session_count") > 0,
                                      F.col("ip_country") != F.col("country")),
    }).join(hist, "txn_id", "left")


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with rule flags, triggered rules, score, action and legacy flags."""
    e = core.enriched_table(spark, root)
    flagged = scoring.rule_flags(rule_inputs(e))
    return scoring.with_legacy(scoring.with_scores(flagged), Lake(spark, root).legacy_alerts)


def judged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled transactions with triggered rules, score, action and legacy flags.

    For evaluations, which need no sessions or merchants. The columns they read
    travel with the card history, so the rows are not joined to it again.
    """
    lake = Lake(spark, root)
    carry = ("timestamp", "channel", "is_fraud", "confirmed_at", "avg_monthly_spend", "domestic_only", "is_international_calc")
    rows = enrich.join_customers(core.labelled(spark, root), lake.customer_profiles).withColumn(
        "is_international_calc", history.international_calc())
    rows = core.materialize(spark, rows.select("txn_id", "card_id", "amount", "merchant_id", "merchant_category", *carry),
                            "judged-transactions")
    hist = history.history_features(rows, windows=RULE_WINDOWS, carry=carry)
    return scoring.with_legacy(scoring.with_scores(scoring.rule_flags(hist)), lake.legacy_alerts)


def rule_high_amount(spark: SparkSession, root: str) -> DataFrame:
    """Real-time rule: amount above three times the monthly spend."""
    e = core.enriched(spark, root)
    return e.select("txn_id", "card_id", rules.high_amount(
        F.col("amount"), F.col("avg_monthly_spend")).alias("high_amount"))


def rule_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Real-time rule: more than five transactions on the card within ten minutes."""
    rows = history.history_features(core.transaction_table(spark, root), windows=RULE_WINDOWS)
    return rows.select("txn_id", "card_id", rules.velocity(F.col("count_10m")).alias("velocity"))


def rule_international(spark: SparkSession, root: str) -> DataFrame:
    """Real-time rule: international transaction on a domestic-only card."""
    e = core.enriched(spark, root)
    return e.select("txn_id", "card_id", rules.domestic_only_international(
        history.international_calc(), F.col("domestic_only")).alias("domestic_only_international"))


def legacy_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """The four families of the old rule set rebuilt as flags, to compare with the new rules."""
    rows = rule_inputs(core.enriched_table(spark, root))
    return scoring.legacy_rule_flags(rows, LEGACY_MAX_AMOUNT, LEGACY_BLACKLIST)


def score_table(spark: SparkSession, root: str, *carry: str) -> DataFrame:
    """The batch score table, before it is written, with the fact table's columns named in ``carry``."""
    e = core.enriched_table(spark, root)
    return scoring.score_transactions(scoring.rule_flags(rule_inputs(e)), *carry)


def score_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every transaction and write the batch score table; returns the table read back.

    With ``out`` the table there is replaced; a rerun never appends.
    """
    return core.materialize(spark, score_table(spark, root), "batch_scores", path=out)


def legacy_alert_precision(spark: SparkSession, root: str) -> DataFrame:
    """The current engine's flag rate, precision and recall, overall and per rule family."""
    lake = Lake(spark, root)
    return evaluate.legacy_alert_precision(core.labelled(spark, root), lake.legacy_alerts)


def false_positive_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Among legacy-flagged transactions, what separates true fraud from false positives."""
    return evaluate.false_positive_drivers(scored_rows(spark, root))


def false_positive_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments where the legacy engine's false positives concentrate."""
    lake = Lake(spark, root)
    return evaluate.false_positive_segments(
        scoring.with_legacy(core.enriched(spark, root), lake.legacy_alerts))


def stratified_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and flag rate per model and channel."""
    return evaluate.stratified_metrics(judged_rows(spark, root))


def detection_gap(spark: SparkSession, root: str) -> DataFrame:
    """Fraud caught in real time by the new rules or the legacy engine against found only by
    report, with the reporting lag.
    """
    fraud = judged_rows(spark, root).where("is_fraud").select(
        "is_fraud", "timestamp", "confirmed_at", "triggered_rules", "legacy_flagged")
    rows = core.materialize(spark, fraud, "judged-fraud")
    return evaluate.detection_gap(rows)


def business_impact(spark: SparkSession, root: str) -> DataFrame:
    """Dollar impact of each new rule against the current engine."""
    return evaluate.business_impact(judged_rows(spark, root))


# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
_S = "WITH " + expected_sql.SCORED

RULE_HIGH_AMOUNT_SQL = _S + " SELECT txn_id, card_id, high_amount FROM scored"
RULE_VELOCITY_SQL = _S + " SELECT txn_id, card_id, velocity FROM scored"
RULE_INTERNATIONAL_SQL = _S + " SELECT txn_id, card_id, domestic_only_international FROM scored"

SCORE_TRANSACTIONS_SQL = _S + f"""
SELECT txn_id, card_id, risk_score, triggered_rules, {expected_sql.ACTION} AS recommended_action
FROM scored"""

LEGACY_RULE_FLAGS_SQL = _S + """,
fams AS (
  SELECT txn_id, list_filter([
           CASE WHEN coalesce(ip_country_mismatch, false) THEN 'address_mismatch' END,
           CASE WHEN coalesce(amount > 10000, false) THEN 'amount_limit' END,
           CASE WHEN coalesce(upper(country) IN ('NG', 'RU'), false) THEN 'blacklisted_country' END,
           CASE WHEN coalesce(count_10m > 5, false) THEN 'velocity' END], lambda r: r IS NOT NULL)
           AS legacy_families
  FROM scored)
SELECT txn_id, legacy_families, len(legacy_families) > 0 AS legacy_flagged FROM fams"""

LEGACY_ALERT_PRECISION_SQL = "WITH " + expected_sql.ENRICHED + """,
fam AS (
  SELECT DISTINCT trim(a.txn_id) AS txn_id, lower(trim(a.rule_family)) AS rule_family, e.is_fraud
  FROM legacy_alerts a JOIN e ON e.txn_id = trim(a.txn_id)),
per AS (
  SELECT rule_family, count(DISTINCT txn_id) AS n_flagged,
         count(DISTINCT txn_id) FILTER (WHERE is_fraud) AS n_true_positive
  FROM fam GROUP BY rule_family
  UNION ALL
  SELECT 'all', count(DISTINCT txn_id), count(DISTINCT txn_id) FILTER (WHERE is_fraud) FROM fam),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud) AS nf FROM e)
SELECT rule_family, n_flagged, CAST(n_flagged AS DOUBLE) / nullif((SELECT n FROM tot), 0) AS flag_rate,
       n_true_positive, CAST(n_true_positive AS DOUBLE) / nullif(n_flagged, 0) AS precision,
       1 - CAST(n_true_positive AS DOUBLE) / nullif(n_flagged, 0) AS fp_share,
       CAST(n_true_positive AS DOUBLE) / nullif((SELECT nf FROM tot), 0) AS recall
FROM per"""

FALSE_POSITIVE_SEGMENTS_SQL = _S + """,
long AS (
  SELECT 'income_bracket' AS dimension, coalesce(income_bracket, 'unknown') AS value, legacy_flagged, is_fraud FROM scored
  UNION ALL SELECT 'age_decade', CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR), legacy_flagged, is_fraud FROM scored
  UNION ALL SELECT 'account_age_years', CAST(CAST(floor(account_age_months / 12) AS BIGINT) AS VARCHAR), legacy_flagged, is_fraud FROM scored
  UNION ALL SELECT 'home_country', home_country, legacy_flagged, is_fraud FROM scored
  UNION ALL SELECT 'all', NULL, legacy_flagged, is_fraud FROM scored),
g AS (
  SELECT dimension, value, count(*) FILTER (WHERE legacy_flagged) AS n_flagged,
         count(*) FILTER (WHERE legacy_flagged AND is_fraud) AS n_true_positive,
         count(*) FILTER (WHERE legacy_flagged AND NOT is_fraud) AS n_false_positive,
         count(*) FILTER (WHERE NOT is_fraud) AS n_legit
  FROM long GROUP BY dimension, value)
SELECT dimension, value, n_flagged, n_true_positive, n_false_positive, n_legit,
       CAST(n_false_positive AS DOUBLE) / nullif(n_false_positive + n_true_positive, 0) AS fp_share,
       CAST(n_false_positive AS DOUBLE) / nullif(n_legit, 0) AS fp_rate
FROM g"""

FALSE_POSITIVE_DRIVERS_SQL = _S + """,
flagged AS (SELECT * FROM scored WHERE legacy_flagged),
long AS (
  SELECT 'channel' AS characteristic, channel AS value, is_fraud FROM flagged
  UNION ALL SELECT 'merchant_category', merchant_category, is_fraud FROM flagged
  UNION ALL SELECT 'any_vpn', CAST(any_vpn AS VARCHAR), is_fraud FROM flagged
  UNION ALL SELECT 'is_international_calc', CAST(is_international_calc AS VARCHAR), is_fraud FROM flagged
  UNION ALL SELECT 'income_bracket', income_bracket, is_fraud FROM flagged
  UNION ALL SELECT 'rule_family', unnest(legacy_rule_families), is_fraud FROM flagged),
base AS (SELECT CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / nullif(count(*), 0) AS share FROM flagged),
g AS (SELECT characteristic, value, count(*) AS n_flagged,
             count(*) FILTER (WHERE is_fraud) AS n_true_positive FROM long GROUP BY characteristic, value)
SELECT characteristic, value, n_flagged, n_true_positive, n_flagged - n_true_positive AS n_false_positive,
       CAST(n_flagged - n_true_positive AS DOUBLE) / nullif(n_flagged, 0) AS fp_share,
       (CAST(n_true_positive AS DOUBLE) / nullif(n_flagged, 0)) / nullif((SELECT share FROM base), 0) AS tp_lift
FROM g"""

STRATIFIED_METRICS_SQL = _S + """,
long AS (
  SELECT 'rules' AS model, channel AS stratum, len(triggered_rules) > 0 AS pred, is_fraud FROM scored
  UNION ALL SELECT 'rules', 'all', len(triggered_rules) > 0, is_fraud FROM scored
  UNION ALL SELECT 'legacy', channel, legacy_flagged, is_fraud FROM scored
  UNION ALL SELECT 'legacy', 'all', legacy_flagged, is_fraud FROM scored),
g AS (
  SELECT model, stratum, count(*) FILTER (WHERE pred AND is_fraud) AS tp,
         count(*) FILTER (WHERE pred AND NOT is_fraud) AS fp,
         count(*) FILTER (WHERE NOT pred AND is_fraud) AS fn,
         count(*) FILTER (WHERE NOT pred AND NOT is_fraud) AS tn
  FROM long GROUP BY model, stratum),
m AS (SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
             CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall FROM g)
SELECT model, stratum, tp, fp, fn, tn, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1,
       CAST(tp + fp AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS flag_rate
FROM m"""

DETECTION_GAP_SQL = _S + """,
f AS (SELECT *, len(triggered_rules) > 0 AS by_rules,
             (epoch_us(confirmed_at) - epoch_us("timestamp")) / 3.6e9 AS lag FROM scored WHERE is_fraud)
SELECT count(*) AS n_fraud, count(*) FILTER (WHERE by_rules) AS n_caught_rules,
       count(*) FILTER (WHERE legacy_flagged) AS n_caught_legacy,
       count(*) FILTER (WHERE NOT by_rules AND NOT legacy_flagged) AS n_report_only,
       CAST(count(*) FILTER (WHERE by_rules) AS DOUBLE) / nullif(count(*), 0) AS share_caught_rules,
       CAST(count(*) FILTER (WHERE legacy_flagged) AS DOUBLE) / nullif(count(*), 0) AS share_caught_legacy,
       CAST(count(*) FILTER (WHERE NOT by_rules AND NOT legacy_flagged) AS DOUBLE) / nullif(count(*), 0)
         AS share_report_only,
       median(lag) FILTER (WHERE NOT by_rules AND NOT legacy_flagged) AS median_lag_hours,
       count(*) FILTER (WHERE confirmed_at < "timestamp") AS n_negative_lag
FROM f"""

BUSINESS_IMPACT_SQL = _S + """,
long AS (
  SELECT 'domestic_only_international' AS rule, domestic_only_international AS fires, * FROM scored
  UNION ALL BY NAME SELECT 'high_amount' AS rule, high_amount AS fires, * FROM scored
  UNION ALL BY NAME SELECT 'velocity' AS rule, velocity AS fires, * FROM scored
  UNION ALL BY NAME SELECT 'any' AS rule, len(triggered_rules) > 0 AS fires, * FROM scored),
g AS (
  SELECT rule, count(*) FILTER (WHERE fires AND is_fraud) AS fraud_caught,
         count(*) FILTER (WHERE fires AND is_fraud AND NOT legacy_flagged) AS extra_fraud_caught,
         CAST(coalesce(sum(amount) FILTER (WHERE fires AND is_fraud AND NOT legacy_flagged), 0)
              AS DECIMAL(18,2)) AS loss_prevented,
         count(*) FILTER (WHERE fires AND NOT is_fraud AND NOT legacy_flagged) AS added_false_positives
  FROM long GROUP BY rule)
SELECT rule, fraud_caught, extra_fraud_caught, loss_prevented, added_false_positives,
       CAST(added_false_positives * CAST(3.50 AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS added_fp_cost,
       CAST(loss_prevented - added_false_positives * CAST(3.50 AS DECIMAL(18,2)) AS DECIMAL(18,2))
         AS net_benefit
FROM g"""


def score_threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and flag rate of the batch score at every threshold, for tuning cutoffs."""
    return evaluate.score_threshold_metrics(judged_rows(spark, root))


SCORE_THRESHOLD_METRICS_SQL = _S + """,
g AS (SELECT risk_score AS threshold, count(*) FILTER (WHERE is_fraud) AS pos,
             count(*) FILTER (WHERE NOT is_fraud) AS neg FROM scored GROUP BY risk_score),
c AS (SELECT threshold,
             sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM g)
SELECT CAST(threshold AS INTEGER) AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(p - tp AS BIGINT) AS fn, CAST(n - fp AS BIGINT) AS tn,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(p, 0) AS recall,
       CAST(tp + fp AS DOUBLE) / nullif(p + n, 0) AS flag_rate
FROM c"""
