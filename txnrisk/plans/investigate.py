"""Jobs that look for fraud the current engine misses and for rules to add or drop."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, cloning, compromise, patterns, retirement, scoring, velocity_search
from ..sources.tables import Lake
from . import core, expected_sql, features

VALUE_TRAITS = ("channel", "merchant_category", "device_type")
FLAG_TRAITS = ("any_vpn", "prior_device_fraud", "ip_country_mismatch", "is_international_calc", "unusual_category",
               "first_category_use", "atypical_time")


def missed_fraud_patterns(spark: SparkSession, root: str, min_share: float = 0.1) -> DataFrame:
    """Combinations of transaction, device and behaviour traits common among fraud that no legacy alert names."""
    rows = features.build_feature_table(core.behaviour_table(spark, root), keep=("device_type",))
    rows = scoring.with_legacy(rows, Lake(spark, root).legacy_alerts)
    flags = {"unknown_device": ~F.col("all_known"), **{name: F.col(name) for name in FLAG_TRAITS}}
    traits = patterns.trait_array({name: F.col(name) for name in VALUE_TRAITS}, flags)
    return patterns.frequent_patterns(rows.select(traits.alias("traits"), "is_fraud", "legacy_flagged"),
                                      F.col("is_fraud") & ~F.col("legacy_flagged"), min_share)


def compromised_merchants(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Merchants where card data was probably stolen: many cards were used there shortly before their first card fraud."""
    labelled = core.materialize(spark, core.labelled(spark, root), "labelled")
    return compromise.compromised_merchants(labelled, clean.standardize_reports(Lake(spark, root).fraud_reports), days)


def cards_to_reissue(spark: SparkSession, root: str, min_exposed: int = 5, min_lift: float = 2, days: int = 30) -> DataFrame:
    """Cards to replace before they are abused: used at probably compromised merchants while card data was being stolen."""
    lake = Lake(spark, root)
    labelled = core.materialize(spark, core.labelled(spark, root), "labelled")
    reports = clean.standardize_reports(lake.fraud_reports)
    suspects = compromise.compromised_merchants(labelled, reports, days).where(
        (F.col("n_exposed") >= min_exposed) & (F.col("lift") >= min_lift))
    holders = clean.profiles_by_card(lake.customer_profiles).select(F.col("card_key").alias("card_id"), "customer_id")
    return compromise.cards_to_reissue(labelled, reports, suspects).join(holders, "card_id", "left").select(
        "card_id", "customer_id", "n_suspects", "n_visits", "first_visit", "last_visit", "max_lift")


def cloned_cards(spark: SparkSession, root: str, hours: int = 2) -> DataFrame:
    """Probably cloned cards: physically used in different countries within too short a time for one cardholder."""
    return cloning.cloned_cards(core.labelled(spark, root), hours)


def velocity_rule_search(spark: SparkSession, root: str, **limits) -> DataFrame:
    """What each combination of window, transaction count, merchant diversity and amount would catch, miss and cost."""
    return velocity_search.velocity_rule_search(core.labelled(spark, root), **limits)


def retire_legacy_rules(spark: SparkSession, root: str, fp_cost: Decimal = retirement.FALSE_POSITIVE_COST) -> DataFrame:
    """In which order to retire the legacy engine's rules, so that false positives fall at the least fraud loss."""
    return retirement.retire_rules(core.labelled(spark, root), Lake(spark, root).legacy_alerts, fp_cost)


# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
_LABELLED = "WITH " + expected_sql.LABELLED

_EXPOSED = _LABELLED + """,
onsets AS (
  SELECT card_id, min("timestamp") AS onset FROM labelled
  WHERE "timestamp" IS NOT NULL AND txn_id IN (
    SELECT txn_id FROM r WHERE resolution = 'confirmed_fraud' AND fraud_type IN ('card_not_present', 'counterfeit'))
  GROUP BY card_id),
visits AS (
  SELECT l.merchant_id, l.card_id, l."timestamp" AS seen,
         coalesce(l."timestamp" >= o.onset - INTERVAL 720 HOUR AND l."timestamp" < o.onset, false) AS exposing
  FROM labelled l LEFT JOIN onsets o ON o.card_id = l.card_id
  WHERE l."timestamp" IS NOT NULL AND NOT l.is_fraud),
m AS (
  SELECT merchant_id, count(DISTINCT card_id) FILTER (WHERE exposing) AS n_exposed, count(DISTINCT card_id) AS n_cards,
         min(seen) FILTER (WHERE exposing) AS first_exposure, max(seen) FILTER (WHERE exposing) AS last_exposure
  FROM visits GROUP BY merchant_id)"""

_SUSPECTS = """
SELECT merchant_id, n_exposed, n_cards, n_exposed / n_cards AS exposed_share,
       (n_exposed / n_cards) / (SELECT sum(n_exposed) / sum(n_cards) FROM m) AS lift, first_exposure, last_exposure
FROM m WHERE n_exposed > 0"""

COMPROMISED_MERCHANTS_SQL = _EXPOSED + _SUSPECTS

CARDS_TO_REISSUE_SQL = _EXPOSED + "," + expected_sql.PROFILES + f""",
suspects AS (SELECT * FROM ({_SUSPECTS}) WHERE n_exposed >= 5 AND lift >= 2)
SELECT v.card_id, any_value(p.customer_id) AS customer_id, count(DISTINCT v.merchant_id) AS n_suspects, count(*) AS n_visits,
       min(seen) AS first_visit, max(seen) AS last_visit, max(lift) AS max_lift
FROM visits v JOIN suspects s ON s.merchant_id = v.merchant_id AND seen BETWEEN first_exposure AND last_exposure
LEFT JOIN p ON p.card_key = v.card_id
WHERE v.card_id NOT IN (SELECT card_id FROM onsets) GROUP BY v.card_id"""

CLONED_CARDS_SQL = _LABELLED + """,
u AS (SELECT *, epoch_us("timestamp") AS at FROM labelled
      WHERE "timestamp" IS NOT NULL AND country IS NOT NULL AND channel IN ('in_store', 'atm', 'contactless'))
SELECT card_id, count(*) AS n_conflicting, list_sort(list(DISTINCT country)) AS countries, min("timestamp") AS first_conflict,
       max("timestamp") AS last_conflict, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS n_fraud
FROM u a WHERE EXISTS (SELECT 1 FROM u b WHERE b.card_id = a.card_id AND b.country <> a.country AND abs(b.at - a.at) < 7200000000)
GROUP BY card_id"""

VELOCITY_RULE_SEARCH_SQL = _LABELLED + """,
x AS (SELECT *, CAST(floor(epoch("timestamp")) AS BIGINT) AS s FROM labelled WHERE "timestamp" IS NOT NULL),
f AS (""" + " UNION ALL ".join(f"""
  SELECT {w} AS window_s, is_fraud, coalesce(amount, 0) AS amount, count(*) OVER w AS n,
         count(DISTINCT merchant_id) OVER w AS m, coalesce(sum(amount) OVER w, 0) AS a
  FROM x WINDOW w AS (PARTITION BY card_id ORDER BY s RANGE BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"""
                               for w in velocity_search.WINDOWS) + """),
rules AS (
  SELECT * FROM unnest([60, 300, 600, 3600]) w(window_s), unnest([3, 4, 6, 8]) t(min_txns), unnest([1, 3, 5]) m(min_merchants),
                unnest([0, 500, 2000]) a(min_amount)),
c AS (
  SELECT r.window_s, min_txns, min_merchants, min_amount, count(f.n) AS n_flagged, count(*) FILTER (WHERE is_fraud) AS n_fraud,
         coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS loss_caught
  FROM rules r LEFT JOIN f ON f.window_s = r.window_s AND n >= min_txns AND m >= min_merchants AND a >= min_amount
  GROUP BY ALL)
SELECT window_s, min_txns, min_merchants, CAST(min_amount AS DECIMAL(18,2)) AS min_amount, n_flagged, n_fraud,
       n_fraud / nullif(n_flagged, 0) AS precision,
       n_fraud / nullif((SELECT count(*) FROM x WHERE is_fraud), 0) AS recall, CAST(loss_caught AS DECIMAL(18,2)) AS loss_caught,
       CAST(loss_caught - 3.50 * (n_flagged - n_fraud) AS DECIMAL(18,2)) AS net_benefit
FROM c"""
