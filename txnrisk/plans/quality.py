"""Quality gate jobs and relabel tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import utc_date
from ..operators import clean, quality
from ..sources.tables import Lake
from . import core, expected_sql


def gate_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Daily gate: amounts present, positive and at most the cap."""
    return quality.gate_amounts(Lake(spark, root).card_transactions)


def gate_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """Daily gate: report resolutions are confirmed_fraud or false_alarm."""
    return quality.gate_resolutions(clean.standardize_reports(Lake(spark, root).fraud_reports))


def gate_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Daily gate: no txn_id occurs more than once in the whole feed."""
    return quality.gate_duplicate_ids(Lake(spark, root).card_transactions)


def gate_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily gate: each day's fraud rate lies within bounds."""
    labelled = core.labelled(spark, root).withColumn("txn_date", utc_date("timestamp"))
    return quality.gate_fraud_rate(labelled)


def all_gates(spark: SparkSession, root: str) -> list[DataFrame]:
    """The four gates, each one row per daily batch."""
    return [gate_amounts(spark, root), gate_resolutions(spark, root),
            gate_fraud_rate(spark, root), gate_duplicate_ids(spark, root)]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All gates combined; publishing is allowed only when every check passed."""
    return quality.quality_report(*all_gates(spark, root))


def late_report_relabel(spark: SparkSession, root: str, day: str = "2026-03-02") -> DataFrame:
    """Transaction dates whose labels change when a day's reports arrive, so a refresh rewrites
    only those.
    """
    lake = Lake(spark, root)
    return quality.late_report_relabel(core.transactions(spark, root),
                                       clean.standardize_reports(lake.fraud_reports), day)


# Expected-result SQL (DuckDB) for the gates above, used by the tests.
_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

GATE_AMOUNTS_SQL = f"""
SELECT 'amounts' AS "check", {_DAY} AS batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0 OR amount > 10000) AS n_failed,
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0 OR amount > 10000) = 0 AS passed
FROM card_transactions GROUP BY {_DAY}"""

GATE_DUPLICATE_IDS_SQL = f"""
WITH c AS (SELECT txn_id, count(*) AS n FROM card_transactions GROUP BY txn_id)
SELECT 'duplicate_ids' AS "check", {_DAY} AS batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE c.n > 1) AS n_failed, count(*) FILTER (WHERE c.n > 1) = 0 AS passed
FROM card_transactions x JOIN c USING (txn_id) GROUP BY {_DAY}"""

GATE_RESOLUTIONS_SQL = "WITH " + expected_sql.STANDARD_REPORTS + """
SELECT 'resolutions' AS "check", CAST(timezone('UTC', filed_at) AS DATE) AS batch_date,
       count(*) AS n_rows,
       count(*) FILTER (WHERE resolution IS NULL OR resolution NOT IN ('confirmed_fraud', 'false_alarm')) AS n_failed,
       count(*) FILTER (WHERE resolution IS NULL OR resolution NOT IN ('confirmed_fraud', 'false_alarm')) = 0 AS passed
FROM r GROUP BY 2"""

GATE_FRAUD_RATE_SQL = "WITH " + expected_sql.LABELLED + """
SELECT 'fraud_rate' AS "check", txn_date AS batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE is_fraud) AS n_fraud,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / count(*) AS fraud_rate,
       CAST(count(*) FILTER (WHERE is_fraud) AS DOUBLE) / count(*) BETWEEN 0.005 AND 0.05 AS passed
FROM labelled GROUP BY txn_date"""

QUALITY_REPORT_SQL = f"""
WITH g AS (
  SELECT "check", passed FROM ({GATE_AMOUNTS_SQL})
  UNION ALL SELECT "check", passed FROM ({GATE_RESOLUTIONS_SQL})
  UNION ALL SELECT "check", passed FROM ({GATE_FRAUD_RATE_SQL})
  UNION ALL SELECT "check", passed FROM ({GATE_DUPLICATE_IDS_SQL})),
c AS (SELECT "check", count(*) AS n_batches, count(*) FILTER (WHERE NOT passed) AS n_failed_batches
      FROM g GROUP BY "check")
SELECT "check", n_batches, n_failed_batches, n_failed_batches = 0 AS passed FROM c
UNION ALL
SELECT 'all', sum(n_batches), sum(n_failed_batches), sum(n_failed_batches) = 0 FROM c"""

LATE_REPORT_RELABEL_SQL = "WITH " + expected_sql.CLEAN_TRANSACTIONS + "," + expected_sql.STANDARD_REPORTS + """,
b AS (SELECT txn_id, bool_or(coalesce(resolution = 'confirmed_fraud', false)) AS f FROM r
      WHERE filed_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY txn_id),
a AS (SELECT txn_id, bool_or(coalesce(resolution = 'confirmed_fraud', false)) AS f FROM r
      WHERE filed_at < TIMESTAMPTZ '2026-03-03 00:00:00+00' GROUP BY txn_id),
ch AS (SELECT t.txn_id, t.txn_date FROM t LEFT JOIN b ON b.txn_id = t.txn_id LEFT JOIN a ON a.txn_id = t.txn_id
       WHERE coalesce(b.f, false) <> coalesce(a.f, false)),
nr AS (SELECT t.txn_date, count(DISTINCT r.report_id) AS n FROM r JOIN t ON t.txn_id = r.txn_id
       WHERE CAST(timezone('UTC', r.filed_at) AS DATE) = DATE '2026-03-02' GROUP BY t.txn_date),
rel AS (SELECT txn_date, count(*) AS n_relabelled FROM ch GROUP BY txn_date)
SELECT rel.txn_date, rel.n_relabelled, coalesce(nr.n, 0) AS n_new_reports
FROM rel LEFT JOIN nr ON nr.txn_date IS NOT DISTINCT FROM rel.txn_date"""
