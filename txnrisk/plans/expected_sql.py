"""Common table expressions of the expected-result SQL (DuckDB dialect) used to check jobs.

Each job module defines its own expected-result query from these pieces; tests run
the query in DuckDB over the same Parquet tables and compare with the job.
"""

from ..functions import domains


def _in(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _dom(expr: str, values: tuple[str, ...]) -> str:
    return f"CASE WHEN {expr} IN ({_in(values)}) THEN {expr} END"


def domain_sql(expr: str, domain: str) -> str:
    """``expr`` when it is in the named value domain, else NULL."""
    return _dom(expr, getattr(domains, domain))


# Rows of one txn_id that tie on time and amount: values before nulls, then ascending.
TXN_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "card_id", "merchant_id", "currency", "merchant_category", "country", "channel",
    "is_international"))

# The cleaned transaction set: latest re-send per txn_id, then text rules.
CLEAN_TRANSACTIONS = f"""
t AS (
  SELECT trim(txn_id) AS txn_id, "timestamp", trim(card_id) AS card_id,
         trim(merchant_id) AS merchant_id, TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
         {_dom("upper(trim(currency))", domains.CURRENCIES)} AS currency,
         {_dom("lower(trim(merchant_category))", domains.CATEGORIES)} AS merchant_category,
         {_dom("upper(trim(country))", domains.COUNTRIES)} AS country,
         {_dom("lower(trim(channel))", domains.CHANNELS)} AS channel,
         is_international,
         CAST(timezone('UTC', "timestamp") AS DATE) AS txn_date
  FROM (SELECT *, row_number() OVER (PARTITION BY trim(txn_id)
                 ORDER BY "timestamp" DESC NULLS LAST, amount DESC NULLS LAST, """ + TXN_TIES + """) AS rn
        FROM card_transactions)
  WHERE rn = 1)"""

# Profiles of one customer that tie: values before nulls, then ascending.
PROFILE_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "card_id", "age", "income_bracket", "home_country", "typical_categories", "credit_limit",
    "domestic_only"))

# Standardised fraud reports with parsed filing times (UTC).
STANDARD_REPORTS = r"""
r AS (
  SELECT trim(report_id) AS report_id, trim(txn_id) AS txn_id,
         timezone('UTC', CASE
           WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?')
             THEN try_strptime(regexp_replace(trim("timestamp"), 'Z$', ''), '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}Z?')
             THEN try_strptime(regexp_replace(trim("timestamp"), 'Z$', ''), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(trim("timestamp"), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(trim("timestamp"), '%d/%m/%Y %H:%M')
         END) AS filed_at,
         lower(trim(reported_by)) AS reported_by, lower(trim(fraud_type)) AS fraud_type,
         TRY_CAST(amount_disputed AS DECIMAL(18,2)) AS amount_disputed,
         lower(trim(resolution)) AS resolution
  FROM fraud_reports)"""

# Transactions with their fraud labels.
LABELLED = CLEAN_TRANSACTIONS + "," + STANDARD_REPORTS + """,
lab AS (
  SELECT txn_id, bool_or(coalesce(resolution = 'confirmed_fraud', false)) AS is_fraud,
         CAST(count(DISTINCT report_id) AS INTEGER) AS n_reports
  FROM r GROUP BY txn_id),
firstconf AS (
  SELECT txn_id, fraud_type, filed_at FROM (
    SELECT txn_id, fraud_type, filed_at, row_number() OVER (
             PARTITION BY txn_id ORDER BY filed_at NULLS LAST, report_id, fraud_type) AS rn
    FROM r WHERE resolution = 'confirmed_fraud') WHERE rn = 1),
labelled AS (
  SELECT t.*, coalesce(lab.is_fraud, false) AS is_fraud, lab.txn_id IS NOT NULL AS is_reported,
         coalesce(lab.n_reports, 0) AS n_reports, f.fraud_type, f.filed_at AS confirmed_at
  FROM t LEFT JOIN lab ON lab.txn_id = t.txn_id LEFT JOIN firstconf f ON f.txn_id = t.txn_id)"""

# Device sessions reduced to one row per transaction.
SESSIONS = """
s0 AS (
  SELECT DISTINCT trim(txn_id) AS txn_id, session_id, lower(trim(device_type)) AS device_type, os,
         browser, ip_country, ip_city, is_vpn, is_known_device, login_attempt_count
  FROM device_fingerprints),
s1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY session_id) AS rn FROM s0)
  WHERE rn = 1),
sess AS (
  SELECT a.txn_id, a.session_count, a.any_vpn, a.all_known, a.max_login_attempts,
         s1.device_type, s1.os, s1.browser, s1.ip_country, s1.ip_city
  FROM (SELECT txn_id, CAST(count(*) AS INTEGER) AS session_count, bool_or(is_vpn) AS any_vpn,
               bool_and(is_known_device) AS all_known, max(login_attempt_count) AS max_login_attempts
        FROM s0 GROUP BY txn_id) a JOIN s1 ON s1.txn_id = a.txn_id)"""

# One profile per card: smallest customer_id, then largest account age and spend.
PROFILES = """
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, trim(card_id) AS card_key, row_number() OVER (PARTITION BY trim(card_id)
             ORDER BY customer_id, account_age_months DESC NULLS LAST,
                      avg_monthly_spend DESC NULLS LAST, """ + PROFILE_TIES + """) AS rn
    FROM customer_profiles) WHERE rn = 1)"""

# The wide fact table.
ENRICHED = LABELLED + "," + SESSIONS + "," + PROFILES + """,
e AS (
  SELECT l.*, coalesce(sess.session_count, 0) AS session_count, sess.any_vpn, sess.all_known,
         sess.max_login_attempts, sess.device_type, sess.os, sess.browser, sess.ip_country,
         sess.ip_city, m.name AS merchant_name, m.risk_score AS merchant_risk_score,
         m.avg_transaction_amount AS merchant_avg_amount,
         m.monthly_volume AS merchant_monthly_volume, m.category AS merchant_listed_category,
         p.customer_id, p.age, p.income_bracket, p.account_age_months, p.avg_monthly_spend,
         p.home_country, p.typical_categories, p.credit_limit, p.domestic_only
  FROM labelled l
  LEFT JOIN sess ON sess.txn_id = l.txn_id
  LEFT JOIN merchant_directory m ON trim(m.merchant_id) = l.merchant_id
  LEFT JOIN p ON p.card_key = l.card_id)"""

# Rule inputs, the three rules, the score and the legacy engine's flags.
SCORED = ENRICHED + """,
vel AS (
  SELECT txn_id, count(*) OVER (PARTITION BY card_id ORDER BY s
                                RANGE BETWEEN 599 PRECEDING AND CURRENT ROW) AS count_10m
  FROM (SELECT *, CAST(epoch("timestamp") AS BIGINT) AS s FROM e WHERE "timestamp" IS NOT NULL)),
geo AS (
  SELECT e.*, vel.count_10m,
         CASE WHEN upper(trim(country)) IS NOT NULL AND upper(trim(home_country)) IS NOT NULL
              THEN upper(trim(country)) <> upper(trim(home_country)) END AS is_international_calc,
         CASE WHEN session_count > 0 THEN ip_country <> country END AS ip_country_mismatch
  FROM e LEFT JOIN vel ON vel.txn_id = e.txn_id),
flags AS (
  SELECT *, coalesce(amount > TRY_CAST(avg_monthly_spend AS DECIMAL(18,2)) * 3, false) AS high_amount,
         coalesce(count_10m > 5, false) AS velocity,
         coalesce(is_international_calc AND domestic_only, false) AS domestic_only_international
  FROM geo),
legacy AS (
  SELECT trim(txn_id) AS txn_id, list_sort(list_distinct(list(lower(trim(rule_family)))))
           AS legacy_rule_families
  FROM legacy_alerts GROUP BY trim(txn_id)),
scored AS (
  SELECT f.*, l.legacy_rule_families, l.txn_id IS NOT NULL AS legacy_flagged,
         list_filter([CASE WHEN domestic_only_international THEN 'domestic_only_international' END,
                      CASE WHEN high_amount THEN 'high_amount' END,
                      CASE WHEN velocity THEN 'velocity' END], lambda r: r IS NOT NULL)
           AS triggered_rules,
         CAST(least(100, 30 * CAST(domestic_only_international AS INTEGER)
                         + 40 * CAST(high_amount AS INTEGER) + 40 * CAST(velocity AS INTEGER))
              AS INTEGER) AS risk_score
  FROM flags f LEFT JOIN legacy l ON l.txn_id = f.txn_id)"""

ACTION = ("CASE WHEN risk_score >= 70 THEN 'block' WHEN risk_score >= 1 THEN 'review' "
          "ELSE 'approve' END")
