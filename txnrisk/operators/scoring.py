"""Rule flags and the batch fraud scorer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import lower_trim


def rule_flags(features: DataFrame, factor: int = 3, limit: int = 5) -> DataFrame:
    """The three real-time rules per row; needs amount, spend, count_10m, geo columns."""
    return features.withColumns({
        "high_amount": rules.high_amount(F.col("amount"), F.col("avg_monthly_spend"), factor),
        "velocity": rules.velocity(F.col("count_10m"), limit),
        "domestic_only_international": rules.domestic_only_international(
            F.col("is_international_calc"), F.col("domestic_only")),
    })


def with_scores(flagged: DataFrame) -> DataFrame:
    """``flagged`` plus its sorted triggered rules, risk score and recommended action."""
    trig = rules.triggered({n: F.col(n) for n in sorted(rules.RULE_WEIGHTS)})
    out = rules.score_columns(F.col("triggered_rules"))
    return flagged.withColumn("triggered_rules", trig).withColumns(
        {c: out[c] for c in ("risk_score", "recommended_action")})


def score_transactions(flagged: DataFrame, *carry: str) -> DataFrame:
    """Alert record per row: risk score, sorted triggered rules, recommended action; then the columns in ``carry``."""
    return with_scores(flagged).select(
        "txn_id", "card_id", "risk_score", "triggered_rules", "recommended_action", *carry)


def legacy_rule_flags(features: DataFrame, max_amount: float, blacklist: Iterable[str],
                      velocity_limit: int = 5) -> DataFrame:
    """The four named families of the old rule set, rebuilt as flags."""
    fams = {
        "address_mismatch": F.col("ip_country_mismatch"),
        "amount_limit": F.col("amount") > F.lit(max_amount),
        "blacklisted_country": F.upper(F.col("country")).isin(list(blacklist)),
        "velocity": F.col("count_10m") > F.lit(velocity_limit),
    }
    fired = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                      for n, c in sorted(fams.items())]))
    return features.select("txn_id", fired.alias("legacy_families")).withColumn(
        "legacy_flagged", F.size("legacy_families") > 0)


def legacy_alert_summary(alerts: DataFrame) -> DataFrame:
    """The current engine's alerts reduced to one row per flagged txn_id."""
    return alerts.groupBy(F.trim("txn_id").alias("txn_id")).agg(
        F.sort_array(F.collect_set(lower_trim("rule_family"))).alias("legacy_rule_families"))


def with_legacy(enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``legacy_flagged`` and the alert families; alerts on other txn_ids are ignored."""
    return enriched.join(legacy_alert_summary(alerts), "txn_id", "left").withColumn(
        "legacy_flagged", F.col("legacy_rule_families").isNotNull())
