"""Fraud rules as named boolean columns, shared by the batch and streaming scorers.

A rule that cannot be evaluated (a null input) does not fire.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import MONEY

# Rule names and their weights in the risk score.
RULE_WEIGHTS = {"domestic_only_international": 30, "high_amount": 40, "velocity": 40}
REVIEW_FROM, BLOCK_FROM = 1, 70


def high_amount(amount: Column, monthly_spend: Column, factor: int = 3) -> Column:
    """amount > factor * monthly spend, compared exactly in cents."""
    return F.coalesce(amount.cast(MONEY) > monthly_spend.try_cast(MONEY) * F.lit(factor),
                      F.lit(False))


def velocity(count_10m: Column, limit: int = 5) -> Column:
    return F.coalesce(count_10m > F.lit(limit), F.lit(False))


def domestic_only_international(is_international: Column, domestic_only: Column) -> Column:
    return F.coalesce(is_international & domestic_only, F.lit(False))


def triggered(flags: Mapping[str, Column]) -> Column:
    """Sorted names of the rules that fire."""
    return F.array_compact(F.array(*[F.when(flags[n], F.lit(n)) for n in sorted(flags)]))


def risk_score(rules: Column) -> Column:
    """Weighted sum of fired rules, capped at 100; 0 when none fires."""
    total = F.aggregate(rules, F.lit(0), lambda acc, r: acc + F.coalesce(
        F.element_at(F.create_map(*[x for n, w in RULE_WEIGHTS.items()
                                    for x in (F.lit(n), F.lit(w))]), r), F.lit(0)))
    return F.least(F.lit(100), total).cast("int")


def recommended_action(score: Column) -> Column:
    return (F.when(score >= BLOCK_FROM, "block").when(score >= REVIEW_FROM, "review")
            .otherwise("approve"))


def score_columns(rules: Column) -> dict[str, Column]:
    score = risk_score(rules)
    return {"risk_score": score, "recommended_action": recommended_action(score)}
