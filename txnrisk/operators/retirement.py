"""The order in which to retire the rules of a rule engine."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import money_sum
from ..functions.text import upper_trim
from ..sources.tables import materialize

FALSE_POSITIVE_COST = Decimal("3.50")
#: Rules whose effect on each other is fetched at a time.
LOOKAHEAD = 12
SCHEMA = ("rule_code string, retire_order int, n_flagged long, n_fraud long, cleared_false_positives long, missed_fraud long,"
          " missed_amount decimal(18,2), saving decimal(18,2), flagged_left long")


def rule_sets(labelled: DataFrame, alerts: DataFrame) -> DataFrame:
    """Flagged transactions counted by the set of rules that flag them: rules, legit, fraud and amount (of the fraud)."""
    flags = alerts.groupBy(F.trim("txn_id").alias("txn_id")).agg(
        F.array_sort(F.collect_set(upper_trim("rule_code"))).alias("rules"))  # a few alerts for each transaction
    fraud = F.col("is_fraud")
    return labelled.select("txn_id", "is_fraud", "amount").join(flags, "txn_id").groupBy("rules").agg(
        F.count_if(~fraud).alias("legit"), F.count_if(fraud).alias("fraud"),
        money_sum(F.when(fraud, F.col("amount"))).alias("amount"))


def _gains(sets: DataFrame, retired: list[str], ahead: list[str]) -> dict[frozenset[str], list]:
    """Transactions that at most one rule besides those ``ahead`` still flags, by the rules left."""
    left = F.array_except("rules", F.array(*map(F.lit, retired)).cast("array<string>"))
    others = F.size(F.array_except("left", F.array(*map(F.lit, ahead)).cast("array<string>")))
    rows = (sets.withColumn("left", left).where((F.size("left") > 0) & (others <= 1)).groupBy("left")
            .agg(F.sum("legit").alias("legit"), F.sum("fraud").alias("fraud"), F.sum("amount").alias("amount")).collect())
    return {frozenset(r["left"]): [r["legit"], r["fraud"], r["amount"]] for r in rows}


def retire_rules(labelled: DataFrame, alerts: DataFrame, cost: Decimal = FALSE_POSITIVE_COST) -> DataFrame:
    """Retire one rule after the other, each time the one that saves most.

    Retiring a rule clears the transactions that no remaining rule flags. It
    saves ``cost`` for each of them that is no fraud, less the amount of the
    fraud among them; ties go to the smallest code. Returns a row for each rule
    of ``alerts`` with its place in the order, what it flags in all, what its
    retirement clears, and the transactions that are still flagged afterwards.

    Transactions are grouped by their set of rules once. Savings are updated
    lazily: the groups that only the most promising rules and one other still
    flag are enough to go on exactly for as long as these rules are next. Only
    such sums come to the driver, a few thousand rows for a rule book of hundreds.
    """
    spark = labelled.sparkSession
    sets = materialize(spark, rule_sets(labelled, alerts), "rule-sets")
    flagged = {r["rule"]: (r["n"], r["fraud"]) for r in sets.select(F.explode("rules").alias("rule"), "legit", "fraud")
               .groupBy("rule").agg(F.sum(F.col("legit") + F.col("fraud")).alias("n"), F.sum("fraud").alias("fraud")).collect()}
    left = {r["rule"] for r in alerts.select(upper_trim("rule_code").alias("rule")).distinct().collect()}
    still = sets.agg(F.coalesce(F.sum(F.col("legit") + F.col("fraud")), F.lit(0))).first()[0]
    nothing, rows, ahead = [0, 0, Decimal("0.00")], [], []

    def saving(sums: list) -> Decimal:
        return cost * sums[0] - sums[2]

    while left:
        groups = _gains(sets, [r[0] for r in rows], ahead)
        while left:
            alone = {rule: groups.get(frozenset([rule]), nothing) for rule in left}
            order = sorted(left, key=lambda rule: (-saving(alone[rule]), rule))
            rule, sums = order[0], alone[order[0]]
            left.remove(rule)
            still -= sums[0] + sums[1]
            rows.append((rule, len(rows) + 1, *flagged.get(rule, (0, 0)), *sums, saving(sums), still))
            if rule not in ahead:  # its effect on the others is not known here
                ahead = order[1:LOOKAHEAD + 1]
                break
            merged: dict[frozenset[str], list] = {}
            for held, more in groups.items():
                if rest := held - {rule}:
                    merged[rest] = [a + b for a, b in zip(merged.get(rest, nothing), more)]
            groups = merged
    return spark.createDataFrame(rows, SCHEMA)
