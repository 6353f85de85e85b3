"""Combinations of traits that are common among chosen rows, found level by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..sources.tables import materialize


def trait_array(values: dict[str, Column], flags: dict[str, Column]) -> Column:
    """A row's traits, sorted: ``name=value`` for each value, the name of each true flag; nulls give none."""
    named = [F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
    return F.array_sort(F.array_compact(F.array(*named, *(F.when(flag, F.lit(name)) for name, flag in flags.items()))))


def frequent_patterns(rows: DataFrame, chosen: Column, min_share: float = 0.1) -> DataFrame:
    """Sets of traits, of any size, that at least ``min_share`` of the chosen rows hold together.

    ``rows`` has ``traits`` (sorted, without repeats). Rows with equal traits are
    counted first, so later steps depend on the number of trait combinations, not
    of rows. A pattern of one more trait can only be frequent if the pattern without
    its last trait is, and if that trait alone is; only such candidates are counted.

    Returns pattern (traits joined by " & "), n_traits, n_missed (chosen rows that
    hold all of them), n_txns (all rows that do), missed_rate and lift over the
    rate of all rows. Without chosen rows there are no patterns.
    """
    spark = rows.sparkSession
    counted = rows.groupBy("traits").agg(F.count_if(chosen).alias("n_missed"), F.count(F.lit(1)).alias("n_txns"))
    level = materialize(spark, counted.withColumn("held", F.array().cast("array<string>")), "trait-combinations")
    total = level.agg(F.sum("n_missed").alias("missed"), F.sum("n_txns").alias("txns")).first()
    frequent, singles = None, None
    while total["missed"]:
        # Traits are sorted, so a pattern grows by later traits only and is reached in one way.
        later = F.filter("traits", lambda t: (F.size("held") == 0) | (t > F.element_at("held", -1)))
        grown = level.withColumn("trait", F.explode(later))
        if singles is not None:
            grown = grown.where(F.col("trait").isin(singles))
        grown = grown.withColumn("held", F.concat("held", F.array("trait"))).drop("trait")
        enough = (grown.groupBy("held").agg(F.sum("n_missed").alias("missed"), F.sum("n_txns").alias("txns"))
                  .where(F.col("missed") / F.lit(total["missed"]) >= min_share))
        enough = materialize(spark, enough, "frequent-patterns")
        if enough.isEmpty():
            break
        if singles is None:  # one trait each, at most one for every value of a domain
            singles = [r["held"][0] for r in enough.select("held").collect()]
        frequent = enough if frequent is None else frequent.union(enough)
        level = materialize(spark, grown.join(enough.select("held"), "held").select("traits", "n_missed", "n_txns", "held"),
                            "trait-combinations")
    if frequent is None:
        return spark.createDataFrame(
            [], "pattern string, n_traits int, n_missed long, n_txns long, missed_rate double, lift double")
    rate = ratio(F.col("missed"), F.col("txns"))
    return frequent.select(
        F.array_join("held", " & ").alias("pattern"), F.size("held").alias("n_traits"), F.col("missed").alias("n_missed"),
        F.col("txns").alias("n_txns"), rate.alias("missed_rate"),
        (rate / F.lit(total["missed"] / total["txns"])).alias("lift"))
