"""How far the distributions of a model's features have moved since it was trained."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..sources.tables import materialize
from .evaluate import BOOLEAN_FEATURES, IV_FEATURES, _numeric

CUTOFF = dt.datetime(2026, 5, 25, tzinfo=dt.timezone.utc)
N_BINS = 10


def quantile_edges(values: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """feature and edges: the distinct inner edges of ``n_bins`` bins that hold equally many values each.

    ``values`` has feature and x, without nulls. Edge i is the smallest value that at
    least i / n_bins of the feature's values do not exceed. Equal values are counted
    first; a range-partitioned sort then gives running counts within each partition,
    to which the counts of the partitions before are added, so no feature's values
    come together in one task.
    """
    counts = values.groupBy("feature", "x").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(values.sparkSession, counts.repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id()),
                         "feature-values")
    parts = counts.groupBy("feature", "part").agg(F.sum("n").alias("held"))
    by_part = Window.partitionBy("feature").orderBy("part")
    parts = parts.select("feature", "part", (F.sum("held").over(by_part) - F.col("held")).alias("earlier"),
                         F.sum("held").over(Window.partitionBy("feature")).alias("total"))
    within = Window.partitionBy("feature", "part").orderBy("x")
    upto = counts.withColumn("upto", F.sum("n").over(within)).join(parts, ["feature", "part"])
    upto = upto.withColumn("upto", F.col("upto") + F.col("earlier"))
    # An edge lies where the running count first reaches a multiple of a bin's share.
    reached = F.least(F.floor(F.col("upto") * n_bins / F.col("total")), F.lit(n_bins - 1))
    before = F.floor((F.col("upto") - F.col("n")) * n_bins / F.col("total"))
    return upto.where(reached > before).groupBy("feature").agg(F.array_sort(F.collect_set("x")).alias("edges"))


def feature_drift(features: DataFrame, cutoff: dt.datetime = CUTOFF, limit: float = 0.2,
                  names: Sequence[str] = IV_FEATURES) -> DataFrame:
    """Population stability index of each feature for each week from ``cutoff`` on.

    ``features`` is a written feature table: it is read twice. The rows before
    ``cutoff`` are the baseline; rows without a timestamp are left out. Null is a bin
    of its own, as is each value of a boolean; numbers have the baseline's deciles.
    Half a row is added to each bin that either side fills. Returns feature,
    week_start (Monday, UTC), n_rows, psi and drifted (psi above ``limit``).
    Without baseline rows all numbers share one bin.
    """
    spark = features.sparkSession
    date = utc_date("timestamp")
    week = F.when(F.col("timestamp") >= F.lit(cutoff), F.date_sub(date, F.weekday(date)))
    timed = features.where("timestamp is not null").withColumn("week_start", week)

    def long(rows: DataFrame, some: Sequence[str]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(n).alias("feature"), _numeric(n).alias("x")) for n in some])
        return rows.select("week_start", F.explode(values).alias("v")).select("week_start", "v.*")

    numbers = [n for n in names if n not in BOOLEAN_FEATURES]
    edges = quantile_edges(long(timed.where("week_start is null"), numbers).where("x is not null").select("feature", "x"))
    # At most nine edges for each feature.
    rows = long(timed, names).join(F.broadcast(edges), "feature", "left")
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda e: e < F.col("x")))
    place = (F.when(F.col("x").isNull(), -1).when(F.col("feature").isin(*BOOLEAN_FEATURES), F.col("x").cast("int"))
             .otherwise(below))
    counts = materialize(spark, rows.groupBy("feature", "week_start", place.alias("bin")).agg(F.count(F.lit(1)).alias("n")),
                         "feature-bins")

    base = counts.where("week_start is null").select("feature", "bin", F.col("n").alias("base"), F.lit(0).cast("long").alias("now"))
    later = counts.where("week_start is not null").select("feature", "week_start", "bin", F.lit(0).cast("long").alias("base"),
                                                          F.col("n").alias("now"))
    weeks = later.select("feature", "week_start").distinct()
    bins = later.unionByName(weeks.join(base, "feature")).groupBy("feature", "week_start", "bin").agg(
        F.sum("base").alias("base"), F.sum("now").alias("now"))
    of_week = Window.partitionBy("feature", "week_start")
    p, q = ((F.col(c) + 0.5) / F.sum(F.col(c) + 0.5).over(of_week) for c in ("now", "base"))
    psi = bins.select("feature", "week_start", "now", ((p - q) * F.log(p / q)).alias("part")).groupBy("feature", "week_start").agg(
        F.sum("now").alias("n_rows"), F.sum("part").alias("psi"))
    return psi.withColumn("drifted", F.col("psi") > limit)
