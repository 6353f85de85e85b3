"""Exact order statistics without gathering a population in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One row, ``median``: the exact median of the non-null values of ``col``.

    The values are sorted by a distributed range-partitioned sort. Each
    partition's row count (one row per partition) gives the rank where the
    partition starts; a row's rank is that offset plus its position inside
    the partition, so only the one or two middle rows are ever selected.
    The mean of the two middle values is returned for an even count. The ranked
    values are written once, so that counts and positions come from one sort.
    """
    from ..plans.core import materialize

    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    ordered = values.orderBy("v").select(
        "v", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid"))
    ordered = ordered.withColumn("pos", F.col("mid") - F.shiftleft(F.col("pid").cast("long"), 33))
    ordered = materialize(df.sparkSession, ordered, "ordered-values")
    sizes = ordered.groupBy("pid").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("pid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    ranked = ordered.join(F.broadcast(offsets), "pid").withColumn("rank", F.col("start") + F.col("pos"))
    lo = F.floor((F.col("total") - 1) / 2)
    hi = F.floor(F.col("total") / 2)
    middle = ranked.filter((F.col("rank") == lo) | (F.col("rank") == hi))
    return middle.agg(F.avg("v").alias("median"))
