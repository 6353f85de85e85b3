"""Cards physically used in different countries within too short a time for one holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money_sum

#: Channels that need the card itself.
CARD_PRESENT = ("in_store", "atm", "contactless")
HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def cloned_cards(labelled: DataFrame, hours: int = 2) -> DataFrame:
    """Cards with uses in two countries less than ``hours`` apart.

    ``labelled`` has the transactions with ``is_fraud``; only those with a time, a
    country and a channel that needs the card count. A use conflicts when another
    one in a different country lies less than ``hours`` before or after it,
    whatever lies between them. Returns for each card with a conflict: n_conflicting,
    their countries in order, first_conflict, last_conflict, total_amount (nulls
    count 0) and n_fraud.

    The nearest use abroad before a use is the last one before its unbroken row of
    uses in one country, so running values find it without comparing pairs. A
    card's history is cut into days (or spans of ``hours``, if longer), and a use
    near the edge of its day is also seen by the next one, so that a busy card is
    spread over tasks.
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    reach = int(hours * HOUR)
    span = max(DAY, reach)
    at = F.unix_micros("timestamp")
    uses = labelled.where(F.col("timestamp").isNotNull() & F.col("country").isNotNull() & F.col("channel").isin(*CARD_PRESENT)).select(
        "card_id", "country", "timestamp", "amount", "is_fraud", at.alias("at"), F.floor(at / span).alias("own"))
    near = F.sequence(F.floor((F.col("at") - reach) / span), F.floor((F.col("at") + reach) / span))
    uses = uses.withColumn("span", F.explode(near))

    gaps = []
    # Exactly opposite orders, so that of two uses in one second each sees the other.
    for name, order in (("before", ("at", "country")), ("after", (F.desc("at"), F.desc("country")))):
        w = Window.partitionBy("card_id", "span").orderBy(*order)
        moved = F.lag("country").over(w) != F.col("country")
        uses = uses.withColumn(name, F.when(moved, F.lag("at").over(w)))
        uses = uses.withColumn(name, F.last(name, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        gaps.append(F.coalesce(F.abs(F.col("at") - F.col(name)) < reach, F.lit(False)))
    return uses.where((F.col("span") == F.col("own")) & (gaps[0] | gaps[1])).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_conflicting"), F.array_sort(F.collect_set("country")).alias("countries"),
        F.min("timestamp").alias("first_conflict"), F.max("timestamp").alias("last_conflict"),
        money_sum(F.col("amount")).alias("total_amount"), F.count_if("is_fraud").alias("n_fraud"))
