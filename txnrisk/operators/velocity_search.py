"""What velocity rules with different thresholds would catch, from one pass over the transactions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import MONEY, money_sum, ratio

DAY = 86_400
WINDOWS = (60, 300, 600, 3600)
MIN_TXNS = (3, 4, 6, 8)
MIN_MERCHANTS = (1, 3, 5)
MIN_AMOUNTS = (0, 500, 2000)
FALSE_POSITIVE_COST = Decimal("3.50")


def trailing_measures(txns: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Count, distinct merchants and amount of each card's last seconds, for every transaction and window.

    ``txns`` has card_id, merchant_id, timestamp, amount and is_fraud; rows without
    a timestamp are left out. A frame reaches from ``window_s`` seconds before a
    transaction (excluded) to its own second (included).

    Each transaction is an interval during which it counts: it ends when the window
    has passed and, for its merchant, also when the card's next transaction there
    takes over. Running sums over the ends of all intervals then give every frame,
    at a cost that does not depend on how many transactions it holds. A card's
    history is cut into UTC days (windows are a day at most), and an interval that
    reaches into the next day counts there from midnight on.
    """
    if not all(0 < w <= DAY for w in windows):
        raise ValueError("windows must be between a second and a day")
    second = F.unix_seconds("timestamp")
    rows = (txns.where("timestamp is not null")
            .select("card_id", "merchant_id", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"), "is_fraud",
                    second.alias("at"), F.explode(F.array(*(F.lit(int(w)) for w in windows))).alias("window_s"))
            .withColumn("until", F.col("at") + F.col("window_s")))
    first, last = F.floor(F.col("at") / DAY), F.floor((F.col("until") - 1) / DAY)
    rows = (rows.withColumn("day", F.explode(F.sequence(first, last)))
            .withColumn("own", F.col("day") == first)
            .withColumn("start", F.greatest("at", F.col("day") * DAY)))
    keys = ["card_id", "day", "window_s"]
    # Both windows below are served by this one exchange.
    rows = rows.repartition(*keys)
    following = F.lead("start").over(Window.partitionBy(*keys, "merchant_id").orderBy("start", "until"))
    none = F.lit(0).cast(MONEY)

    def change(at: Column, txns: int, merchants: int, amount: Column, own: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(txns).alias("txns"), F.lit(merchants).alias("merchants"),
                        amount.cast(MONEY).alias("change"), own.alias("own"))

    changes = rows.withColumn("taken", F.least("until", F.coalesce(following, "until"))).select(
        *keys, "amount", "is_fraud", F.explode(F.array(
            change(F.col("start"), 1, 1, F.col("amount"), F.col("own")),
            change(F.col("until"), -1, 0, -F.col("amount"), F.lit(False)),
            change(F.col("taken"), 0, -1, none, F.lit(False)))).alias("c")).select(*keys, "amount", "is_fraud", "c.*")
    # Rows of one second are peers, so each frame holds all of its last second.
    sofar = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.select("card_id", "window_s", "amount", "is_fraud", "own", F.sum("txns").over(sofar).alias("n_txns"),
                           F.sum("merchants").over(sofar).alias("n_merchants"), F.sum("change").over(sofar).alias("sum_amount"))
            .where("own").drop("own"))


def _reached(value: Column, limits: Sequence) -> Column:
    """How many of the limits a value reaches."""
    return sum(((value >= F.lit(x)).cast("int") for x in limits), F.lit(0))


def velocity_rule_search(txns: DataFrame, windows: Sequence[int] = WINDOWS, min_txns: Sequence[int] = MIN_TXNS,
                         min_merchants: Sequence[int] = MIN_MERCHANTS, min_amounts: Sequence = MIN_AMOUNTS,
                         cost: Decimal = FALSE_POSITIVE_COST) -> DataFrame:
    """Catch, precision, recall and net benefit of every combination of window and minimums.

    A rule flags a transaction when the card's last ``window_s`` seconds hold at
    least so many transactions and distinct merchants, and at least that amount.
    Transactions are counted once by the minimums that they reach; rules are sums
    of these counts.
    """
    limits = [sorted(set(min_txns)), sorted(set(min_merchants)), sorted({Decimal(str(a)) for a in min_amounts})]
    fraud = F.col("is_fraud")
    bins = trailing_measures(txns, sorted(set(windows))).groupBy(
        "window_s", *(_reached(F.col(c), x).alias(b) for c, x, b in zip(
            ("n_txns", "n_merchants", "sum_amount"), limits, ("t", "m", "a")))).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("frauds"), money_sum(F.when(fraud, F.col("amount"))).alias("loss"))
    rules = txns.sparkSession.createDataFrame(
        [(w, x[0][1], x[1][1], x[2][1], *(i + 1 for i, _ in x)) for w in sorted(set(windows))
         for x in product(*(list(enumerate(v)) for v in limits))],
        "window_s int, min_txns int, min_merchants int, min_amount decimal(18,2), t1 int, m1 int, a1 int")
    flags = (F.col("t") >= F.col("t1")) & (F.col("m") >= F.col("m1")) & (F.col("a") >= F.col("a1"))

    def flagged(c: str) -> Column:
        return F.coalesce(F.sum(F.when(flags, F.col(c))), F.lit(0))

    found = rules.join(bins, "window_s", "left").groupBy("window_s", "min_txns", "min_merchants", "min_amount").agg(
        flagged("n").alias("n_flagged"), flagged("frauds").alias("n_fraud"), flagged("loss").cast(MONEY).alias("loss_caught"),
        F.sum("frauds").alias("all_fraud"))
    return found.select(
        "window_s", "min_txns", "min_merchants", "min_amount", "n_flagged", "n_fraud",
        ratio(F.col("n_fraud"), F.col("n_flagged")).alias("precision"), ratio(F.col("n_fraud"), F.col("all_fraud")).alias("recall"),
        "loss_caught", (F.col("loss_caught") - F.lit(cost) * (F.col("n_flagged") - F.col("n_fraud"))).cast(MONEY).alias("net_benefit"))
