"""Fraud-rate, merchant, device, geographic and loss reports over the fact table.

Rates are confirmed-fraud rows over all rows; lift is a group's rate over the
rate of all rows; a zero denominator gives null. Every report aggregates with
partial (map-side) aggregation first, so a hot merchant or card adds no skew
to the shuffle. Where a report needs the overall rate, it is taken from the
aggregated groups, whose number is bounded by a value domain or by the fixed
merchant directory, never from a second pass over the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.numeric import MONEY, money_sum, ratio
from ..functions.time import utc_date, utc_hour

RATE_COLUMNS = ("n_txns", "n_fraud", "fraud_rate", "lift")


def _fraud_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_txns"),
            F.count_if(F.col("is_fraud")).alias("n_fraud")]


def _fraud_amount() -> Column:
    return money_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount")


def _rate_and_lift(groups: DataFrame, total: Window) -> DataFrame:
    """Add fraud_rate and lift; ``total`` spans the groups that cover all rows once."""
    overall = ratio(F.sum("n_fraud").over(total), F.sum("n_txns").over(total))
    return (groups.withColumn("fraud_rate", ratio(F.col("n_fraud"), F.col("n_txns")))
            .withColumn("lift", F.try_divide(F.col("fraud_rate"), overall)))


def fraud_rate_by_category(enriched: DataFrame) -> DataFrame:
    """Counts, rate, lift and fraud losses per transaction category (null is a group)."""
    groups = enriched.groupBy("merchant_category").agg(*_fraud_counts(), _fraud_amount())
    return _rate_and_lift(groups, Window.partitionBy()).select(
        "merchant_category", "n_txns", "n_fraud", "fraud_rate", "lift", "fraud_amount")


def _dimension_values(dims: Sequence[str], overall: bool) -> Column:
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
             for d in dims]
    if overall:
        pairs.append(F.struct(F.lit("all").alias("dimension"),
                              F.lit(None).cast("string").alias("value")))
    return F.explode(F.array(*pairs))


def fraud_rate_by(enriched: DataFrame,
                  dims: Sequence[str] = ("merchant_category", "channel", "country"),
                  overall: bool = True) -> DataFrame:
    """Rate and lift per value of each dimension, plus an ``all`` row, in one scan."""
    long = enriched.select(_dimension_values(dims, overall).alias("g"), "is_fraud", "amount")
    groups = long.groupBy("g.dimension", "g.value").agg(*_fraud_counts(), _fraud_amount())
    return _rate_and_lift(groups, Window.partitionBy("dimension")).select(
        "dimension", "value", "n_txns", "n_fraud", "fraud_rate", "lift", "fraud_amount")


def device_channel_risk(enriched: DataFrame) -> DataFrame:
    """Rate and lift by device type, OS and browser (rows with sessions) and by channel."""
    has_session = F.col("session_count") > 0
    pairs = [F.when(has_session, F.struct(F.lit(d).alias("dimension"),
                                          F.col(d).cast("string").alias("value")))
             for d in ("device_type", "os", "browser")]
    pairs.append(F.struct(F.lit("channel").alias("dimension"),
                          F.col("channel").cast("string").alias("value")))
    long = (enriched.select(F.explode(F.array(*pairs)).alias("g"), "is_fraud")
            .filter(F.col("g").isNotNull()))
    groups = long.groupBy("g.dimension", "g.value").agg(*_fraud_counts())
    every = Window.partitionBy()
    channel = F.col("dimension") == "channel"
    overall = ratio(F.sum(F.when(channel, F.col("n_fraud"))).over(every),
                    F.sum(F.when(channel, F.col("n_txns"))).over(every))
    return (groups.withColumn("fraud_rate", ratio(F.col("n_fraud"), F.col("n_txns")))
            .withColumn("lift", F.try_divide(F.col("fraud_rate"), overall))
            .select("dimension", "value", *RATE_COLUMNS))


def vpn_fraud_association(enriched: DataFrame) -> DataFrame:
    """VPN use against fraud as a two-by-two table with relative risk and phi."""
    pop = enriched.filter((F.col("session_count") > 0) & F.col("any_vpn").isNotNull())
    vpn, fraud = F.col("any_vpn"), F.col("is_fraud")
    t = pop.agg(F.count_if(vpn & fraud).alias("a"), F.count_if(vpn & ~fraud).alias("b"),
                F.count_if(~vpn & fraud).alias("c"), F.count_if(~vpn & ~fraud).alias("d"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    phi = F.try_divide(a * d - b * c, F.sqrt((a + b) * (c + d) * (a + c) * (b + d)))
    rate_vpn = ratio(F.col("a"), F.col("a") + F.col("b"))
    rate_no = ratio(F.col("c"), F.col("c") + F.col("d"))
    return t.select(
        F.col("a").alias("n_vpn_fraud"), F.col("b").alias("n_vpn_legit"),
        F.col("c").alias("n_novpn_fraud"), F.col("d").alias("n_novpn_legit"),
        rate_vpn.alias("rate_vpn"), rate_no.alias("rate_no_vpn"),
        F.try_divide(rate_vpn, rate_no).alias("relative_risk"), phi.alias("phi"))


def geo_corridors(enriched: DataFrame, min_txns: int = 30, k: int = 20) -> DataFrame:
    """International (home country, transaction country) pairs ranked by fraud rate."""
    groups = enriched.groupBy("home_country", "country").agg(*_fraud_counts())
    rated = _rate_and_lift(groups, Window.partitionBy())
    order = [F.col("fraud_rate").desc_nulls_last(), F.col("n_txns").desc(),
             F.col("home_country").asc(), F.col("country").asc()]
    top = (rated.filter(F.col("home_country").isNotNull() & F.col("country").isNotNull()
                        & (F.col("home_country") != F.col("country"))
                        & (F.col("n_txns") >= min_txns))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "home_country", "country", *RATE_COLUMNS)


def fraud_loss_breakdown(enriched: DataFrame) -> DataFrame:
    """Confirmed losses per fraud type and overall, with shares of losses and volume.

    Losses are the transactions' amounts, not the disputed amounts. Every row
    feeds the ``all`` group (which also totals the volume); fraud rows also
    feed their type's group.
    """
    keys = F.array(
        F.struct(F.lit(True).alias("is_all"), F.lit("all").alias("fraud_type")),
        F.when(F.col("is_fraud"), F.struct(F.lit(False).alias("is_all"),
                                           F.col("fraud_type").alias("fraud_type"))))
    long = (enriched.select(F.explode(keys).alias("g"), "is_fraud", "amount")
            .filter(F.col("g").isNotNull()))
    groups = long.groupBy("g.is_all", "g.fraud_type").agg(
        F.count_if(F.col("is_fraud")).alias("n_fraud"),
        money_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("loss_amount"),
        F.sum("amount").alias("volume"))
    every = Window.partitionBy()
    all_losses = F.max(F.when(F.col("is_all"), F.col("loss_amount"))).over(every)
    volume = F.max(F.when(F.col("is_all"), F.col("volume"))).over(every)
    return groups.select(
        "fraud_type", "n_fraud", "loss_amount",
        ratio(F.col("loss_amount"), all_losses).alias("share_of_losses"),
        ratio(F.col("loss_amount"), volume).alias("share_of_volume"))


def merchant_scorecard(enriched: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per directory merchant: volume, reach, fraud and observed against listed ticket.

    Idle merchants are kept. Transactions of unknown merchants count only in
    the overall rate behind ``lift``; they are folded into one group first so
    the number of groups stays bounded by the directory.
    """
    known = F.col("merchant_name").isNotNull()
    groups = enriched.groupBy(F.when(known, F.col("merchant_id")).alias("merchant_id")).agg(
        *_fraud_counts(), F.count_distinct("card_id").alias("n_cards"), _fraud_amount(),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"))
    rated = _rate_and_lift(groups, Window.partitionBy())
    directory = merchants.select(
        F.trim("merchant_id").alias("merchant_id"), "name", "category",
        F.col("risk_score").alias("old_score"),
        F.col("avg_transaction_amount").alias("listed_avg_amount"))
    j = directory.join(rated.filter(F.col("merchant_id").isNotNull()), "merchant_id", "left")
    return j.select(
        "merchant_id", "name", "category", "old_score",
        F.coalesce("n_txns", F.lit(0)).alias("n_txns"),
        F.coalesce("n_cards", F.lit(0)).alias("n_cards"),
        F.coalesce("n_fraud", F.lit(0)).alias("n_fraud"),
        "fraud_rate",
        F.when(F.col("n_txns") > 0, F.col("lift")).alias("lift"),
        F.coalesce("fraud_amount", F.lit(0).cast(MONEY)).alias("fraud_amount"),
        "avg_amount", F.col("listed_avg_amount").cast("double").alias("listed_avg_amount"),
        F.try_divide(F.col("avg_amount"), F.col("listed_avg_amount").cast("double")).alias("ticket_ratio"),
    )


def rescore_merchants(scorecard: DataFrame, prior_weight: float = 50) -> DataFrame:
    """Replace the stale 1-10 score with one based on observed fraud.

    With the overall rate ``g`` over the scored merchants, the smoothed rate is
    ``s = (n_fraud + m g) / (n_txns + m)`` and the score ``round(5 s / g)``
    clamped to 1..10: more frauds at equal volume never lower it, more volume
    at equal frauds never raises it, and the old score plays no part.
    """
    every = Window.partitionBy()
    g = ratio(F.sum("n_fraud").over(every), F.sum("n_txns").over(every))
    s = (F.col("n_fraud") + F.lit(prior_weight) * g) / (F.col("n_txns") + F.lit(prior_weight))
    raw = F.round(F.try_divide(5 * s, g))
    new = F.when(g.isNull() | (g == 0), F.lit(1)).otherwise(
        F.least(F.lit(10), F.greatest(F.lit(1), raw)))
    return scorecard.select(
        "merchant_id", "old_score", "n_txns", "n_fraud", "fraud_rate",
        new.cast("int").alias("new_score")).withColumn(
        "score_change", (F.col("new_score") - F.col("old_score")).cast("int"))


def merchant_watchlist(scorecard: DataFrame, k: int = 20, min_txns: int = 20) -> DataFrame:
    """The k highest fraud rates among merchants with at least min_txns and one fraud."""
    order = [F.col("fraud_rate").desc(), F.col("n_fraud").desc(), F.col("merchant_id").asc()]
    top = (scorecard.filter((F.col("n_txns") >= min_txns) & (F.col("n_fraud") >= 1))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant_id", "name", "category", "n_txns", "n_fraud", "fraud_rate",
                      "old_score")


def customer_baselines(enriched: DataFrame, as_of: str = "2026-07-04T00:00:00Z",
                       top_n: int = 3) -> DataFrame:
    """Behavioural profile per card from history before ``as_of``.

    History excludes rows at or after the cutoff and fraud confirmed before
    it. One pass: each row feeds its card's totals, its UTC hour and its
    category; the first, partially aggregated level is keyed by (card, kind,
    key), and the per-card lists of the second are bounded by the 24 hours and
    the category domain. Amount sums and squares are exact decimals.
    """
    cut = F.to_timestamp(F.lit(as_of))
    hist = enriched.filter(
        F.col("timestamp").isNotNull() & (F.col("timestamp") < cut)
        & ~F.coalesce(F.col("is_fraud") & (F.col("confirmed_at") < cut), F.lit(False)))
    keys = F.array(F.struct(F.lit("s").alias("kind"), F.lit(None).cast("string").alias("key")),
                   F.struct(F.lit("h").alias("kind"), utc_hour("timestamp").cast("string").alias("key")),
                   F.struct(F.lit("c").alias("kind"), F.col("merchant_category").alias("key")))
    amount = F.col("amount").cast(MONEY)
    is_total = F.col("k.kind") == "s"
    level1 = (hist.select("card_id", "amount", "is_international", F.explode(keys).alias("k"))
              .filter(is_total | F.col("k.key").isNotNull())
              .groupBy("card_id", "k.kind", "k.key").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.count(F.when(is_total, amount)).alias("n_amt"),
                  F.sum(F.when(is_total, amount)).alias("s"),
                  F.sum(F.when(is_total, amount * amount)).alias("ss"),
                  F.count_if(is_total & F.col("is_international")).alias("n_intl"),
                  F.count(F.when(is_total, F.col("is_international"))).alias("n_known")))
    total = F.col("kind") == "s"
    per_card = level1.groupBy("card_id").agg(
        F.sum(F.when(total, F.col("n"))).alias("n_txns"),
        F.sum(F.when(total, F.col("n_amt"))).alias("n_amt"),
        F.sum(F.when(total, F.col("s"))).alias("s"),
        F.sum(F.when(total, F.col("ss"))).alias("ss"),
        F.sum(F.when(total, F.col("n_intl"))).alias("n_intl"),
        F.sum(F.when(total, F.col("n_known"))).alias("n_known"),
        F.collect_list(F.when(~total, F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col("kind"),
                                               F.col("key")))).alias("entries"))
    n_amt = F.col("n_amt")
    spread = n_amt.cast(DecimalType(20, 0)) * F.col("ss").cast(DecimalType(38, 4)) - F.col("s") * F.col("s")
    std = F.when(n_amt >= 2, F.sqrt(F.greatest(
        F.try_divide(spread.cast("double"), (n_amt * (n_amt - 1)).cast("double")), F.lit(0.0))))
    ranked = F.array_sort("entries")
    cats = F.filter(ranked, lambda e: e["kind"] == "c")
    hours = F.filter(ranked, lambda e: e["kind"] == "h")
    hour_entries = F.transform(hours, lambda e: F.struct(e["key"].cast("int").alias("hour"),
                                                         (F.lit(0) - e["neg"]).alias("n")))
    peak = F.array_min(F.transform(hours, lambda e: F.struct(e["neg"].alias("neg"),
                                                             e["key"].cast("int").alias("hour"))))
    return per_card.select(
        "card_id", F.col("n_txns").cast("long").alias("n_txns"),
        F.try_divide(F.col("s").cast("double"), n_amt.cast("double")).alias("avg_amount"),
        std.alias("std_amount"),
        F.transform(F.slice(cats, 1, top_n), lambda e: e["key"]).alias("top_categories"),
        F.map_from_entries(hour_entries).cast("map<int,bigint>").alias("hour_counts"),
        peak["hour"].cast("int").alias("peak_hour"),
        ratio(F.col("n_intl"), F.col("n_known")).alias("international_share"))


def report_lag_percentiles(txns: DataFrame, reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate transaction-to-report delay per fraud type and overall.

    ``txns`` is the de-duplicated transaction set, ``reports`` standardised
    reports. Percentiles are mergeable sketches (``percentile_approx``), so the
    groups aggregate partially; counts are exact.
    """
    pairs = (reports.filter(F.col("filed_at").isNotNull()).select("txn_id", "fraud_type", "filed_at")
             .join(txns.filter(F.col("timestamp").isNotNull()).select("txn_id", "timestamp"), "txn_id"))
    lag = (F.unix_micros("filed_at") - F.unix_micros("timestamp")) / 3.6e9
    long = pairs.select(lag.alias("lag"), F.explode(F.array(
        F.struct(F.lit(False).alias("is_all"), F.col("fraud_type").alias("fraud_type")),
        F.struct(F.lit(True).alias("is_all"), F.lit("all").alias("fraud_type")))).alias("g"))
    g = long.groupBy("g.is_all", "g.fraud_type").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("lag") < 0).alias("n_negative"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return g.select("fraud_type", "n_reports", "n_negative", F.col("p")[0].alias("p50_hours"),
                    F.col("p")[1].alias("p90_hours"), F.col("p")[2].alias("p99_hours"))


def merchant_distinct_cards_approx(txns: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct cards per merchant and UTC day (HyperLogLog++ sketches)."""
    return (txns.filter(F.col("timestamp").isNotNull())
            .groupBy("merchant_id", utc_date("timestamp").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("n_txns"),
                 F.approx_count_distinct("card_id", rsd).alias("approx_cards")))


def fraud_rate_by_hour(enriched: DataFrame) -> DataFrame:
    """Counts, rate, lift and fraud losses per UTC hour of day (null for rows without a time)."""
    groups = enriched.groupBy(utc_hour("timestamp").alias("hour")).agg(*_fraud_counts(), _fraud_amount())
    return _rate_and_lift(groups, Window.partitionBy()).select(
        "hour", "n_txns", "n_fraud", "fraud_rate", "lift", "fraud_amount")
