"""Per-card history features that see only earlier transactions.

A card's rows are ordered by (timestamp, txn_id). Rows without a timestamp
get null features and belong to no history.

Layout for scale: a plain ``Window.partitionBy("card_id")`` would put a hot
card (a test card can carry a large share of all rows) into one task and
recompute every sliding frame row by row. Instead the rows are partitioned by
(card_id, span): span is 0 for most cards, whose few rows stay together, and
seven UTC days for the cards with very many rows. So each row is moved once, and
only the cut cards need totals of earlier spans:

* Trailing-window counts and sums over (t - w, t], w up to one day, are prefix
  differences: each partition also receives the last rows of the span before,
  as far back as the longest window, as context, and ``count(t - w, t] = running(t) - running(t - w)``. Frames that
  start with the partition are running sums of a single pass, also those that
  end w seconds before the row, so the cost does not grow with the window.
* Unbounded "prior" aggregates (count, sum, sum of squares, time-of-day blocks,
  previous timestamp) add the card's totals of all earlier spans, taken from a
  small per-(card, span) table with a cumulative window, to running totals
  within the span. Other cards have no earlier span.

Money sums and squares are exact decimals, so variances are exact before the
final conversion to double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.numeric import MONEY, ratio
from ..functions.time import utc_hour
from ..sources.tables import materialize

DAY = 86400
SPAN = 7 * DAY
WINDOWS = {"10m": 600, "1h": 3600, "24h": 86400}
SQUARES = DecimalType(38, 4)
# Cards with so many rows are cut into spans.
BUSY_ROWS = 50_000

OWN, CONTEXT = 1, 0


def _prior_frame() -> Window:
    return Window.partitionBy("card_id", "pb").orderBy("at", "kind", "txn_id").rowsBetween(
        Window.unboundedPreceding, -1)


def _by_span(base: DataFrame, reach: int, extra: Sequence[str]) -> DataFrame:
    """Each row as an entry of its own span and, if within ``reach`` seconds of its end, as context of the next one.

    A context copy carries only the columns that it is read for.
    """
    payload = ["txn_id", "amount", "merchant_id", "merchant_category", "block", *extra]

    def entry(pb: Column, kind: int, keep: Sequence[str]) -> Column:
        cols = [(F.col(c) if c in keep else F.lit(None).cast(base.schema[c].dataType)).alias(c)
                for c in payload]
        return F.struct(pb.alias("pb"), F.lit(kind).alias("kind"), F.col("ts").alias("at"), *cols)

    entries = [entry(F.col("span"), OWN, payload),
               entry(F.col("span") + 1, CONTEXT, ("amount", "merchant_id", "merchant_category"))]
    long = base.select("card_id", F.explode(F.array(*entries)).alias("e")).select("card_id", "e.*")
    # Rows of a card that is not cut into spans lie in span 0 but after its end: they are no context.
    end = F.col("pb") * SPAN
    return long.where((F.col("kind") == OWN) | ((F.col("at") > end - reach) & (F.col("at") < end)))


def busy_cards(rows: DataFrame, least: int | None = None) -> DataFrame:
    """The cards with about ``least`` rows or more, one row each.

    A sketch of the most frequent cards finds them in one pass without a shuffle of the rows. It may
    miss a card with less than a thousandth of all rows, which is no burden to one task.
    """
    top = rows.agg(F.expr("approx_top_k(card_id, 10000, 10000)").alias("top")).select(F.explode("top").alias("t"))
    return top.where((F.col("t.count") >= (BUSY_ROWS if least is None else least)) & F.col("t.item").isNotNull()).select(
        F.col("t.item").alias("card_id"), F.lit(True).alias("busy"))


def card_history(enriched: DataFrame, windows: dict[str, int] | None = None,
                 diversity_seconds: int = 600, carry: Sequence[str] = (),
                 per_card: DataFrame | None = None) -> DataFrame:
    """History features for every row of ``enriched`` with a timestamp.

    Columns named in ``carry`` pass through with each row, which saves joining
    the features back to the rows they came from. ``per_card`` has one row for a
    card_id; its other columns are added to the card's rows where they lie.

    Returns txn_id and card_id with: count_w / sum_w per trailing window,
    seconds_since_prev, n_merchants_10m, n_categories_10m, min_amount_10m,
    max_amount_10m, prior_n / prior_mean / prior_std (prior non-null amounts),
    prior_rows, time_block and prior_block_rows (prior rows in the same 6-hour
    UTC block), earlier_categories (those of the card's earlier spans), plus ts
    (epoch seconds), span (the seven days that ts lies in, or 0 for a card that is
    not cut into spans), amount and the carried columns. Rows come partitioned by
    card_id and span.
    """
    windows = dict(WINDOWS if windows is None else windows)
    carry = [c for c in carry if c not in ("txn_id", "card_id", "amount")]
    extra = [c for c in carry if c not in ("merchant_id", "merchant_category")]
    if max(windows.values()) > DAY or diversity_seconds > DAY:
        raise ValueError("trailing windows longer than one day need more context days")
    base = enriched.filter(F.col("timestamp").isNotNull()).select(
        "txn_id", "card_id", F.unix_seconds("timestamp").alias("ts"),
        F.col("amount").cast(MONEY).alias("amount"), "merchant_id", "merchant_category",
        (utc_hour("timestamp") / 6).cast("int").alias("block"), *extra)
    base = base.join(F.broadcast(busy_cards(enriched)), "card_id", "left")
    base = base.withColumn("span", F.when(F.col("busy") | F.col("card_id").isNull(), F.floor(F.col("ts") / SPAN)).otherwise(0))

    long = _by_span(base, max(*windows.values(), diversity_seconds), extra)
    is_own = F.col("kind") == OWN
    by_time = Window.partitionBy("card_id", "pb").orderBy("at")
    running = by_time.rangeBetween(Window.unboundedPreceding, 0)
    recent = by_time.rangeBetween(-(diversity_seconds - 1), 0)
    prior = _prior_frame()

    def own(c: Column) -> Column:
        return F.when(is_own, c)

    # The finer order comes first: its sort also serves the frames by time alone.
    ordered = long.select(
        "*",
        F.count(own(F.lit(1))).over(prior).alias("in_rows"),
        F.count(own(F.col("amount"))).over(prior).alias("in_n"),
        F.sum(own(F.col("amount"))).over(prior).alias("in_sum"),
        F.sum(own(F.col("amount") * F.col("amount"))).over(prior).alias("in_sq"),
        F.max(own(F.col("at"))).over(prior).alias("in_prev"),
        *[F.count(own(F.when(F.col("block") == k, 1))).over(prior).alias(f"in_b{k}") for k in range(4)])
    per_row = ordered.select(
        "txn_id", "card_id", "pb", "kind", F.col("at").alias("ts"), "block", "amount", *carry,
        F.count(F.lit(1)).over(running).alias("run_n"), F.sum("amount").over(running).alias("run_amt"),
        *[F.count(F.lit(1)).over(by_time.rangeBetween(Window.unboundedPreceding, -w)).alias(f"old_n{i}")
          for i, w in enumerate(windows.values())],
        *[F.sum("amount").over(by_time.rangeBetween(Window.unboundedPreceding, -w)).alias(f"old_amt{i}")
          for i, w in enumerate(windows.values())],
        F.size(F.collect_set("merchant_id").over(recent)).alias("n_merchants_10m"),
        F.size(F.collect_set("merchant_category").over(recent)).alias("n_categories_10m"),
        F.min("amount").over(recent).alias("min_amount_10m"),
        F.max("amount").over(recent).alias("max_amount_10m"),
        "in_rows", "in_n", "in_sum", "in_sq", "in_prev", "in_b0", "in_b1", "in_b2", "in_b3",
    ).filter(is_own).drop("kind")

    spans = base.where("busy").groupBy("card_id", "span").agg(
        F.count(F.lit(1)).alias("s_rows"), F.count("amount").alias("s_n"),
        F.sum("amount").alias("s_sum"), F.sum(F.col("amount") * F.col("amount")).alias("s_sq"),
        F.max("ts").alias("s_last"),
        F.collect_set(category()).alias("s_categories"),
        *[F.count(F.when(F.col("block") == k, 1)).alias(f"s_b{k}") for k in range(4)])
    earlier = Window.partitionBy("card_id").orderBy("span").rowsBetween(
        Window.unboundedPreceding, -1)
    before = spans.select(
        "card_id", F.col("span").alias("pb"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"b_{c[2:]}")
          for c in ("s_rows", "s_n", "s_sum", "s_sq", "s_b0", "s_b1", "s_b2", "s_b3")],
        F.max("s_last").over(earlier).alias("b_last"),
        F.array_distinct(F.flatten(F.collect_list("s_categories").over(earlier))).alias("earlier_categories"))
    added = []
    if per_card is not None:
        added = [c for c in per_card.columns if c != "card_id"]
        before = before.join(per_card, "card_id", "full").withColumn("pb", F.coalesce("pb", F.lit(0).cast("long")))

    j = per_row.join(before, ["card_id", "pb"], "left")
    zero = F.lit(0)

    def total(name: str) -> Column:
        """Of the card's earlier rows; rows without a card have no history."""
        return F.when(F.col("card_id").isNotNull(), F.coalesce(f"b_{name}", zero) + F.coalesce(f"in_{name}", zero))

    prior_n = total("n")
    prior_sum = total("sum").cast(DecimalType(38, 2))
    prior_sq = total("sq").cast(SQUARES)
    spread = (prior_n.cast(DecimalType(20, 0)) * prior_sq - prior_sum * prior_sum)
    variance = F.when(prior_n >= 2, F.try_divide(
        spread.cast("double"), (prior_n * (prior_n - 1)).cast("double")))
    prior_rows = total("rows")
    block_rows = F.element_at(F.array(*[total(f"b{k}") for k in range(4)]), F.col("block") + 1)
    prev = F.coalesce("in_prev", "b_last")
    cols = [F.col("txn_id"), F.col("card_id")]
    for i, (name, _) in enumerate(windows.items()):
        cols.append((F.col("run_n") - F.col(f"old_n{i}")).cast("long")
                    .alias(f"count_{name}"))
        cols.append((F.coalesce("run_amt", zero) - F.coalesce(F.col(f"old_amt{i}"), zero))
                    .cast(MONEY).alias(f"sum_{name}"))
    cols += [
        (F.col("ts") - prev).cast("long").alias("seconds_since_prev"),
        F.col("n_merchants_10m").cast("int"), F.col("n_categories_10m").cast("int"),
        F.col("min_amount_10m").cast(MONEY), F.col("max_amount_10m").cast(MONEY),
        prior_n.cast("long").alias("prior_n"),
        F.try_divide(prior_sum.cast("double"), prior_n.cast("double")).alias("prior_mean"),
        F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("prior_std"),
        prior_rows.cast("long").alias("prior_rows"),
        F.col("block").alias("time_block"), block_rows.cast("long").alias("prior_block_rows"),
        "earlier_categories", F.col("ts").alias("ts"), F.col("pb").alias("span"), F.col("amount"), *carry, *added,
    ]
    return j.select(*cols)


def history_features(enriched: DataFrame, carry: Sequence[str] = (), **kwargs) -> DataFrame:
    """History features for every row; rows without a timestamp get nulls.

    The timed rows come from ``card_history``; the untimed ones are added by a
    union, not a join, so no row is shuffled a second time.
    """
    keep = [c for c in carry if c not in ("txn_id", "card_id", "amount")]
    timed = card_history(enriched, carry=keep, **kwargs)
    untimed = enriched.filter(F.col("timestamp").isNull()).select(
        "txn_id", "card_id", F.col("amount").cast(MONEY).alias("amount"), *keep)
    return timed.unionByName(untimed, allowMissingColumns=True)


def with_history(enriched: DataFrame, **kwargs) -> DataFrame:
    """``enriched`` plus its history columns (null for rows without a timestamp)."""
    h = card_history(enriched, **kwargs).drop("card_id", "amount")
    return enriched.join(h, "txn_id", "left")


def deviation_columns() -> dict[str, Column]:
    """Amount deviation from the card's prior amounts and from the profile's spend."""
    amount = F.col("amount").cast("double")
    z = F.when((F.col("prior_n") >= 2) & (F.col("prior_std") != 0),
               F.try_divide(amount - F.col("prior_mean"), F.col("prior_std")))
    return {
        "prior_n": F.col("prior_n"), "prior_mean": F.col("prior_mean"),
        "prior_std": F.col("prior_std"),
        "amount_to_prior_mean": F.try_divide(amount, F.col("prior_mean")),
        "amount_zscore": z,
        # Rows without a timestamp have no history, and no deviation either.
        "amount_to_monthly_spend": F.when(
            F.col("prior_n").isNotNull(), F.try_divide(amount, F.col("avg_monthly_spend").cast("double"))),
    }


def atypical_columns(min_prior: int = 5, share: float = 0.10) -> dict[str, Column]:
    """Whether the row's 6-hour UTC block is rarely used by the card's prior rows."""
    s = F.when(F.col("prior_rows") >= min_prior, ratio(F.col("prior_block_rows"), F.col("prior_rows")))
    return {"time_block": F.col("time_block").cast("int"), "prior_block_share": s,
            "atypical_time": s < share}


def amount_deviation(hist: DataFrame) -> DataFrame:
    """Deviation columns per row of ``hist`` (history rows carrying avg_monthly_spend)."""
    return hist.select("txn_id", *[c.alias(n) for n, c in deviation_columns().items()])


def atypical_time(hist: DataFrame, min_prior: int = 5, share: float = 0.10) -> DataFrame:
    return hist.select("txn_id", *[c.alias(n) for n, c in atypical_columns(min_prior, share).items()])


def category() -> Column:
    return F.lower(F.trim("merchant_category"))


def is_unusual_category() -> Column:
    """Category outside the profile's typical ones; null without a timestamp, a profile or either side."""
    typical = F.transform("typical_categories", lambda x: F.lower(F.trim(x)))
    known = (F.col("timestamp").isNotNull() & F.col("customer_id").isNotNull() & category().isNotNull()
             & F.col("typical_categories").isNotNull())
    return F.when(known, ~F.coalesce(F.array_contains(typical, category()), F.lit(False)))


def has_category_use() -> Column:
    return (category().isNotNull() & F.col("timestamp").isNotNull() & F.col("card_id").isNotNull()
            & F.col("txn_id").isNotNull())


def is_first_category_use() -> Column:
    """A card's first use of a category, for rows of ``card_history`` that carry timestamp."""
    in_span = Window.partitionBy("card_id", "span", category()).orderBy("timestamp", "txn_id")
    before = F.coalesce(F.array_contains("earlier_categories", category()), F.lit(False))
    return F.when(has_category_use(), (F.row_number().over(in_span) == 1) & ~before)


def category_firsts(enriched: DataFrame) -> DataFrame:
    """The first (timestamp, txn_id) of each card and category; partial aggregation first."""
    return (enriched.filter(F.col("timestamp").isNotNull() & F.col("merchant_category").isNotNull())
            .groupBy("card_id", category().alias("cat"))
            .agg(F.min(F.struct("timestamp", "txn_id")).alias("first")))


def unusual_category(enriched: DataFrame) -> DataFrame:
    """Category outside the profile's typical ones; first use of a category by the card.

    The rows of first use are joined back by their txn_id, which no two rows
    share, not by card: a card with very many rows is no burden to one task.
    """
    firsts = category_firsts(enriched).filter(F.col("card_id").isNotNull()).select(
        F.col("first.txn_id").alias("txn_id"), F.lit(True).alias("is_first"))
    # Two flags for each row take part in the join, not the columns that they come from.
    flags = enriched.select("txn_id", is_unusual_category().alias("unusual_category"), has_category_use().alias("has_use"))
    first_use = F.when(F.col("has_use"), F.coalesce("is_first", F.lit(False)))
    return flags.join(firsts, "txn_id", "left").select("txn_id", "unusual_category", first_use.alias("first_category_use"))


DEVICE_KEY = ("card_id", "device_type", "os", "browser")


def _device_match(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    cond = None
    for k in DEVICE_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def device_confirmations(enriched: DataFrame) -> DataFrame:
    """The two earliest confirmations of fraud (``m1``, ``m2``) of each device that has any."""
    fraud = enriched.filter((F.col("session_count") > 0) & F.col("timestamp").isNotNull() & F.col("is_fraud")
                            & F.col("confirmed_at").isNotNull()).select(
        *DEVICE_KEY, F.struct("confirmed_at", "txn_id").alias("c"))
    spark = enriched.sparkSession
    first = materialize(spark, fraud.groupBy(*DEVICE_KEY).agg(F.min("c").alias("m1")), "first-confirmations")
    second = (_device_match(fraud.alias("f"), first.alias("m"), "inner")
              .filter(F.col("f.c.txn_id") != F.col("m.m1.txn_id"))
              .groupBy(*[F.col(f"f.{k}").alias(k) for k in DEVICE_KEY]).agg(F.min("f.c").alias("m2")))
    marks = first.join(second, [first[k].eqNullSafe(second[k]) for k in DEVICE_KEY], "left").select(
        *[first[k] for k in DEVICE_KEY], "m1", "m2")
    return materialize(spark, marks, "confirmations")


def confirmed_before(m1: Column, m2: Column, txn_id: Column, timestamp: Column) -> Column:
    """Whether another row of the device was confirmed as fraud before the timestamp."""
    other = F.when(m1["txn_id"] == txn_id, m2["confirmed_at"]).otherwise(m1["confirmed_at"])
    return F.coalesce(other < timestamp, F.lit(False))


def card_confirmations(enriched: DataFrame) -> DataFrame:
    """``device_confirmations`` as one list for each card: its devices with confirmed fraud."""
    return device_confirmations(enriched).groupBy("card_id").agg(
        F.collect_list(F.struct(*DEVICE_KEY[1:], "m1", "m2")).alias("confirmations"))


def prior_device_fraud(confirmations: Column) -> Column:
    """``device_trust``'s flag from the list of the row's card; null for rows without a session."""
    device = F.filter(confirmations, lambda d: (d["device_type"].eqNullSafe(F.col("device_type"))
                                                & d["os"].eqNullSafe(F.col("os")) & d["browser"].eqNullSafe(F.col("browser"))))
    mark = F.get(device, F.lit(0))
    return F.when(F.col("session_count") > 0, confirmed_before(mark["m1"], mark["m2"], F.col("txn_id"), F.col("timestamp")))


def device_trust(enriched: DataFrame, unknown_penalty: int = 40, vpn_penalty: int = 30,
                 fraud_penalty: int = 30) -> DataFrame:
    """Trust score per transaction with a session and a timestamp.

    A device is (card_id, device_type, os, browser), null matching null.
    ``prior_device_fraud`` holds when another row of the device was confirmed
    as fraud strictly before this row's timestamp. The two earliest
    confirmations per device are enough to answer that for every row. They are
    written before each join, which lets Spark split a hot device's rows over
    several tasks.
    """
    rows = enriched.filter((F.col("session_count") > 0) & F.col("timestamp").isNotNull())
    marks = device_confirmations(enriched)
    j = _device_match(rows.alias("r"), marks.alias("k"), "left")
    prior_fraud = confirmed_before(F.col("m1"), F.col("m2"), F.col("r.txn_id"), F.col("r.timestamp"))
    known, vpn = F.col("r.all_known"), F.col("r.any_vpn")
    penalty = (F.when(known.isNull(), unknown_penalty // 2).when(~known, unknown_penalty).otherwise(0)
               + F.when(vpn.isNull(), vpn_penalty // 2).when(vpn, vpn_penalty).otherwise(0)
               + F.when(prior_fraud, fraud_penalty).otherwise(0))
    return j.select(F.col("r.txn_id").alias("txn_id"), vpn.alias("any_vpn"),
                    known.alias("all_known"), prior_fraud.alias("prior_device_fraud"),
                    F.greatest(F.lit(0), F.lit(100) - penalty).cast("int").alias("trust_score"))


def international_calc() -> Column:
    """Transaction country differs from the cardholder's home country (null if either is)."""
    country = F.upper(F.trim("country"))
    home = F.upper(F.trim("home_country"))
    return F.when(country.isNotNull() & home.isNotNull(), country != home)


def geo_features(enriched: DataFrame) -> DataFrame:
    """Recomputed international flag, IP-country mismatch and the domestic-only flag."""
    return enriched.select(
        "txn_id",
        international_calc().alias("is_international_calc"),
        F.col("is_international").alias("is_international_given"),
        F.when(F.col("session_count") > 0, F.col("ip_country") != F.col("country")).alias("ip_country_mismatch"),
        F.col("domestic_only"))


def burst_starts(hist: DataFrame, gap: int) -> DataFrame:
    """Rows with their burst's start: a burst splits where the gap to the previous row is >= gap.

    ``card_peak`` is the card's largest count_10m (null without a card).
    """
    is_start = F.col("seconds_since_prev").isNull() | (F.col("seconds_since_prev") >= gap)
    rows = hist.withColumn("start_ts", F.when(is_start, F.col("ts")))
    span_last = rows.groupBy("card_id", "span").agg(
        F.max("start_ts").alias("s_start"), F.max("count_10m").alias("s_peak"))
    earlier = Window.partitionBy("card_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = span_last.select("card_id", "span", F.max("s_start").over(earlier).alias("b_start"),
                              F.max("s_peak").over(Window.partitionBy("card_id")).alias("card_peak"))
    within = Window.partitionBy("card_id", "span").orderBy("ts", "txn_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.withColumn("w_start", F.max("start_ts").over(within))
            .join(before, ["card_id", "span"], "left")
            .withColumn("burst_start_ts", F.coalesce("w_start", "b_start")))


def velocity_attacks(hist: DataFrame, gap: int = 600, limit: int = 5) -> DataFrame:
    """Bursts of a card's rows (split at gaps >= ``gap``) in which the velocity rule fires."""
    rows = burst_starts(hist, gap)
    # Most cards never fire the rule: their rows need not be moved to be grouped into bursts.
    rows = rows.where(F.col("card_peak").isNull() | (F.col("card_peak") > limit))
    bursts = rows.groupBy("card_id", "burst_start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
        F.count_distinct("merchant_id").cast("int").alias("n_merchants"),
        F.count_distinct("merchant_category").cast("int").alias("n_categories"),
        F.max("count_10m").alias("max_count_10m"),
        F.count_if(F.col("is_fraud")).alias("n_fraud"))
    return bursts.filter(F.col("max_count_10m") > limit).select(
        "card_id", F.timestamp_seconds("burst_start_ts").alias("burst_start"),
        F.timestamp_seconds("end_ts").alias("burst_end"),
        (F.col("end_ts") - F.col("burst_start_ts")).cast("long").alias("duration_s"),
        "n_txns", "total_amount", "n_merchants", "n_categories", "max_count_10m", "n_fraud")
