"""Evaluation of the new rules and the legacy engine against confirmed fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import MONEY, money_sum, ratio
from ..functions.rules import RULE_WEIGHTS
from .scoring import legacy_alert_summary
from .stats import exact_median


def legacy_alert_precision(enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Flag rate, precision and recall of the legacy engine, overall and per rule family.

    One pass over the fact rows: alerts are first reduced to each flagged
    transaction's set of families (bounded by the family vocabulary), then
    every fact row feeds the totals and, when flagged, ``all`` and each of its
    families once. Alerts naming other transactions drop out in the join.
    """
    flagged = legacy_alert_summary(alerts)
    rows = enriched.select("txn_id", "is_fraud").join(flagged, "txn_id", "left")
    groups = F.concat(
        F.array(F.lit(None).cast("string")),
        F.when(F.col("legacy_rule_families").isNotNull(),
               F.concat(F.array(F.lit("all")), F.col("legacy_rule_families")))
        .otherwise(F.array().cast("array<string>")))
    long = rows.select(F.explode(groups).alias("family"), "is_fraud")
    g = long.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("tp"))
    every = Window.partitionBy()
    totals = F.col("family").isNull()
    n_rows = F.max(F.when(totals, F.col("n"))).over(every)
    n_fraud = F.max(F.when(totals, F.col("tp"))).over(every)
    with_totals = g.select("*", n_rows.alias("n_rows"), n_fraud.alias("n_fraud"))
    all_row = with_totals.filter(totals).select(
        F.lit("all").alias("family"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("tp"),
        "n_rows", "n_fraud")
    per = with_totals.filter(~totals).unionByName(all_row).groupBy("family").agg(
        F.sum("n").alias("n_flagged"), F.sum("tp").alias("n_true_positive"),
        F.max("n_rows").alias("n_rows"), F.max("n_fraud").alias("n_fraud"))
    precision = ratio(F.col("n_true_positive"), F.col("n_flagged"))
    return per.select(
        F.col("family").alias("rule_family"), F.col("n_flagged").cast("long").alias("n_flagged"),
        ratio(F.col("n_flagged"), F.col("n_rows")).alias("flag_rate"),
        F.col("n_true_positive").cast("long").alias("n_true_positive"),
        precision.alias("precision"), (F.lit(1.0) - precision).alias("fp_share"),
        ratio(F.col("n_true_positive"), F.col("n_fraud")).alias("recall"))


def _as_text(c: Column) -> Column:
    return c.cast("string")


def false_positive_drivers(rows: DataFrame) -> DataFrame:
    """Among legacy-flagged rows, true against false positives per characteristic value.

    ``rows`` has legacy_flagged, legacy_rule_families, is_fraud, channel,
    merchant_category, any_vpn, is_international_calc and income_bracket.
    """
    flagged = rows.filter("legacy_flagged")
    singles = [F.array(F.struct(F.lit(n).alias("characteristic"), _as_text(F.col(n)).alias("value")))
               for n in ("channel", "merchant_category", "any_vpn", "is_international_calc",
                         "income_bracket")]
    fams = F.transform("legacy_rule_families", lambda f: F.struct(
        F.lit("rule_family").alias("characteristic"), f.alias("value")))
    long = flagged.select(F.explode(F.concat(*singles, fams)).alias("g"), "is_fraud")
    g = long.groupBy("g.characteristic", "g.value").agg(
        F.count(F.lit(1)).alias("n_flagged"), F.count_if("is_fraud").alias("n_true_positive"))
    # Every flagged row counts once under channel, so its groups give the overall share.
    every = Window.partitionBy()
    g = g.withColumn("n_false_positive", F.col("n_flagged") - F.col("n_true_positive"))
    tp_share = ratio(F.col("n_true_positive"), F.col("n_flagged"))
    base_share = ratio(F.sum(F.when(F.col("characteristic") == "channel", F.col("n_true_positive"))).over(every),
                       F.sum(F.when(F.col("characteristic") == "channel", F.col("n_flagged"))).over(every))
    return g.select("characteristic", "value", "n_flagged", "n_true_positive", "n_false_positive",
                    ratio(F.col("n_false_positive"), F.col("n_flagged")).alias("fp_share"),
                    F.try_divide(tp_share, base_share).alias("tp_lift"))


def false_positive_segments(rows: DataFrame) -> DataFrame:
    """Legacy false-positive share and rate by income, age decade, account age and home country."""
    dims = {
        "income_bracket": F.coalesce(F.col("income_bracket"), F.lit("unknown")),
        "age_decade": _as_text((F.floor(F.col("age") / 10) * 10).cast("long")),
        "account_age_years": _as_text(F.floor(F.col("account_age_months") / 12).cast("long")),
        "home_country": F.col("home_country"),
    }
    pairs = [F.struct(F.lit(n).alias("dimension"), c.cast("string").alias("value"))
             for n, c in dims.items()]
    pairs.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    long = rows.select(F.explode(F.array(*pairs)).alias("g"), "legacy_flagged", "is_fraud")
    flag, fraud = F.col("legacy_flagged"), F.col("is_fraud")
    g = long.groupBy("g.dimension", "g.value").agg(
        F.count_if(flag).alias("n_flagged"),
        F.count_if(flag & fraud).alias("n_true_positive"),
        F.count_if(flag & ~fraud).alias("n_false_positive"),
        F.count_if(~fraud).alias("n_legit"))
    return g.select("dimension", "value", "n_flagged", "n_true_positive", "n_false_positive",
                    "n_legit",
                    ratio(F.col("n_false_positive"), F.col("n_false_positive") + F.col("n_true_positive")).alias("fp_share"),
                    ratio(F.col("n_false_positive"), F.col("n_legit")).alias("fp_rate"))


def stratified_metrics(rows: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall, F1 and flag rate per model and channel.

    ``rows`` has triggered_rules, legacy_flagged, is_fraud and channel.
    """
    models = F.array(
        F.struct(F.lit("rules").alias("model"), (F.size("triggered_rules") > 0).alias("pred")),
        F.struct(F.lit("legacy").alias("model"), F.col("legacy_flagged").alias("pred")))
    strata = F.array(F.col("channel").cast("string"), F.lit("all"))
    long = rows.select(F.explode(models).alias("m"), F.explode(strata).alias("stratum"), "is_fraud")
    pred, fraud = F.coalesce(F.col("m.pred"), F.lit(False)), F.col("is_fraud")
    g = long.groupBy("m.model", "stratum").agg(
        F.count_if(pred & fraud).alias("tp"), F.count_if(pred & ~fraud).alias("fp"),
        F.count_if(~pred & fraud).alias("fn"), F.count_if(~pred & ~fraud).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return g.select("model", "stratum", "tp", "fp", "fn", "tn", precision.alias("precision"),
                    recall.alias("recall"),
                    F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
                    ratio(tp + fp, tp + fp + fn + tn).alias("flag_rate"))


def detection_gap(rows: DataFrame) -> DataFrame:
    """Fraud caught by the new rules or the legacy engine against found only by report."""
    fraud = rows.filter("is_fraud")
    by_rules = F.size("triggered_rules") > 0
    by_legacy = F.coalesce(F.col("legacy_flagged"), F.lit(False))
    lag = (F.unix_micros("confirmed_at") - F.unix_micros("timestamp")) / 3.6e9
    only = ~by_rules & ~by_legacy
    t = fraud.agg(
        F.count(F.lit(1)).alias("n_fraud"),
        F.count_if(by_rules).alias("n_caught_rules"),
        F.count_if(by_legacy).alias("n_caught_legacy"),
        F.count_if(only).alias("n_report_only"),
        F.count_if(F.col("confirmed_at") < F.col("timestamp")).alias("n_negative_lag"))
    median = exact_median(fraud.filter(only).select(lag.alias("lag")), "lag").scalar()
    n = F.col("n_fraud")
    return t.select("n_fraud", "n_caught_rules", "n_caught_legacy", "n_report_only",
                    ratio(F.col("n_caught_rules"), n).alias("share_caught_rules"),
                    ratio(F.col("n_caught_legacy"), n).alias("share_caught_legacy"),
                    ratio(F.col("n_report_only"), n).alias("share_report_only"),
                    median.alias("median_lag_hours"), "n_negative_lag")


def business_impact(rows: DataFrame, fp_cost: float = 3.50) -> DataFrame:
    """Per rule and for any rule: extra fraud caught over the legacy engine and its cost."""
    names = sorted(RULE_WEIGHTS)
    fired = [F.struct(F.lit(n).alias("rule"), F.array_contains("triggered_rules", n).alias("fires"))
             for n in names]
    fired.append(F.struct(F.lit("any").alias("rule"), (F.size("triggered_rules") > 0).alias("fires")))
    long = rows.select(F.explode(F.array(*fired)).alias("r"), "is_fraud", "legacy_flagged", "amount")
    fires = F.col("r.fires")
    fraud = F.col("is_fraud")
    legacy = F.coalesce(F.col("legacy_flagged"), F.lit(False))
    g = long.groupBy("r.rule").agg(
        F.count_if(fires & fraud).alias("fraud_caught"),
        F.count_if(fires & fraud & ~legacy).alias("extra_fraud_caught"),
        money_sum(F.when(fires & fraud & ~legacy, F.col("amount"))).alias("loss_prevented"),
        F.count_if(fires & ~fraud & ~legacy).alias("added_false_positives"))
    cost = (F.col("added_false_positives") * F.lit(fp_cost).cast(MONEY)).cast(MONEY)
    return g.select("rule", "fraud_caught", "extra_fraud_caught", "loss_prevented",
                    "added_false_positives", cost.alias("added_fp_cost"),
                    (F.col("loss_prevented") - cost).cast(MONEY).alias("net_benefit"))


ANOMALY_FEATURES = ("amount_zscore", "amount_to_prior_mean", "amount_to_monthly_spend", "count_10m",
                    "count_1h", "count_24h", "seconds_since_prev", "n_merchants_10m",
                    "unusual_category", "first_category_use", "atypical_time")


def _numeric(c: str) -> Column:
    return F.col(c).cast("int").cast("double") if c in (
        "unusual_category", "first_category_use", "atypical_time", "any_vpn", "all_known",
        "prior_device_fraud", "ip_country_mismatch", "is_international_calc") else F.col(c).cast("double")


def behavior_anomalies(features: DataFrame, names: Sequence[str] = ANOMALY_FEATURES) -> DataFrame:
    """Fraud against normal rows per deviation feature, ranked by standardised mean difference."""
    vals = F.array(*[F.struct(F.lit(n).alias("feature"), _numeric(n).alias("x")) for n in names])
    segs = F.array(F.lit("all"), F.when(F.col("is_fraud") & (F.col("fraud_type") == "account_takeover"),
                                        F.lit("account_takeover")))
    long = (features.select("is_fraud", F.explode(vals).alias("v"), F.explode(segs).alias("segment"))
            .filter(F.col("segment").isNotNull() & F.col("v.x").isNotNull()))
    fraud = F.col("is_fraud")
    x = F.col("v.x")
    g = long.groupBy("segment", "v.feature").agg(
        F.count_if(fraud).alias("n_fraud"), F.count_if(~fraud).alias("n_normal_seg"),
        F.avg(F.when(fraud, x)).alias("mean_fraud"), F.avg(F.when(~fraud, x)).alias("mean_normal_seg"),
        F.var_samp(F.when(fraud, x)).alias("var_fraud"), F.var_samp(F.when(~fraud, x)).alias("var_normal_seg"))
    # Normal rows are the same population for every segment: take them from the "all" segment.
    normal = Window.partitionBy("feature")
    is_all = F.col("segment") == "all"
    g = g.select("segment", "feature", "n_fraud", "mean_fraud", "var_fraud",
                 F.max(F.when(is_all, F.col("n_normal_seg"))).over(normal).alias("n_normal"),
                 F.max(F.when(is_all, F.col("mean_normal_seg"))).over(normal).alias("mean_normal"),
                 F.max(F.when(is_all, F.col("var_normal_seg"))).over(normal).alias("var_normal"))
    pooled = F.sqrt((F.col("var_fraud") + F.col("var_normal")) / 2)
    smd = F.when(pooled != 0, F.try_divide(F.col("mean_fraud") - F.col("mean_normal"), pooled))
    g = g.withColumn("smd", smd)
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(
        F.abs("smd").desc_nulls_last(), F.col("feature")))
    return g.select("segment", "feature", "n_fraud", F.coalesce("n_normal", F.lit(0)).alias("n_normal"),
                    "mean_fraud", "mean_normal", "smd", rank.cast("int").alias("rank"))


IV_FEATURES = ANOMALY_FEATURES + ("any_vpn", "all_known", "prior_device_fraud", "ip_country_mismatch",
                                  "is_international_calc", "sum_10m", "amount")
BOOLEAN_FEATURES = ("unusual_category", "first_category_use", "atypical_time", "any_vpn", "all_known",
                    "prior_device_fraud", "ip_country_mismatch", "is_international_calc")


def rank_risk_indicators(features: DataFrame, names: Sequence[str] = IV_FEATURES,
                         n_bins: int = 10) -> DataFrame:
    """Information value of each feature over fixed bins (booleans: false, true, null)."""
    vals = F.array(*[F.struct(F.lit(n).alias("feature"), _numeric(n).alias("x"),
                              F.lit(n in BOOLEAN_FEATURES).alias("is_bool")) for n in names])
    long = features.select("is_fraud", F.explode(vals).alias("v")).select(
        "is_fraud", "v.feature", "v.x", "v.is_bool")
    ranges = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    j = long.join(F.broadcast(ranges), "feature")
    width = F.col("hi") - F.col("lo")
    numeric_bin = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.lit(n_bins - 1), F.floor(F.lit(n_bins) * (F.col("x") - F.col("lo")) / width)))
    b = F.when(F.col("x").isNull(), F.lit(-1)).when(F.col("is_bool"), F.col("x").cast("long")).otherwise(
        numeric_bin.cast("long"))
    bins = j.groupBy("feature", b.alias("bin")).agg(
        F.count_if("is_fraud").alias("nf"), F.count_if(~F.col("is_fraud")).alias("nn"))
    per_feature = Window.partitionBy("feature")
    p = (F.col("nf") + 0.5) / F.sum(F.col("nf") + 0.5).over(per_feature)
    q = (F.col("nn") + 0.5) / F.sum(F.col("nn") + 0.5).over(per_feature)
    iv = bins.select("feature", ((p - q) * F.log(p / q)).alias("part")).groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"), F.sum("part").alias("iv"))
    rank = F.row_number().over(Window.orderBy(F.col("iv").desc_nulls_last(), "feature"))
    return iv.select("feature", "n_bins", "iv", rank.cast("int").alias("rank"))


def score_threshold_metrics(rows: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and flag rate of flagging at risk_score >= threshold.

    One row per observed risk_score. Rows are first counted per score (at most
    101 groups), then cumulative sums over the scores, highest first, give
    every threshold's counts without a second pass over the rows.
    """
    g = rows.groupBy(F.col("risk_score").alias("threshold")).agg(
        F.count_if("is_fraud").alias("pos"), F.count_if(~F.col("is_fraud")).alias("neg"))
    down = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    tp, fp = F.sum("pos").over(down), F.sum("neg").over(down)
    all_pos, all_neg = F.sum("pos").over(every), F.sum("neg").over(every)
    c = g.select("threshold", tp.alias("tp"), fp.alias("fp"), all_pos.alias("p"), all_neg.alias("n"))
    return c.select(
        F.col("threshold").cast("int"), "tp", "fp", (F.col("p") - F.col("tp")).alias("fn"),
        (F.col("n") - F.col("fp")).alias("tn"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("p")).alias("recall"),
        ratio(F.col("tp") + F.col("fp"), F.col("p") + F.col("n")).alias("flag_rate"))
