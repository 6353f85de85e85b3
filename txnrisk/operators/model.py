"""Fraud classifier on the feature table, trained on a time split.

Class-weighted logistic regression (``pyspark.ml``, distributed gradient
aggregation). Training uses rows before the cutoff and only labels known by
then (fraud confirmed before the cutoff); features already see only earlier
transactions. Scores are produced for rows at or after the cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC = ("amount", "count_10m", "sum_10m", "count_1h", "sum_1h", "count_24h", "sum_24h",
           "seconds_since_prev", "n_merchants_10m", "n_categories_10m", "prior_n", "amount_zscore",
           "amount_to_prior_mean", "amount_to_monthly_spend")
FLAGS = ("unusual_category", "first_category_use", "atypical_time", "any_vpn", "all_known",
         "prior_device_fraud", "is_international_calc", "ip_country_mismatch", "domestic_only")
CATEGORICAL = ("channel", "merchant_category")


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric columns on a log scale with null indicators; flags as 1, 0 or missing."""
    cols = [F.col("txn_id"), F.col("timestamp"), F.col("is_fraud"), F.col("confirmed_at"),
            *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL]]
    for c in NUMERIC:
        x = F.col(c).cast("double")
        cols += [F.coalesce(_signed_log(x), F.lit(0.0)).alias(f"x_{c}"),
                 x.isNull().cast("double").alias(f"n_{c}")]
    for c in FLAGS:
        b = F.col(c).cast("double")
        cols += [F.coalesce(b, F.lit(0.0)).alias(f"x_{c}"), b.isNull().cast("double").alias(f"n_{c}")]
    return features.select(*cols)


def fit_fraud_model(features: DataFrame, cutoff: str = "2026-05-25T00:00:00Z",
                    reg: float = 0.01) -> DataFrame:
    """Train before ``cutoff`` and score rows at or after it: txn_id, fraud_probability."""
    cut = F.to_timestamp(F.lit(cutoff))
    rows = model_inputs(features)
    known = F.coalesce(F.col("is_fraud") & (F.col("confirmed_at") < cut), F.lit(False))
    train = rows.filter(F.col("timestamp") < cut).withColumn("label", known.cast("double"))
    # Balance the classes: each class carries half of the total weight.
    counts = train.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    n, pos = float(counts["n"] or 0), float(counts["pos"] or 0)
    w_pos, w_neg = n / (2 * max(pos, 1.0)), n / (2 * max(n - pos, 1.0))
    train = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    inputs = [c for c in rows.columns if c.startswith(("x_", "n_"))]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                                outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=inputs + [f"{c}_v" for c in CATEGORICAL],
                                  outputCol="raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw", outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                     regParam=reg, maxIter=100))
    model = Pipeline(stages=stages).fit(train)
    test = rows.filter(F.col("timestamp") >= cut)
    return model.transform(test).select(
        "txn_id", vector_to_array("probability")[1].alias("fraud_probability"))
