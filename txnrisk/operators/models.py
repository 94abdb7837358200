"""Learned fraud scoring with Spark MLlib.

Training runs as distributed MLlib jobs (gradient sums are tree-aggregated
across executors); only the fitted coefficients reach the Spark driver.
Rows are split into training and held-out sets by a hash of the
transaction id, so the split does not depend on partitioning or order.
Fraud is rare, so each class is weighted by the inverse of its frequency.
Inputs are written once into the shared folder before the iterative fit, so each pass rereads stored features instead of
recomputing the whole Silver plan.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.storage import cut_lineage
from txnrisk.operators.rules import (
    WEIGHT_HIGH_AMOUNT,
    WEIGHT_HIGH_FREQUENCY,
    WEIGHT_HIGH_RISK_MERCHANT,
    WEIGHT_HIGH_ZSCORE,
    WEIGHT_NIGHT,
)

HOLDOUT_PERCENT = 20
CHANNEL_VALUES = ["pos", "online", "atm", "mobile", "branch"]
DEFAULT_WEIGHTS = {
    "flag_high_amount": WEIGHT_HIGH_AMOUNT,
    "flag_high_zscore": WEIGHT_HIGH_ZSCORE,
    "flag_high_frequency": WEIGHT_HIGH_FREQUENCY,
    "flag_night_txn": WEIGHT_NIGHT,
    "flag_high_risk_merchant": WEIGHT_HIGH_RISK_MERCHANT,
}


def holdout_split(id_col: str = "transaction_id", percent: int = HOLDOUT_PERCENT) -> Column:
    """'test' for about ``percent`` % of ids (by hash), else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(100))
    return F.when(bucket < percent, F.lit("test")).otherwise(F.lit("train"))


def _class_weights(df: DataFrame) -> DataFrame:
    """Add ``_w``: inverse class frequency among labelled rows."""
    counts = df.agg(
        F.count_if(F.col("is_fraud") == 1).alias("pos"),
        F.count_if(F.col("is_fraud") == 0).alias("neg"),
    ).first()
    pos, neg = max(counts["pos"], 1), max(counts["neg"], 1)
    total = pos + neg
    return df.withColumn(
        "_w",
        F.when(F.col("is_fraud") == 1, F.lit(total / (2.0 * pos))).otherwise(
            F.lit(total / (2.0 * neg))
        ),
    )


def z(c: Column) -> Column:
    """A numeric column as double, NULL as 0."""
    return F.coalesce(c.cast("double"), F.lit(0.0))


def classifier_features(silver: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs derived from Silver columns (NULLs as 0)."""
    cols = {
        "f_log_amount": z(F.log1p(F.col("amount"))),
        "f_zscore": z(F.col("amount_zscore")),
        "f_abs_zscore": z(F.abs(F.col("amount_zscore"))),
        "f_amount_vs_rolling": z(F.col("amount") / F.col("rolling_avg_amount")),
        "f_log_rolling_count": z(F.log1p(F.col("rolling_count"))),
        "f_night": z(F.col("is_night")),
        "f_weekend": z(F.col("is_weekend")),
        "f_risk_score": z(F.col("risk_score")),
        "f_merchant_high": F.when(F.col("merchant_risk_level") == "high", 1.0).otherwise(0.0),
        "f_merchant_unknown": F.when(F.col("merchant_risk_level").isNull(), 1.0).otherwise(0.0),
    }
    for ch in CHANNEL_VALUES:
        cols[f"f_channel_{ch}"] = F.when(F.col("channel") == ch, 1.0).otherwise(0.0)
    return silver.withColumns(cols), list(cols)


def fraud_classifier(silver: DataFrame, max_iter: int = 50) -> DataFrame:
    """Train on the labelled training split and score every Silver row.

    Output: transaction_id, account_id, is_fraud, split, fraud_probability,
    predicted (1 when the probability is above one half).
    """
    featured, names = classifier_features(silver)
    assembled = cut_lineage(
        VectorAssembler(inputCols=names, outputCol="features")
        .transform(featured.withColumn("split", holdout_split()))
        .select("transaction_id", "account_id", "is_fraud", "split", "features"),
        "model_features",
    )
    train = _class_weights(
        assembled.where((F.col("split") == "train") & F.col("is_fraud").isin(0, 1))
    ).withColumn("label", F.col("is_fraud").cast("double"))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="_w", maxIter=max_iter, regParam=0.001
    ).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        "transaction_id",
        "account_id",
        "is_fraud",
        "split",
        vector_to_array("probability")[1].alias("fraud_probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled rows."""
    test = scored.where((F.col("split") == "test") & F.col("is_fraud").isin(0, 1))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(test.withColumn("label", F.col("is_fraud").cast("double")))


def rule_weight_fit(scored: DataFrame, max_iter: int = 100) -> DataFrame:
    """Fit the five rule weights to the fraud label.

    A class-weighted logistic regression on the five 0/1 flags, with the
    coefficients held non-negative, says how much each rule adds to the odds
    of fraud; the coefficients, scaled to sum to one, are the fitted weights.
    Output: rule, default_weight, coefficient, fitted_weight.
    """
    names = list(DEFAULT_WEIGHTS)
    # Five flags and a label: at most 64 different rows, weighted by how often they occur.
    labelled = cut_lineage(
        scored.where(F.col("is_fraud").isin(0, 1))
        .groupBy(*[F.col(n).cast("double").alias(n) for n in names], "is_fraud")
        .agg(F.count(F.lit(1)).alias("n")),
        "rule_flags",
    )
    of_class = F.sum("n").over(Window.partitionBy("is_fraud"))
    data = (
        VectorAssembler(inputCols=names, outputCol="features")
        .transform(labelled)
        .withColumn("label", F.col("is_fraud").cast("double"))
        .withColumn("_w", F.col("n") / of_class)
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="_w",
        maxIter=max_iter,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(names), [0.0] * len(names)),
    )
    coefficients = list(lr.fit(data).coefficients.toArray())
    total = sum(coefficients)
    fitted = [c / total if total > 0 else DEFAULT_WEIGHTS[n] for c, n in zip(coefficients, names)]
    rows = [
        (n, DEFAULT_WEIGHTS[n], float(c), float(w)) for n, c, w in zip(names, coefficients, fitted)
    ]
    return scored.sparkSession.createDataFrame(
        rows, "rule string, default_weight double, coefficient double, fitted_weight double"
    )


