"""Cancellation risk from support history.

The label is whether a company has any cancelled subscription row; features
come only from the registry and the tickets. Companies are split by a rule on
their id (ids ending in 0 or 5 are held out), so the split is stable across
runs and machines; the model never sees held-out labels. A gradient-boosted
tree classifier is trained on the rest, and the held-out area under the ROC
curve is reported beside the scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.models.features import NUMERIC_FEATURES, company_features
from revload.sources.layers import cut_lineage


def churn_labels(companies: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """churned per company with at least one subscription row."""
    per_company = (subscriptions.groupBy("company_id")
                   .agg(F.max((F.col("status") == "cancelled").cast("int")).alias("churned")))
    return (companies.select("company_id").join(per_company, "company_id")
            .select("company_id", F.coalesce("churned", F.lit(0)).cast("int").alias("churned")))


def holdout_rule(company_id):
    return F.substring(company_id, -1, 1).isin("0", "5")


def cancellation_risk(companies: DataFrame, subscriptions: DataFrame, raw_tickets: DataFrame,
                      as_of: _dt.date | str, seed: int = 7) -> tuple[DataFrame, float | None]:
    """(scores, holdout_auc): churned, in_holdout and cancel_probability per
    labelled company; the AUC is None when either hold-out class is empty."""
    data = cut_lineage(churn_labels(companies, subscriptions)
                       .join(company_features(companies, raw_tickets, as_of), "company_id")
                       .withColumn("in_holdout", holdout_rule(F.col("company_id"))))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="industry", outputCol="industry_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["industry_ix"], outputCols=["industry_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["industry_vec"], outputCol="features"),
        GBTClassifier(labelCol="churned", featuresCol="features", maxIter=30, maxDepth=3,
                      stepSize=0.1, subsamplingRate=0.8, seed=seed),
    ])
    model = pipeline.fit(data.where(~F.col("in_holdout")))
    scored = model.transform(data).withColumn(
        "cancel_probability", vector_to_array("probability").getItem(1))
    held = scored.where(F.col("in_holdout"))
    classes = held.agg(F.count_distinct("churned").alias("n")).first()["n"]
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(held)
    return scored.select("company_id", "churned", "in_holdout", "cancel_probability"), auc
