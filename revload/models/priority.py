"""Priority inference for tickets whose telemetry has no valid priority.

Tickets with a valid priority (exactly High, Medium or Low under strict
parsing) train a multinomial logistic regression on resolution hours, status,
browser, operating system and the company's history: its ticket volume and the
share of high priorities among its other training tickets. A stable hash of the
ticket id holds out a tenth of the labelled tickets, whose labels no feature
uses, to report accuracy next to the majority-class baseline; every ticket
lacking a valid priority then gets the predicted priority and its probability.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.telemetry import parse_telemetry, strict_priority_problem
from revload.operators.joins import join_spread
from revload.sources.layers import cut_lineage


def _normalised(text: Column) -> Column:
    """The whole text, lower-cased, with single spaces; ``(none)`` when null or blank."""
    tidy = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(tidy != "", tidy).otherwise(F.lit("(none)"))


def ticket_features(raw_tickets: DataFrame) -> DataFrame:
    """One row per ticket row with its label, if valid, and the model's inputs."""
    t = parse_telemetry("telemetry_metadata")
    problem = strict_priority_problem("telemetry_metadata")
    label = F.when(problem.isNull(), F.try_variant_get(F.try_parse_json("telemetry_metadata"),
                                                       "$.priority", "string"))
    rows = raw_tickets.select(
        "ticket_id", "company_id", "created_at", "source_file",
        F.log1p(F.greatest(F.coalesce(F.col("resolution_time_hours").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("log_hours"),
        F.col("resolution_time_hours").isNull().cast("double").alias("no_hours"),
        _normalised(F.col("status")).alias("status_norm"),
        _normalised(t.getField("browser")).alias("browser"),
        _normalised(t.getField("os")).alias("os"),
        label.alias("label_priority"),
        (F.abs(F.xxhash64("ticket_id")) % 10 == 0).alias("in_holdout"),
        problem.alias("telemetry_problem"))
    trains = (F.col("label_priority").isNotNull() & ~F.col("in_holdout")).cast("int")
    high = F.when(F.col("label_priority") == "High", trains).otherwise(0)
    rows = rows.withColumns({"_trains": trains, "_high": high})
    history = rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_tickets"), F.sum("_trains").alias("_all_train"),
        F.sum("_high").alias("_all_high"))
    # One assumed ticket of each priority keeps the share of small companies moderate.
    others_high = F.coalesce(F.col("_all_high") - F.col("_high"), F.lit(0)) + 1
    others = F.coalesce(F.col("_all_train") - F.col("_trains"), F.lit(0)) + 3
    return (join_spread(rows, history, "company_id", ["ticket_id", "created_at"])
            .withColumns({"company_high_share": others_high / others,
                          "company_log_tickets": F.log1p(F.coalesce("_tickets", F.lit(0)))})
            .drop("_tickets", "_trains", "_high", "_all_train", "_all_high", "created_at"))


def priority_inference(raw_tickets: DataFrame) -> tuple[DataFrame, dict]:
    """(inferred, quality): predicted priority for every ticket lacking a valid one."""
    # Every ML stage scans its input again; keep the parsed features once.
    data = ticket_features(raw_tickets).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = data.where(F.col("label_priority").isNotNull())
    train, held = labelled.where(~F.col("in_holdout")), labelled.where("in_holdout")
    label_ix = StringIndexer(inputCol="label_priority", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        # Hashing takes texts of any number and script without a list of known values.
        FeatureHasher(inputCols=["status_norm", "browser", "os"], outputCol="hashed", numFeatures=4096),
        VectorAssembler(inputCols=["log_hours", "no_hours", "company_log_tickets", "company_high_share",
                                   "hashed"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                           maxIter=30, regParam=0.001),
        IndexToString(inputCol="prediction", outputCol="inferred_priority",
                      labels=label_ix.labels),
    ])
    model = pipeline.fit(label_ix.transform(train))
    # Labels are indexed by frequency, so the first is the majority class.
    stats = model.transform(held).agg(
        F.avg((F.col("inferred_priority") == F.col("label_priority")).cast("double")).alias("accuracy"),
        F.avg((F.col("label_priority") == F.lit(label_ix.labels[0])).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    inferred = cut_lineage(
        model.transform(data.where(F.col("label_priority").isNull()))
        .select("ticket_id", "company_id", "source_file", "telemetry_problem", "inferred_priority",
                F.array_max(vector_to_array("probability")).alias("confidence")))
    data.unpersist()
    return inferred, {"holdout_accuracy": stats["accuracy"], "holdout_rows": stats["n"],
                      "majority_baseline": stats["baseline"]}
