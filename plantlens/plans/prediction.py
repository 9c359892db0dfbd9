"""Learned predictions for production runs: scrap probability and run duration.

Both models learn from runs that started before a cut-off day and score the
runs from that day on, as a plant would score tomorrow's runs with a model
trained on the past. Features are built with built-in column expressions and
the models are ``pyspark.ml`` pipelines, trained and applied as distributed
Spark jobs:

* scrap: logistic regression over one-hot machine and gear type plus
  quantity, planned minutes and the run's duration - calibrated by
  construction, so mean predicted probability tracks the scrap share;
* duration: gradient-boosted trees over gear type, machine, quantity,
  planned minutes and start hour (the end time and scrap flag are not used).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.columns import duration_minutes, is_false, ts_literal
from plantlens.plans.common import distinct_lines, distinct_runs
from plantlens.sources.tables import read_table

CUTOFF = "2025-03-15 00:00:00"
OUTPUT = ["produktionid", "auftragpositionid", "maschineid", "startzeit"]
MISSING = -1.0


def run_features(produktion: DataFrame, auftrag_position: DataFrame) -> DataFrame:
    """Distinct runs with their line's gear type, quantity and planned minutes (null when the line is unknown),
    plus model-ready feature columns; unknown values become their own category or a sentinel."""
    lines = distinct_lines(auftrag_position, "zahnradtypid", "bestelltemenge", "geplanteproduktionsdauer")
    runs = distinct_runs(produktion).join(lines, "auftragpositionid", "left")
    return runs.select(
        "*",
        F.coalesce(F.col("zahnradtypid").cast("string"), F.lit("none")).alias("f_type"),
        F.coalesce(F.col("maschineid").cast("string"), F.lit("none")).alias("f_machine"),
        F.coalesce(F.col("bestelltemenge").cast("double"), F.lit(MISSING)).alias("f_quantity"),
        F.coalesce(F.col("geplanteproduktionsdauer").cast("double"), F.lit(MISSING)).alias("f_planned"),
        F.hour("startzeit").cast("double").alias("f_hour"),
    )


def _categories():
    return [
        StringIndexer(inputCol="f_type", outputCol="f_type_i", handleInvalid="keep"),
        StringIndexer(inputCol="f_machine", outputCol="f_machine_i", handleInvalid="keep"),
    ]


def scrap_prediction(produktion: DataFrame, auftrag_position: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Scrap probability of every run starting at or after ``cutoff``, learned from earlier runs with a known flag."""
    runs = run_features(produktion, auftrag_position).withColumn(
        "f_duration", F.coalesce(duration_minutes("startzeit", "endzeit"), F.lit(MISSING))
    )
    cut = ts_literal(cutoff)
    train = runs.where((F.col("startzeit") < cut) & F.col("ausschuss").isNotNull()).withColumn(
        "label", F.col("ausschuss").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            *_categories(),
            OneHotEncoder(
                inputCols=["f_type_i", "f_machine_i"], outputCols=["f_type_v", "f_machine_v"], handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=["f_type_v", "f_machine_v", "f_quantity", "f_planned", "f_duration"], outputCol="features"
            ),
            LogisticRegression(maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(runs.where(F.col("startzeit") >= cut))
    return scored.select(*OUTPUT, F.get(vector_to_array(F.col("probability")), 1).alias("scrap_probability"))


def production_duration_prediction(
    produktion: DataFrame, auftrag_position: DataFrame, cutoff: str = CUTOFF
) -> DataFrame:
    """Predicted minutes of every finished non-scrap run starting at or after ``cutoff``, learned from earlier ones."""
    runs = run_features(produktion, auftrag_position).where(
        is_false("ausschuss") & F.col("endzeit").isNotNull() & (F.col("endzeit") >= F.col("startzeit"))
    )
    cut = ts_literal(cutoff)
    train = runs.where(F.col("startzeit") < cut).withColumn("label", duration_minutes("startzeit", "endzeit"))
    categories = Pipeline(stages=_categories()).fit(train)
    # The trees need a bin for each machine and gear type, and one for those not seen before.
    bins = max(len(indexer.labels) + 1 for indexer in categories.stages)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["f_type_i", "f_machine_i", "f_quantity", "f_planned", "f_hour"], outputCol="features"
            ),
            GBTRegressor(maxIter=20, maxDepth=5, stepSize=0.3, maxBins=max(64, bins), seed=7),
        ]
    )
    model = pipeline.fit(categories.transform(train))
    scored = model.transform(categories.transform(runs.where(F.col("startzeit") >= cut)))
    return scored.select(*OUTPUT, F.col("prediction").cast("double").alias("predicted_minutes"))


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def scrap_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return scrap_prediction(read_table(spark, root, "produktion"), read_table(spark, root, "auftrag_position"))


def production_duration_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    return production_duration_prediction(
        read_table(spark, root, "produktion"), read_table(spark, root, "auftrag_position")
    )
