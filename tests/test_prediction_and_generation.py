"""Held-out accuracy of the learned predictions, and properties of the generated tables."""

from __future__ import annotations

import pandas as pd
import pytest
from conftest import scale_dir

from plantlens.functions.columns import duration_minutes
from plantlens.plans import prediction as PR
from plantlens.sources.tables import read_table


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_scrap_prediction_ranks_and_is_calibrated(spark):
    root = scale_dir("sf0.01")
    pred = PR.scrap_prediction_job(spark, root)
    truth = read_table(spark, root, "produktion").distinct()
    joined = pred.join(truth, ["produktionid", "auftragpositionid", "maschineid", "startzeit"]).where(
        "ausschuss IS NOT NULL"
    )
    df = joined.select("scrap_probability", joined.ausschuss.cast("int").alias("y")).toPandas()
    assert df.scrap_probability.between(0, 1).all()
    assert _auc(df.scrap_probability, df.y) >= 0.58
    assert abs(df.scrap_probability.mean() - df.y.mean()) <= 0.03
    expected = truth.where("startzeit >= TIMESTAMP_NTZ'2025-03-15 00:00:00'").count()
    assert pred.count() == expected


def test_duration_prediction_beats_the_mean(spark):
    root = scale_dir("sf0.01")
    pred = PR.production_duration_prediction_job(spark, root)
    runs = read_table(spark, root, "produktion").distinct().where(
        "ausschuss = false AND endzeit IS NOT NULL AND endzeit >= startzeit"
    )
    runs = runs.withColumn("d", duration_minutes("startzeit", "endzeit"))
    train_mean = runs.where("startzeit < TIMESTAMP_NTZ'2025-03-15 00:00:00'").agg({"d": "avg"}).first()[0]
    assert pred.count() == runs.where("startzeit >= TIMESTAMP_NTZ'2025-03-15 00:00:00'").count()
    test = pred.join(runs, ["produktionid", "auftragpositionid", "maschineid", "startzeit"]).toPandas()
    mae = (test.predicted_minutes - test.d).abs().mean()
    base = (train_mean - test.d).abs().mean()
    assert mae <= 0.7 * base
