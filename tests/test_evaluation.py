"""Fitted scaler, PCA and least-squares forecaster against numpy on the same rows."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourcast.operators import forecast as FC
from hourcast.operators import importance as IM


def _rescored(merged, bundle):
    error = F.col("error")
    return tuple(FC.actual_vs_forecast(FC.score_rows(merged, bundle), bundle).agg(F.count("*"), F.sqrt(F.avg(error * error))).first())


def test_importance_over_small_batches_gaps_and_short_series(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, base + dt.timedelta(hours=h), float(h * s % 7), None if h % 5 == 2 else float(h % 4), float(h * h % 11)) for s, hours in ((1, 30), (2, 3), (3, 17)) for h in range(hours)]
    table = spark.createDataFrame(rows, "series_id long, timestamp timestamp, price_actual double, f1 double, f2 double")
    bundle = FC.Bundle(1, "m", ["f1", "f2"], [1.0, 2.0], [3.0, 4.0], [0.1, 0.2], [[0.6, 0.8]], 1.0, 2.0, [[0.5, 0.1], [-0.3, 0.2], [0.7, 0.4]], 0.3)
    means = table.where("f1 IS NOT NULL").agg(F.avg("f1"), F.avg("f2")).first()
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = {r.feature: r for r in IM.feature_importance(table, bundle).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    for feature, mean in zip(("f1", "f2"), means):
        held = table.withColumn(feature, F.when(F.col("f1").isNotNull(), F.lit(mean)))
        assert (found[feature].n, found[feature].rmse) == pytest.approx(_rescored(table, bundle))
        assert found[feature].rmse_without == pytest.approx(_rescored(held, bundle)[1])
    # Without weights for the components no feature matters; without windows there is nothing to report.
    blind = replace(bundle, weights=[[0.0, w[1]] for w in bundle.weights])
    assert all(r.rmse_without == pytest.approx(r.rmse, rel=1e-12) for r in IM.feature_importance(table, blind).collect())
    assert IM.feature_importance(table.where("series_id = 2"), bundle).count() == 0
    assert IM.feature_importance(table.limit(0), bundle).count() == 0
