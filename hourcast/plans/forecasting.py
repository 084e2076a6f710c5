"""Forecasting jobs: model inputs, windows, scores and stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.operators import curate as CU
from hourcast.operators import forecast as FC
from hourcast.operators import recurrent as RN
from hourcast.plans import feeds
from hourcast.session import read_table
from hourcast.sources import messages as M


def merged_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows as the scoring stages read them; each bundle projects them
    to narrow step rows before its one shuffle by series."""
    return feeds.join_feeds(spark, data_dir)


def bundles(spark: SparkSession, data_dir: str, bundle_ids: list[int] | None = None, store: str | None = None) -> dict[int, FC.Bundle]:
    """Model parameters as they are stored now, so a job never scores with
    replaced ones. ``store`` is a folder of further, retrained bundles."""
    rows = read_table(spark, data_dir, "model_bundles")
    if store is not None:
        rows = rows.unionByName(FC.read_bundles(spark, store))
    return FC.load_bundles(rows, bundle_ids)


def bundle(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE, store: str | None = None) -> FC.Bundle:
    return bundles(spark, data_dir, [bundle_id], store)[bundle_id]


def feature_vectors(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Each merged row's 76 model features in model order (NULL where missing) and its price."""
    b = bundle(spark, data_dir, bundle_id)
    merged = feeds.join_feeds(spark, data_dir)
    return merged.select(*S.KEYS, F.array(*FC.feature_values(b)).alias("features"), "price_actual")


def _complete_steps(spark: SparkSession, data_dir: str, bundle_id: int) -> DataFrame:
    b = bundle(spark, data_dir, bundle_id)
    return FC.complete_steps(feeds.join_feeds(spark, data_dir), b)


def scaled_features(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Scaled features and scaled price of every complete merged row."""
    return _complete_steps(spark, data_dir, bundle_id).select(*S.KEYS, "scaled", "target_scaled")


def pca_projection(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Principal components of every complete merged row."""
    return _complete_steps(spark, data_dir, bundle_id).select(*S.KEYS, "pcs")


def step_vectors(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Model step of every complete merged row: components, then the scaled price."""
    return _complete_steps(spark, data_dir, bundle_id).select(*S.KEYS, "step")


def scored(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE, store: str | None = None) -> tuple[DataFrame, FC.Bundle]:
    b = bundle(spark, data_dir, bundle_id, store)
    return FC.score_rows(merged_by_series(spark, data_dir), b), b


def sequence_windows(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Sliding windows of the last 24 complete rows per series, oldest first."""
    rows, _ = scored(spark, data_dir, bundle_id)
    return rows.filter(F.col("window").isNotNull()).select(*S.KEYS, "first_timestamp", "window")


def score_windows(spark: SparkSession, data_dir: str, bundle_ids: list[int] | None = None) -> DataFrame:
    """Forecast of every window for each bundle (all bundles by default)."""
    loaded = [b for _, b in sorted(bundles(spark, data_dir, bundle_ids).items())]
    rows = FC.score_bundles(merged_by_series(spark, data_dir), loaded)
    return rows.filter(F.col("forecast").isNotNull()).select("bundle_id", *S.KEYS, "forecast")


def batch_forecast(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE, store: str | None = None) -> DataFrame:
    """Stored forecast of every merged row, as the streaming scorer writes it.
    ``store`` is a folder of retrained bundles to look in as well."""
    rows, _ = scored(spark, data_dir, bundle_id, store)
    return rows.select(*S.KEYS, "predicted_price")


def forecast_as_known(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Forecast of every complete row from only what had arrived by its hour,
    to show how accurate live forecasts can be.

    Of several messages for an hour the one sent first counts, and an hour is
    known once both of its messages were sent.
    """
    b, arrived, order = bundle(spark, data_dir, bundle_id), {}, "struct(sent_at, msg_id)"
    for feed, columns in (("energy", {S.curated_name(f): f for f in S.ENERGY_USED}), ("weather", {c: c for c in S.WEATHER_MEASURE_COLUMNS})):
        decoded = M.decode(M.read_topic(spark, data_dir, feed), S.FEEDS[feed], columns.values())
        arrived[feed] = CU.first_delivery(decoded, {name: CU.payload_field(f) for name, f in columns.items()} | {f"{feed}_sent": "sent_at"}, order)
    energy = CU.finish_energy(arrived["energy"], [*S.ENERGY_COLUMNS, "energy_sent"])
    weather = CU.finish_weather(arrived["weather"], [*S.WEATHER_COLUMNS, "weather_sent"])
    merged = CU.join_feeds(energy, weather, [*S.MERGED_COLUMNS, "energy_sent", "weather_sent"])
    steps = FC.complete_steps(merged, b).withColumn("known_at", F.greatest("energy_sent", "weather_sent"))
    return FC.forecasts_as_known(steps, b)


def lstm_forecast(spark: SparkSession, data_dir: str, weights: str | None = None) -> DataFrame:
    """Stored forecast of every merged row by a recurrent network over the
    windows of the default bundle. ``weights`` is the folder of a trained
    network (see ``training.train_lstm``); without it, fixed ones stand in."""
    b = bundle(spark, data_dir)
    trained = RN.stand_in_weights(b.n_components + 1) if weights is None else RN.load_weights(spark.read.schema(RN.WEIGHT_SCHEMA).parquet(weights))
    return FC.score_rows(merged_by_series(spark, data_dir), b, score=RN.scorer(b, trained)).select(*S.KEYS, "predicted_price")


def actual_vs_forecast(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Actual price of each complete row beside the forecast made before it."""
    rows, b = scored(spark, data_dir, bundle_id)
    return FC.actual_vs_forecast(rows, b)


def all_actual_vs_forecast(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                           merged: DataFrame | None = None) -> DataFrame:
    """actual_vs_forecast for every bundle over the same merged rows (their
    curation stages are shared). ``keep`` names merged columns to carry along."""
    merged = merged if merged is not None else merged_by_series(spark, data_dir)
    loaded = [b for _, b in sorted(bundles(spark, data_dir).items())]
    rows = FC.score_bundles(merged, loaded, keep=keep)
    return FC.actual_vs_forecast(rows, loaded[0], keep)


def contiguous_windows(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Per series: windows of 24 complete rows, and those spanning 24 consecutive hours."""
    rows, b = scored(spark, data_dir, bundle_id)
    span = (F.unix_micros("timestamp") - F.unix_micros("first_timestamp"))
    exact = (b.window_length - 1) * 3600 * 1_000_000
    return (
        rows.filter("complete")
        .groupBy("series_id")
        .agg(
            F.count("window").alias("windows"),
            F.count(F.when(span == F.lit(exact), True)).alias("contiguous"),
        )
    )


def complete_merged_rows(spark: SparkSession, data_dir: str, bundle_id: int = FC.DEFAULT_BUNDLE) -> DataFrame:
    """Per series: merged rows, complete rows and the windows they allow."""
    b = bundle(spark, data_dir, bundle_id)
    merged = feeds.join_feeds(spark, data_dir)
    counts = merged.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("joined"),
        F.count(F.when(FC.is_complete(b), True)).alias("complete"),
    )
    windows = F.greatest(F.col("complete") - F.lit(b.window_length - 1), F.lit(0)).cast("bigint")
    return counts.withColumn("windows", windows)
