"""Dashboard panels and daily energy reports.

Panels read the serving union of curated energy, curated weather and
predictions. Prediction rows exist only at merged hours, which are energy
hours too, so they never widen a series' bucket range: panels that do not
chart predictions union the two curated feeds alone and skip the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions.columns import floor_to
from hourcast.operators import dashboard as D
from hourcast.operators import curate as CU
from hourcast.operators import forecast as FC
from hourcast.operators.forecast import DEFAULT_BUNDLE
from hourcast.plans import feeds, forecasting
from hourcast.session import materialize

DEFAULT_INTERVAL_HOURS = 24


def serving_view(spark: SparkSession, data_dir: str, columns: list[str], with_predictions: bool,
                 bundle_id: int = DEFAULT_BUNDLE) -> DataFrame:
    """The serving union, limited to the keys and the given columns; only they
    are parsed from the messages.

    With predictions, the curated feeds feed both the union and the merged
    rows the forecast reads, so the columns that either needs are written once
    and read twice rather than parsed from the raw messages twice.
    """
    if not with_predictions:
        return D.serving_union(*_narrow(spark, data_dir, columns))
    b = forecasting.bundle(spark, data_dir, bundle_id)
    needed = list(dict.fromkeys(["price_actual", *b.columns, *columns]))
    energy, weather = (materialize(feed) for feed in _narrow(spark, data_dir, needed))
    parts = [feed.select(*S.KEYS, *[c for c in columns if c in feed.columns]) for feed in (energy, weather)]
    return D.serving_union(*parts, FC.predictions(CU.join_feeds(energy, weather, [*S.KEYS, "price_actual", *b.columns]), b))


def _narrow(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    return (
        feeds.curate_energy(spark, data_dir, [c for c in columns if c in S.ENERGY_COLUMNS]),
        feeds.curate_weather(spark, data_dir, [c for c in columns if c in S.WEATHER_COLUMNS]),
    )


def _panel(spark, data_dir, metrics, columns, interval_hours, with_predictions=False):
    view = serving_view(spark, data_dir, columns, with_predictions)
    return D.panel(view, interval_hours * D.HOUR, metrics)


def panel_price_forecast(spark: SparkSession, data_dir: str, interval_hours: int = DEFAULT_INTERVAL_HOURS) -> DataFrame:
    """Minimum forecast and minimum actual price per series and bucket."""
    return _panel(spark, data_dir, D.price_forecast_metrics(), ["price_actual"], interval_hours, True)


def panel_gas_price(spark: SparkSession, data_dir: str, interval_hours: int = DEFAULT_INTERVAL_HOURS) -> DataFrame:
    """Minimum actual price and scaled minimum gas generation per bucket."""
    return _panel(spark, data_dir, D.gas_price_metrics(), ["price_actual", "generation_fossil_gas"], interval_hours)


def panel_temperature(spark: SparkSession, data_dir: str, interval_hours: int = DEFAULT_INTERVAL_HOURS) -> DataFrame:
    """Latest weighted and city temperatures per bucket, in degrees above 273 K."""
    cols = ["temp_weighted"] + [S.city_column("temp", c) for c in D.TEMPERATURE_PANEL_CITIES]
    return _panel(spark, data_dir, D.temperature_metrics(), cols, interval_hours)


def panel_wind(spark: SparkSession, data_dir: str, interval_hours: int = DEFAULT_INTERVAL_HOURS) -> DataFrame:
    """Minimum wind speed of each city per bucket."""
    cols = [S.city_column("wind_speed", c) for c in S.CITIES]
    return _panel(spark, data_dir, D.wind_metrics(), cols, interval_hours)


def panel_solar_price(spark: SparkSession, data_dir: str, interval_hours: int = DEFAULT_INTERVAL_HOURS) -> DataFrame:
    """Average actual price and scaled latest solar generation per bucket."""
    return _panel(spark, data_dir, D.solar_price_metrics(), ["price_actual", "generation_solar"], interval_hours)


def auto_bucket_width(spark: SparkSession, data_dir: str, target: int = 100) -> DataFrame:
    """Bucket width per series chosen from the span of its serving rows."""
    return D.auto_bucket_width(serving_view(spark, data_dir, [], False), target)


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of each series' energy span with its price, NULL where missing."""
    return D.hourly_grid(feeds.curate_energy(spark, data_dir, ["price_actual"]), "price_actual")


def _daily(energy: DataFrame) -> DataFrame:
    return energy.withColumn("day_start", floor_to(F.col("timestamp"), D.DAY))


def daily_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported actual load per series and UTC day."""
    energy = _daily(feeds.curate_energy(spark, data_dir, ["total_load_actual"]))
    return energy.groupBy("series_id", "day_start").agg(
        D.bucket_last(F.col("total_load_actual")).alias("last_load")
    )


def daily_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price and load statistics and coal total per series."""
    energy = _daily(feeds.curate_energy(spark, data_dir, ["price_actual", "total_load_actual", "generation_coal_all"]))
    return energy.groupBy("series_id", "day_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("price_actual").alias("min_price"),
        F.avg("price_actual").alias("avg_price"),
        F.max("price_actual").alias("max_price"),
        F.avg("total_load_actual").alias("avg_load"),
        F.sum("generation_coal_all").alias("coal_total"),
    )
