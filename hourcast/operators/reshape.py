"""Conversions between the wide weather table and one row per hour and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast import schema as S


def weather_long(weather: DataFrame, measures: list[str] | None = None,
                 keys: list[str] | None = None) -> DataFrame:
    """Five rows per wide row, one per ``city_name``, even when all values are NULL."""
    measures = measures or S.WEATHER_LONG_MEASURES
    keys = keys or S.KEYS
    cities = F.array(
        *[
            F.struct(F.lit(city).alias("city_name"), *[F.col(S.city_column(m, city)).alias(m) for m in measures])
            for city in S.CITIES
        ]
    )
    return weather.select(*keys, F.inline(cities))


def weather_wide(long: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One wide row per ``(series_id, timestamp)``: ``<measure>_<City>`` from
    the row with that city. A hash aggregation with a map-side step."""
    measures = measures or S.WEATHER_LONG_MEASURES
    aggs = [
        F.max(F.when(F.col("city_name") == city, F.col(m))).alias(S.city_column(m, city))
        for city in S.CITIES
        for m in measures
    ]
    return long.groupBy(*S.KEYS).agg(*aggs)
