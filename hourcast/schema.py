"""Feed specification: every schema in the library is derived from these lists.

Two hourly feeds arrive as JSON messages: an electricity feed (generation by
source, load and price) and a weather feed (fifteen measures for each of five
city stations). The curated tables, the merged table and the model feature
order are all built from the declarations below, so a field is named in one
place only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Energy payload: the time key, then these 28 numeric fields in payload order.
ENERGY_TIME_KEY = "time"
ENERGY_FIELDS = [
    "generation biomass",
    "generation fossil brown coal/lignite",
    "generation fossil coal-derived gas",
    "generation fossil gas",
    "generation fossil hard coal",
    "generation fossil oil",
    "generation fossil oil shale",
    "generation fossil peat",
    "generation geothermal",
    "generation hydro pumped storage aggregated",
    "generation hydro pumped storage consumption",
    "generation hydro run-of-river and poundage",
    "generation hydro water reservoir",
    "generation marine",
    "generation nuclear",
    "generation other",
    "generation other renewable",
    "generation solar",
    "generation waste",
    "generation wind offshore",
    "generation wind onshore",
    "forecast solar day ahead",
    "forecast wind offshore eday ahead",
    "forecast wind onshore day ahead",
    "total load forecast",
    "total load actual",
    "price day ahead",
    "price actual",
]

# Energy fields removed from the curated table (generation and forecast columns
# that are always empty or unused by the model).
ENERGY_DROPPED = [
    "generation fossil coal-derived gas",
    "generation fossil oil shale",
    "generation fossil peat",
    "generation geothermal",
    "generation hydro pumped storage aggregated",
    "generation marine",
    "generation wind offshore",
    "forecast wind offshore eday ahead",
    "total load forecast",
    "forecast solar day ahead",
    "forecast wind onshore day ahead",
]

# Read for the offline null-hour purge only; not part of the curated table.
ENERGY_PRICE_DAY_AHEAD = "price day ahead"
ENERGY_TARGET = "price actual"

# Weather stations, in the order the payload and every per-city output use.
CITIES = ["Barcelona", "Bilbao", "Madrid", "Seville", "Valencia"]

# City populations used to weight the national temperature.
CITY_POPULATION = {
    "Madrid": 6155116,
    "Barcelona": 5179243,
    "Valencia": 1645342,
    "Seville": 1305342,
    "Bilbao": 987000,
}

# Weather payload: the time key, then these 15 measures for each city, in order.
WEATHER_TIME_KEY = "dt_iso"
WEATHER_MEASURES = [
    ("temp", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_deg", T.IntegerType()),
    ("rain_1h", T.DoubleType()),
    ("rain_3h", T.DoubleType()),
    ("snow_3h", T.DoubleType()),
    ("clouds_all", T.IntegerType()),
    ("weather_id", T.IntegerType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("weather_icon", T.StringType()),
]

# Condition fields removed from the curated weather table.
WEATHER_DROPPED_MEASURES = ["weather_id", "weather_main", "weather_description", "weather_icon"]

# Per-city measures of the serving index layout (one row per hour and city).
WEATHER_LONG_MEASURES = [
    "temp", "temp_min", "temp_max", "wind_speed", "snow_3h",
    "pressure", "humidity", "wind_deg", "clouds_all",
]

# Merged-table columns removed after the join (snow is not a feature there).
MERGED_DROPPED = ["snow_3h_Barcelona", "snow_3h_Seville"]

# Valid ranges of the masked weather measures; values outside become NULL.
PRESSURE_RANGE = (931, 1051)
WIND_SPEED_MAX = 50.0

KEYS = ["series_id", "timestamp"]


def curated_name(field: str) -> str:
    """Curated spelling of a payload key: lower case, each run of
    non-alphanumerics turned into one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", field.lower())


def city_column(measure: str, city: str) -> str:
    return f"{measure}_{city}"


@dataclass(frozen=True)
class Feed:
    """One message topic: its name, time key and declared payload schema."""

    name: str
    time_key: str
    payload_schema: T.StructType

    @property
    def fields(self) -> list[str]:
        return [f.name for f in self.payload_schema.fields]


def energy_payload_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(ENERGY_TIME_KEY, T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in ENERGY_FIELDS]
    )


def weather_payload_schema() -> T.StructType:
    fields = [T.StructField(WEATHER_TIME_KEY, T.StringType())]
    for city in CITIES:
        fields += [T.StructField(city_column(m, city), t) for m, t in WEATHER_MEASURES]
    return T.StructType(fields)


ENERGY = Feed("energy", ENERGY_TIME_KEY, energy_payload_schema())
WEATHER = Feed("weather", WEATHER_TIME_KEY, weather_payload_schema())
FEEDS = {"energy": ENERGY, "weather": WEATHER}

# Payload fields kept by the curated energy table, in payload order.
ENERGY_USED = [f for f in ENERGY_FIELDS if f not in ENERGY_DROPPED and f != ENERGY_PRICE_DAY_AHEAD]
ENERGY_MEASURE_COLUMNS = [curated_name(f) for f in ENERGY_USED]
ENERGY_GENERATION_COLUMNS = [c for c in ENERGY_MEASURE_COLUMNS if c.startswith("generation_")]
ENERGY_COLUMNS = KEYS + ENERGY_MEASURE_COLUMNS + ["generation_coal_all"]

# Per-city measures kept by the curated weather table (condition fields dropped).
WEATHER_KEPT_MEASURES = [(m, t) for m, t in WEATHER_MEASURES if m not in WEATHER_DROPPED_MEASURES]
WEATHER_MEASURE_COLUMNS = [city_column(m, c) for c in CITIES for m, _ in WEATHER_KEPT_MEASURES]
CALENDAR_COLUMNS = ["day", "month", "year", "weekday", "hour", "business_hour"]
WEATHER_COLUMNS = (
    KEYS
    + WEATHER_MEASURE_COLUMNS
    + CALENDAR_COLUMNS
    + [city_column("temp_range", c) for c in CITIES]
    + ["temp_weighted"]
)

MERGED_COLUMNS = (
    KEYS
    + [c for c in WEATHER_COLUMNS[2:] if c not in MERGED_DROPPED]
    + ENERGY_COLUMNS[2:]
)

PREDICTION_COLUMNS = KEYS + ["predicted_price"]


def weather_column_type(name: str) -> T.DataType:
    for city in CITIES:
        for m, t in WEATHER_KEPT_MEASURES:
            if name == city_column(m, city):
                return t
    if name in CALENDAR_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


def energy_table_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("series_id", T.LongType()), T.StructField("timestamp", T.TimestampType())]
        + [T.StructField(c, T.DoubleType()) for c in ENERGY_COLUMNS[2:]]
    )


def weather_table_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("series_id", T.LongType()), T.StructField("timestamp", T.TimestampType())]
        + [T.StructField(c, weather_column_type(c)) for c in WEATHER_COLUMNS[2:]]
    )


def merged_table_schema() -> T.StructType:
    types = {f.name: f.dataType for f in energy_table_schema().fields}
    types.update({f.name: f.dataType for f in weather_table_schema().fields})
    return T.StructType([T.StructField(c, types[c]) for c in MERGED_COLUMNS])


def prediction_table_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("predicted_price", T.DoubleType()),
        ]
    )


def model_column(feature: str) -> str:
    """Merged-table column holding a model feature named as in the bundle
    table (energy fields use their payload spelling there)."""
    if feature in ENERGY_FIELDS:
        return curated_name(feature)
    return feature


def temperature_weights() -> dict[str, float]:
    """Population share of each city, the weights of ``temp_weighted``."""
    total = sum(CITY_POPULATION.values())
    return {city: CITY_POPULATION[city] / total for city in CITIES}
