"""Dashboard panels and daily reports stated as SQL over the topic tables
(DuckDB dialect), built on the curated-table statements; default one-day
buckets, as the Spark jobs use."""

from __future__ import annotations

from hourcast import schema as S
from hourcast.plans.weather_sql import _ENERGY, _WEATHER

_BASE = _ENERGY + _WEATHER
_CITY_TEMPS = ["Valencia", "Seville", "Barcelona", "Bilbao"]
_VIEW_COLUMNS = (
    ["price_actual", "generation_fossil_gas", "generation_solar"],
    ["temp_weighted"] + [f"temp_{c}" for c in _CITY_TEMPS] + [f"wind_speed_{c}" for c in S.CITIES],
)


def _last(c: str) -> str:
    return f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN timestamp END)"


def _panel(metrics: dict[str, str]) -> str:
    energy_cols, weather_cols = _VIEW_COLUMNS
    return _BASE + f"""
, serving AS (
  SELECT series_id, timestamp, {", ".join(energy_cols)} FROM curated
  UNION ALL BY NAME
  SELECT series_id, timestamp, {", ".join(weather_cols)} FROM weather
), buckets AS (
  SELECT series_id, date_trunc('day', timestamp) AS bucket_start,
    {", ".join(f"{sql} AS {name}" for name, sql in metrics.items())}
  FROM serving GROUP BY series_id, date_trunc('day', timestamp)
), bounds AS (
  SELECT series_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM buckets GROUP BY series_id
), grid AS (
  SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS bucket_start FROM bounds
)
SELECT g.series_id, g.bucket_start, {", ".join(f"b.{n}" for n in metrics)}
FROM grid g LEFT JOIN buckets b ON b.series_id = g.series_id AND b.bucket_start = g.bucket_start"""


# Minimum actual price and 0.02 times the minimum gas generation per day.
PANEL_GAS_PRICE_SQL = _panel({
    "min_price_actual": "min(price_actual)",
    "gas_scaled": "min(generation_fossil_gas) * CAST(0.02 AS DOUBLE)",
})

# Latest weighted and city temperatures per day, minus 273.
PANEL_TEMPERATURE_SQL = _panel(
    {"last_temp_weighted": f"{_last('temp_weighted')} - 273"}
    | {f"last_temp_{c.lower()}": f"{_last(f'temp_{c}')} - 273" for c in _CITY_TEMPS}
)

# Minimum wind speed of each city per day.
PANEL_WIND_SQL = _panel({f"min_wind_speed_{c.lower()}": f"min(wind_speed_{c})" for c in S.CITIES})

# Average actual price and 0.2 times the latest solar generation per day.
PANEL_SOLAR_PRICE_SQL = _panel({
    "avg_price_actual": "avg(price_actual)",
    "solar_scaled": f"{_last('generation_solar')} * CAST(0.2 AS DOUBLE)",
})

# Smallest bucket width (hours) whose bucket count over the series' span is at most 100.
AUTO_BUCKET_WIDTH_SQL = _BASE + """
, span AS (
  SELECT series_id, min(epoch(timestamp)) AS lo, max(epoch(timestamp)) AS hi FROM (
    SELECT series_id, timestamp FROM curated UNION ALL SELECT series_id, timestamp FROM weather
  ) AS serving GROUP BY series_id
), counted AS (
  SELECT series_id, w, CAST(floor(hi / (w * 3600)) - floor(lo / (w * 3600)) + 1 AS BIGINT) AS n
  FROM span, (VALUES (1), (3), (12), (24), (168), (720), (8760)) AS widths(w)
), chosen AS (
  SELECT series_id, coalesce(min(w) FILTER (WHERE n <= 100), 8760) AS w FROM counted GROUP BY series_id
)
SELECT c.series_id, CAST(c.w AS INTEGER) AS interval_hours, n.n AS n_buckets
FROM chosen c JOIN counted n ON n.series_id = c.series_id AND n.w = c.w"""

# Daily price and load statistics and coal total per series.
DAILY_ENERGY_SUMMARY_SQL = _BASE + """
SELECT series_id, date_trunc('day', timestamp) AS day_start, count(*) AS n_rows,
  min(price_actual) AS min_price, avg(price_actual) AS avg_price, max(price_actual) AS max_price,
  avg(total_load_actual) AS avg_load, sum(generation_coal_all) AS coal_total
FROM curated GROUP BY series_id, date_trunc('day', timestamp)"""

# Hours in each series' span, hours each feed has, hours both have, and the gaps.
FEED_COVERAGE_GAPS_SQL = _BASE + """
, hours AS (
  SELECT series_id, timestamp, max(e) AS e, max(w) AS w FROM (
    SELECT series_id, timestamp, 1 AS e, 0 AS w FROM curated
    UNION ALL SELECT series_id, timestamp, 0 AS e, 1 AS w FROM weather
  ) AS keyed GROUP BY series_id, timestamp
), per AS (
  SELECT series_id, CAST(floor(max(epoch(timestamp)) / 3600) - floor(min(epoch(timestamp)) / 3600) + 1 AS BIGINT) AS span_hours,
    CAST(sum(e) AS BIGINT) AS energy_hours, CAST(sum(w) AS BIGINT) AS weather_hours,
    CAST(count(*) FILTER (WHERE e = 1 AND w = 1) AS BIGINT) AS both_hours
  FROM hours GROUP BY series_id
)
SELECT series_id, span_hours, energy_hours, weather_hours, both_hours,
  span_hours - energy_hours AS missing_energy, span_hours - weather_hours AS missing_weather
FROM per"""

# Pressure and wind values the curation masks, and inverted temperature ranges,
# per series and city, on first deliveries before masking.
WEATHER_OUTLIER_REPORT_SQL = _BASE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT series_id, '{c}' AS city,
  count(*) FILTER (WHERE pressure_{c} < {S.PRESSURE_RANGE[0]} OR pressure_{c} > {S.PRESSURE_RANGE[1]}) AS pressure_masked,
  count(*) FILTER (WHERE wind_speed_{c} > {S.WIND_SPEED_MAX}) AS wind_masked,
  count(*) FILTER (WHERE temp_min_{c} > temp_max_{c}) AS min_above_max
FROM w_raw GROUP BY series_id"""
    for c in S.CITIES
)

# Daily price, load and weighted temperature (Celsius) from merged rows.
PRICE_VS_WEATHER_DAILY_SQL = _BASE + """
SELECT series_id, date_trunc('day', timestamp) AS day_start, count(*) AS n,
  avg(price_actual) AS avg_price, avg(total_load_actual) AS avg_load, avg(temp_weighted) - 273.15 AS avg_temp_c
FROM merged GROUP BY series_id, date_trunc('day', timestamp)"""

# Average price per series, weekday class and business-hour class.
PRICE_PROFILE_BY_BUSINESS_HOUR_SQL = _BASE + """
SELECT series_id, weekday, business_hour, count(*) AS n, avg(price_actual) AS avg_price
FROM merged GROUP BY series_id, weekday, business_hour"""

# One row per hour and city of the curated weather table.
WEATHER_LONG_SQL = _BASE + "\n" + "\nUNION ALL\n".join(
    f"SELECT series_id, timestamp, '{c}' AS city_name, "
    + ", ".join(f"{m}_{c} AS {m}" for m in S.WEATHER_LONG_MEASURES)
    + " FROM weather"
    for c in S.CITIES
)

# Daily temperature extremes (Celsius) and rain per series and city.
WEATHER_CITY_DAILY_SQL = _BASE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT series_id, '{c}' AS city_name, date_trunc('day', timestamp) AS day_start,
  min(temp_min_{c}) - 273.15 AS min_temp_c, max(temp_max_{c}) - 273.15 AS max_temp_c, sum(rain_1h_{c}) AS rain_mm
FROM weather GROUP BY series_id, date_trunc('day', timestamp)"""
    for c in S.CITIES
)
