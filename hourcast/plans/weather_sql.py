"""The curated weather table and the merged table, stated as SQL over the
``weather_msgs`` and ``energy_msgs`` tables (DuckDB dialect), as an
independent statement of what the Spark jobs return."""

from __future__ import annotations

from hourcast import schema as S
from hourcast.plans.energy_sql import _TIME_REGEX, _WINNERS as _ENERGY

_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"
_INTEGER_TYPES = "('UBIGINT', 'BIGINT')"


def _value(column: str, integer: bool) -> str:
    path = f"'$.\"{column}\"'"
    if integer:
        return f"CASE WHEN json_type(j, {path}) IN {_INTEGER_TYPES} THEN TRY_CAST(j ->> {path} AS INTEGER) END"
    return f"CASE WHEN json_type(j, {path}) IN {_NUMBER_TYPES} THEN CAST(j ->> {path} AS DOUBLE) END"


def _measure(column: str) -> str:
    lo, hi = S.PRESSURE_RANGE
    if column.startswith("pressure_"):
        return f"CASE WHEN {column} BETWEEN {lo} AND {hi} THEN {column} END AS {column}"
    if column.startswith("wind_speed_"):
        return f"CASE WHEN {column} <= {S.WIND_SPEED_MAX} THEN {column} END AS {column}"
    return column


_FIELDS = [
    (S.city_column(m, c), t.simpleString() == "int") for c in S.CITIES for m, t in S.WEATHER_KEPT_MEASURES
]
_WEIGHTS = S.temperature_weights()

_WEATHER = f"""
, w_decoded AS (
  SELECT msg_id, series_id, try(decode(payload)) AS txt FROM weather_msgs
), w_objects AS (
  SELECT msg_id, series_id, CAST(txt AS JSON) AS j
  FROM w_decoded
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), w_timed AS (
  SELECT msg_id, series_id, j,
    CASE WHEN json_type(j, '$.dt_iso') = 'VARCHAR'
          AND regexp_full_match(j ->> '$.dt_iso', '{_TIME_REGEX}')
         THEN try_strptime(replace(j ->> '$.dt_iso', 'T', ' '), '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM w_objects
), w_winners AS (
  SELECT series_id, timezone('UTC', ts) AS timestamp, arg_min(j, msg_id) AS j
  FROM w_timed WHERE ts IS NOT NULL GROUP BY series_id, ts
), w_raw AS (
  SELECT series_id, timestamp, {", ".join(f"{_value(c, i)} AS {c}" for c, i in _FIELDS)}
  FROM w_winners
), weather AS (
  SELECT series_id, timestamp,
    {", ".join(_measure(c) for c, _ in _FIELDS)},
    CAST(day(timestamp) AS INTEGER) AS day,
    CAST(month(timestamp) AS INTEGER) AS month,
    CAST(year(timestamp) AS INTEGER) AS year,
    CASE dayofweek(timestamp) WHEN 5 THEN 2 WHEN 4 THEN 1 ELSE 0 END AS weekday,
    CAST(hour(timestamp) AS INTEGER) AS hour,
    CASE WHEN hour(timestamp) BETWEEN 9 AND 13 OR hour(timestamp) BETWEEN 17 AND 20 THEN 2
         WHEN hour(timestamp) BETWEEN 14 AND 16 THEN 1 ELSE 0 END AS business_hour,
    {", ".join(f"abs(temp_max_{c} - temp_min_{c}) AS temp_range_{c}" for c in S.CITIES)},
    {" + ".join(f"temp_{c} * CAST({_WEIGHTS[c]!r} AS DOUBLE)" for c in S.CITIES)} AS temp_weighted
  FROM w_raw
), merged AS (
  SELECT {", ".join(["weather.series_id", "weather.timestamp"] + [c for c in S.MERGED_COLUMNS[2:]])}
  FROM weather JOIN curated ON weather.series_id = curated.series_id AND weather.timestamp = curated.timestamp
)"""

# The curated weather table: first delivery per series and UTC hour, outliers
# masked after de-duplication, UTC calendar parts (Friday 2, Thursday 1),
# temperature ranges and the population-weighted temperature.
CURATE_WEATHER_SQL = _ENERGY + _WEATHER + "\nSELECT * FROM weather"

# The merged table: both curated feeds joined on series and hour.
JOIN_FEEDS_SQL = _ENERGY + _WEATHER + "\nSELECT * FROM merged"

# Curated weather rows missing any of the 50 city measures (rain_3h not counted).
_NULL_MEASURES = [S.city_column(m, c) for c in S.CITIES for m, _ in S.WEATHER_KEPT_MEASURES if m != "rain_3h"]
ROWS_WITH_NULLS_SQL = _ENERGY + _WEATHER + f"""
SELECT series_id, timestamp, n_null, temp_weighted FROM (
  SELECT series_id, timestamp, temp_weighted,
    CAST({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _NULL_MEASURES)} AS INTEGER) AS n_null
  FROM weather
) AS counted WHERE n_null > 0"""
