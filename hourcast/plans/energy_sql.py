"""The curated energy table and reports derived from it, stated as SQL over
the ``energy_msgs`` table (DuckDB dialect), as an independent statement of
what the Spark jobs return. Numbers are kept only when the JSON value is a
number; the time must match the feed format exactly."""

from __future__ import annotations

from hourcast import schema as S

_TIME_REGEX = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}"
_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _number(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return f"CASE WHEN json_type(j, {path}) IN {_NUMBER_TYPES} THEN CAST(j ->> {path} AS DOUBLE) END"


_WINNERS = f"""
WITH decoded AS (
  SELECT msg_id, series_id, try(decode(payload)) AS txt FROM energy_msgs
), objects AS (
  SELECT msg_id, series_id, CAST(txt AS JSON) AS j
  FROM decoded
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), timed AS (
  SELECT msg_id, series_id, j,
    CASE WHEN json_type(j, '$.time') = 'VARCHAR'
          AND regexp_full_match(j ->> '$.time', '{_TIME_REGEX}')
         THEN try_strptime(replace(j ->> '$.time', 'T', ' '), '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM objects
), winners AS (
  SELECT series_id, timezone('UTC', ts) AS timestamp, arg_min(j, msg_id) AS j
  FROM timed WHERE ts IS NOT NULL GROUP BY series_id, ts
), energy AS (
  SELECT series_id, timestamp,
    {", ".join(f"{_number(f)} AS {S.curated_name(f)}" for f in S.ENERGY_USED + [S.ENERGY_PRICE_DAY_AHEAD])}
  FROM winners
), curated AS (
  SELECT {", ".join(S.ENERGY_COLUMNS[:-1])},
    generation_fossil_hard_coal + generation_fossil_brown_coal_lignite AS generation_coal_all
  FROM energy
)"""

# The curated energy table: first delivery per series and UTC hour.
CURATE_ENERGY_SQL = _WINNERS + "\nSELECT * FROM curated"

# Energy hours whose first delivery misses a used value or the day-ahead price.
_NULL_COLUMNS = S.ENERGY_MEASURE_COLUMNS + [S.curated_name(S.ENERGY_PRICE_DAY_AHEAD)]
ENERGY_NULL_HOURS_SQL = _WINNERS + f"""
SELECT series_id, timestamp, n_null FROM (
  SELECT series_id, timestamp,
    CAST({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _NULL_COLUMNS)} AS INTEGER) AS n_null
  FROM energy
) AS counted WHERE n_null > 0"""

# Every UTC hour of each series' energy span with the price at that hour.
HOURLY_PRICE_GRID_SQL = _WINNERS + """
, bounds AS (
  SELECT series_id, date_trunc('hour', min(timestamp)) AS lo, date_trunc('hour', max(timestamp)) AS hi
  FROM curated GROUP BY series_id
), grid AS (
  SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds
)
SELECT g.series_id, g.hour_start, c.price_actual
FROM grid g LEFT JOIN curated c ON c.series_id = g.series_id AND c.timestamp = g.hour_start"""

# Latest non-null actual load per series and UTC day.
DAILY_LAST_LOAD_SQL = _WINNERS + """
SELECT series_id, date_trunc('day', timestamp) AS day_start,
  arg_max(total_load_actual, CASE WHEN total_load_actual IS NOT NULL THEN timestamp END) AS last_load
FROM curated GROUP BY series_id, date_trunc('day', timestamp)"""
