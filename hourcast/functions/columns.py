"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar parts are computed from epoch arithmetic and are
therefore UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast import schema as S

# A feed time: date, space or 'T', clock time, then a +hh:mm or -hh:mm offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def fields_where(row: Column, present: str) -> Column:
    """The fields of a struct as columns, without the rows in which field
    ``present`` is NULL. A condition after the struct would be moved below it
    and compute it, parsed payloads included, a second time."""
    return F.inline(F.filter(F.array(row), lambda r: r.getField(present).isNotNull()))


def payload_text(payload: Column) -> Column:
    """Message bytes as text (UTF-8)."""
    return payload.cast("string")


def event_time(raw: Column) -> Column:
    """UTC instant of a feed time string; NULL unless it matches the feed format."""
    normalised = F.regexp_replace(raw, "T", " ")
    parsed = F.try_to_timestamp(normalised, F.lit(TIME_FORMAT))
    return F.when(raw.rlike(TIME_PATTERN), parsed)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, counted from the epoch."""
    sec = epoch_seconds(ts)
    return F.timestamp_seconds(sec - F.pmod(sec, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / DAY_SECONDS).cast("int"))


# The derived columns of the curated tables, as SQL text: wide rows select many
# of them, and text keeps building such a plan cheap. Arguments are SQL too.


def utc_day(ts: str = "timestamp") -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {DAY_SECONDS}) AS INT))"


def utc_hour(ts: str = "timestamp") -> str:
    return f"CAST(pmod(floor(unix_seconds({ts}) / {HOUR_SECONDS}), 24) AS INT)"


def business_hour(hour: str) -> str:
    """2 for hours 9-13 and 17-20, 1 for 14-16, otherwise 0 (also for NULL)."""
    return f"CASE WHEN {hour} BETWEEN 9 AND 13 OR {hour} BETWEEN 17 AND 20 THEN 2 WHEN {hour} BETWEEN 14 AND 16 THEN 1 ELSE 0 END"


def weekday_class(day: str) -> str:
    """Weekday code of the model: Friday 2, Thursday 1, every other day 0.

    ``dayofweek`` numbers Sunday 1 to Saturday 7, so Thursday is 5 and Friday 6.
    """
    return f"CASE dayofweek({day}) WHEN 6 THEN 2 WHEN 5 THEN 1 ELSE 0 END"


def calendar_columns(ts: str = "timestamp") -> dict[str, str]:
    """day, month, year, weekday class, hour and business-hour class, in UTC."""
    day, hour = utc_day(ts), utc_hour(ts)
    return {
        "day": f"dayofmonth({day})", "month": f"month({day})", "year": f"year({day})",
        "weekday": weekday_class(day), "hour": hour, "business_hour": business_hour(hour),
    }


def mask_pressure(c: str, lo: int = S.PRESSURE_RANGE[0], hi: int = S.PRESSURE_RANGE[1]) -> str:
    """NULL outside [lo, hi]; the bounds themselves are valid."""
    return f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END"


def mask_wind(c: str, hi: float = S.WIND_SPEED_MAX) -> str:
    """NULL above ``hi``; there is no lower bound."""
    return f"CASE WHEN {c} <= {sql_double(hi)} THEN {c} END"


def coal_total() -> str:
    """Hard coal plus lignite; NULL when either is NULL."""
    return "generation_fossil_hard_coal + generation_fossil_brown_coal_lignite"


def temp_range(city: str) -> str:
    return f"abs({S.city_column('temp_max', city)} - {S.city_column('temp_min', city)})"


def temp_weighted() -> str:
    """Population-weighted temperature, summed in city order; NULL if any city is NULL."""
    weights = S.temperature_weights()
    return " + ".join(f"{S.city_column('temp', c)} * {sql_double(weights[c])}" for c in S.CITIES)


def quote(name: str) -> str:
    """Backtick-quoted identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(x: float) -> str:
    """Exact SQL double literal (shortest round-trip spelling)."""
    return f"CAST('{float(x)!r}' AS DOUBLE)" if x != x or x in (float("inf"), float("-inf")) else f"{float(x)!r}D"
