"""Curation: raw topic messages to the hourly energy, weather and merged tables.

Each feed is decoded, messages without a usable time are dropped, and one
message per ``(series_id, timestamp)`` is kept: the first delivery (lowest
``msg_id``), even over later revisions. The de-duplication is an aggregation
with a map-side partial step, so a series or hour that is delivered many times
is collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions import columns as C
from hourcast.functions.columns import quote
from hourcast.sources import messages as M


# Grouping key standing in for "no usable time": those messages are left out
# of the minimum below, so a real reading at this instant is never hidden.
NO_TIME = "TIMESTAMP '0001-01-01 00:00:00 UTC'"


#: Up to so many fields are picked one by one.
NARROW = 12


def first_delivery(decoded: DataFrame, fields: dict[str, str], order: str = "msg_id") -> DataFrame:
    """One row per ``(series_id, timestamp)``: the given fields (name to SQL
    expression over the decoded row) of the message with the lowest ``msg_id``,
    or with the lowest value of another ``order``, in SQL.

    Messages without a usable time are grouped under a stand-in key, ignored
    by the minimum and dropped after the aggregate; filtering them out first
    would make the optimizer parse every payload a second time inside the
    filter. The key is therefore never NULL, so joins on it infer no
    not-null filter to push below the aggregate, and the output keeps its
    known hash partitioning on ``(series_id, timestamp)``, which the feed
    join reuses without another shuffle.
    """
    first_id = F.when(F.col("timestamp").isNotNull(), F.expr(order))
    key = F.coalesce(F.col("timestamp"), F.expr(NO_TIME)).alias("timestamp")
    groups = decoded.groupBy("series_id", key)
    if len(fields) <= NARROW:
        # Single numbers are aggregated in a hash table; a struct would be sorted.
        winners = groups.agg(F.min(first_id).alias("_id"), *[F.min_by(F.expr(sql), first_id).alias(name) for name, sql in fields.items()])
        return winners.filter(F.col("_id").isNotNull()).drop("_id")
    packed = F.expr("named_struct(" + ", ".join(f"'{name}', {sql}" for name, sql in fields.items()) + ")")
    winners = groups.agg(F.min_by(packed, first_id).alias("w"))
    return winners.filter(F.col("w").isNotNull()).select("series_id", "timestamp", "w.*")


def payload_field(key: str) -> str:
    return f"p.{quote(key)}"


#: What each derived column is computed from; every other column comes from the
#: payload field of its name.
DERIVED = {
    "generation_coal_all": ["generation_fossil_hard_coal", "generation_fossil_brown_coal_lignite"],
    "temp_weighted": [S.city_column("temp", city) for city in S.CITIES],
    **{name: [] for name in S.CALENDAR_COLUMNS},
    **{S.city_column("temp_range", c): [S.city_column("temp_min", c), S.city_column("temp_max", c)] for c in S.CITIES},
}


def read_columns(columns: Iterable[str]) -> set[str]:
    """The payload columns that the given curated columns are computed from."""
    return {source for name in columns for source in DERIVED.get(name, [name])}


def energy_winners(messages: DataFrame, fields: Iterable[str] = (*S.ENERGY_USED, S.ENERGY_PRICE_DAY_AHEAD)) -> DataFrame:
    """First delivery of each energy hour, with the given payload fields (by
    default the 16 used measures and the day-ahead price, which the null-hour
    purge needs)."""
    fields = list(fields)
    return first_delivery(M.decode(messages, S.ENERGY, fields), {S.curated_name(f): payload_field(f) for f in fields})


def finish_energy(winners: DataFrame, columns: Iterable[str] = S.ENERGY_COLUMNS) -> DataFrame:
    """Adds the coal total (hard coal plus lignite, NULL if either is NULL)
    and fixes the curated column order."""
    return winners.selectExpr(*[f"{C.coal_total()} AS {c}" if c == "generation_coal_all" else quote(c) for c in columns])


def curate_energy(messages: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Energy messages to the curated energy table (19 columns, keyed by
    ``series_id, timestamp``), or to its keys and the given columns only,
    which then are all that is parsed and shuffled."""
    wanted = S.ENERGY_COLUMNS if columns is None else [*S.KEYS, *columns]
    needed = read_columns(wanted)
    return finish_energy(energy_winners(messages, [f for f in S.ENERGY_USED if S.curated_name(f) in needed]), wanted)


def weather_winners(messages: DataFrame, columns: Iterable[str] = S.WEATHER_MEASURE_COLUMNS) -> DataFrame:
    """First delivery of each weather hour, before outlier masking."""
    columns = list(columns)
    return first_delivery(M.decode(messages, S.WEATHER, columns), {c: payload_field(c) for c in columns})


def weather_sql(column: str) -> str:
    """SQL that turns a first delivery into a column of the curated table."""
    measure, _, city = column.rpartition("_")
    if column in S.CALENDAR_COLUMNS:
        return C.calendar_columns()[column]
    if measure == "pressure":
        return C.mask_pressure(quote(column))
    if measure == "wind_speed":
        return C.mask_wind(quote(column))
    if measure == "temp_range":
        return C.temp_range(city)
    return C.temp_weighted() if column == "temp_weighted" else quote(column)


def finish_weather(winners: DataFrame, columns: Iterable[str] = S.WEATHER_COLUMNS) -> DataFrame:
    """Masks outliers and derives calendar and temperature features.

    Masking follows de-duplication, so a bad first delivery beats a good
    duplicate. Calendar parts are UTC.
    """
    return winners.selectExpr(*[f"{weather_sql(c)} AS {quote(c)}" for c in columns])


def curate_weather(messages: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Weather messages to the curated weather table (69 columns, keyed by
    ``series_id, timestamp``), or to its keys and the given columns only."""
    wanted = S.WEATHER_COLUMNS if columns is None else [*S.KEYS, *columns]
    needed = read_columns(wanted)
    return finish_weather(weather_winners(messages, [c for c in S.WEATHER_MEASURE_COLUMNS if c in needed]), wanted)


def join_feeds(energy: DataFrame, weather: DataFrame, columns: Iterable[str] = S.MERGED_COLUMNS) -> DataFrame:
    """Inner join of the curated feeds on the exact ``(series_id, timestamp)``;
    snow for Barcelona and Seville is not carried into the merged table.

    Both inputs come out of an aggregation on the same keys, so the join
    reuses that partitioning and adds no shuffle of its own.
    """
    return weather.join(energy, on=S.KEYS, how="inner").select(*columns)
