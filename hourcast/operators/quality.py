"""Data-quality operators: quarantine, null hours, purge, profiles and audits.

Per-series orderings over raw messages (arrival lateness, replay order) never
run as one window over a whole series, because one series may carry a large
share of all messages. Rows are cut into blocks of consecutive ``msg_id``; a
window over the small per-block aggregates carries what earlier blocks
contribute, and the row-level window then runs per block, so no task holds
more than one block of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions.columns import payload_text, quote
from hourcast.session import materialize
from hourcast.sources import messages as M

# Rows per block of consecutive msg_id in the blocked per-series orderings.
MSG_BLOCK = 1 << 20


def malformed(decoded: DataFrame, topic: str) -> DataFrame:
    """Messages curation drops before de-duplication, with the reason."""
    reason = M.quarantine_reason()
    return decoded.filter(reason.isNotNull()).select(
        F.lit(topic).alias("topic"), "msg_id", "series_id", "sent_at", reason.alias("reason"), "payload"
    )


def count_nulls(columns: list[str]) -> Column:
    total = None
    for c in columns:
        term = F.col(c).isNull().cast("int")
        total = term if total is None else total + term
    return total


def all_present(columns: list[str]) -> Column:
    """Whether no column is NULL, as single conditions: a condition on
    ``count_nulls`` would be rewritten for every combination of renamed columns
    once its result is joined."""
    return F.expr(" AND ".join(f"{quote(c)} IS NOT NULL" for c in columns))


#: What an energy hour needs: the curated measures and the day-ahead price.
ENERGY_NEEDED = [*S.ENERGY_MEASURE_COLUMNS, S.curated_name(S.ENERGY_PRICE_DAY_AHEAD)]


def energy_null_hours(winners: DataFrame) -> DataFrame:
    """Energy hours whose first delivery misses any of the 16 curated
    measures or the day-ahead price, with how many are missing."""
    return winners.filter(~all_present(ENERGY_NEEDED)).select(*S.KEYS, count_nulls(ENERGY_NEEDED).alias("n_null"))


def rows_with_nulls(weather: DataFrame) -> DataFrame:
    """Curated weather rows missing any of the 50 city measures (rain_3h not counted)."""
    cols = [S.city_column(m, c) for c in S.CITIES for m, _ in S.WEATHER_KEPT_MEASURES if m != "rain_3h"]
    return weather.filter(~all_present(cols)).select(*S.KEYS, count_nulls(cols).alias("n_null"), "temp_weighted")


def purge_keys(df: DataFrame, bad: DataFrame) -> DataFrame:
    """Anti join: drops the rows whose key is among the bad keys."""
    return df.join(bad.select(*S.KEYS), S.KEYS, "left_anti")


def rows_at_keys(df: DataFrame, bad: DataFrame) -> DataFrame:
    """Semi join: keeps the rows whose key is among the bad keys."""
    return df.join(bad.select(*S.KEYS), S.KEYS, "left_semi")


def weather_outliers(winners: DataFrame) -> DataFrame:
    """Per series and city, values the curation masks or flags, counted on the
    first deliveries before masking."""
    lo, hi = S.PRESSURE_RANGE
    aggs = []
    for city in S.CITIES:
        p, w = F.col(S.city_column("pressure", city)), F.col(S.city_column("wind_speed", city))
        tmin, tmax = F.col(S.city_column("temp_min", city)), F.col(S.city_column("temp_max", city))
        aggs += [
            F.count(F.when((p < lo) | (p > hi), True)).alias(f"p_{city}"),
            F.count(F.when(w > S.WIND_SPEED_MAX, True)).alias(f"w_{city}"),
            F.count(F.when(tmin > tmax, True)).alias(f"t_{city}"),
        ]
    counts = winners.groupBy("series_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(city).alias("city"),
                F.col(f"p_{city}").alias("pressure_masked"),
                F.col(f"w_{city}").alias("wind_masked"),
                F.col(f"t_{city}").alias("min_above_max"),
            )
            for city in S.CITIES
        ]
    )
    return counts.select("series_id", F.inline(rows))


def payload_digest() -> Column:
    """Digest standing for the payload bytes in equality tests."""
    return F.sha2(F.col("payload"), 256)


def delivery_report(decoded: DataFrame, topic: str) -> DataFrame:
    """Per series: messages, distinct hours, exact re-sends of an earlier
    payload of the same hour, and hours delivered with differing payloads,
    over messages with a usable time.

    Three aggregation levels (payload, hour, series), each with a map-side
    partial step, so repeated deliveries collapse before any shuffle.
    Messages without a usable time form NULL-time groups that are dropped
    after the first level.
    """
    by_payload = decoded.groupBy("series_id", "timestamp", payload_digest().alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("timestamp").alias("_timed")
    )
    by_hour = by_payload.filter(F.col("_timed") > 0).groupBy("series_id", "timestamp").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions")
    )
    return by_hour.groupBy("series_id").agg(
        F.lit(topic).alias("topic"),
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.col("_n") - F.col("_versions")).alias("resends"),
        F.count(F.when(F.col("_versions") >= 2, True)).alias("revised_hours"),
    ).select("topic", "series_id", "messages", "hours", "resends", "revised_hours")


def revision_report(decoded: DataFrame, price: Column) -> DataFrame:
    """Hours delivered with two or more distinct payloads: deliveries, first
    and last msg_id and the price parsed from those two messages (messages
    without a usable time form a NULL-time group, dropped here)."""
    d = payload_digest()
    hours = decoded.groupBy("series_id", "timestamp").agg(
        F.count("timestamp").alias("_timed"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"),
        F.min_by(price, F.col("msg_id")).alias("first_price"),
        F.max_by(price, F.col("msg_id")).alias("last_price"),
        F.min(d).alias("_dmin"),
        F.max(d).alias("_dmax"),
    )
    revised = (F.col("_timed") > 0) & (F.col("_dmin") != F.col("_dmax"))
    return hours.filter(revised).drop("_dmin", "_dmax", "_timed")


def late_arrivals(decoded: DataFrame, topic: str, lateness_hours: float = 1.0,
                  block: int = MSG_BLOCK) -> DataFrame:
    """Per series in msg_id order: a message is late when its time is more
    than ``lateness_hours`` before the newest time among earlier messages.
    Every series with a parseable message gets a row (``late`` may be 0).

    The running maximum is computed per msg_id block and carried across
    blocks with a window over one row per block. The narrow message rows are
    written once, since both the block aggregate and the row pass read them.
    Messages without a usable time keep a NULL time: they count for nothing
    and never move the running maximum.
    """
    rows = materialize(
        decoded.select("series_id", "msg_id", "timestamp").withColumn("_blk", F.floor(F.col("msg_id") / block))
    )
    blocks = rows.groupBy("series_id", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("series_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("series_id", "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    rows = rows.join(carry, ["series_id", "_blk"])
    earlier = Window.partitionBy("series_id", "_blk").orderBy("msg_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("_carry"), F.max("timestamp").over(earlier))
    rows = rows.withColumn("_lag", (F.unix_micros(newest) - F.unix_micros("timestamp")) / 3.6e9)
    late = F.col("_lag") > F.lit(lateness_hours)
    return rows.groupBy("series_id").agg(
        F.lit(topic).alias("topic"),
        F.count("timestamp").alias("messages"),
        F.count(F.when(late, True)).alias("late"),
        F.max(F.when(late, F.col("_lag"))).alias("max_lag_hours"),
    ).filter(F.col("messages") > 0).select("topic", "series_id", "messages", "late", "max_lag_hours")


def replay_order(decoded: DataFrame, block: int = MSG_BLOCK) -> DataFrame:
    """1-based position of each message within its series ordered by event
    time, ties by msg_id.

    Messages are counted per hour, and only the hours of a series are ordered
    as a whole; within an hour, counts per msg_id block are, and within a block
    single messages. So neither a busy series nor a busy hour lands in one task
    whole. Messages without a usable time count for nothing and get no rank.
    """
    rows = materialize(
        decoded.select("series_id", "msg_id", "timestamp").withColumn("_blk", F.floor(F.col("msg_id") / block))
        .withColumn("_hour", F.floor(F.unix_seconds("timestamp") / 3600))
    )
    earlier = lambda *keys, order: F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    blocks = rows.groupBy("series_id", "_hour", "timestamp", "_blk").agg(F.count("timestamp").alias("_n"))
    hours = blocks.groupBy("series_id", "_hour").agg(F.sum("_n").alias("_n"))
    hours = hours.select("series_id", "_hour", earlier("series_id", order=["_hour"]).alias("_before"))
    offsets = blocks.withColumn("_off", earlier("series_id", "_hour", order=["timestamp", "_blk"])).drop("_n").join(hours, ["series_id", "_hour"])
    ranked = rows.where("timestamp IS NOT NULL").join(offsets, ["series_id", "_hour", "timestamp", "_blk"])
    within = Window.partitionBy("series_id", "timestamp", "_blk").orderBy("msg_id")
    return ranked.select("series_id", "msg_id", "timestamp", (F.col("_before") + F.col("_off") + F.row_number().over(within)).alias("replay_rank"))


def _sql_type(dt) -> str:
    return {"LongType": "bigint", "IntegerType": "int", "DoubleType": "double",
            "TimestampType": "timestamp", "StringType": "string"}[type(dt).__name__]


def column_profile(table: DataFrame, table_name: str) -> DataFrame:
    """Per column: SQL type name and non-null count, with the table's row count."""
    fields = table.schema.fields
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(_sql_type(f.dataType)).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(rows), F.col("_rows").alias("rows"))


def all_null_fields(decoded: DataFrame, feed: S.Feed, topic: str) -> DataFrame:
    """Declared payload fields with no non-null value in any JSON-object message."""
    objects = decoded.filter("is_object")
    counts = objects.agg(*[F.count(F.col("p").getField(f)).alias(f"_c{i}") for i, f in enumerate(feed.fields)])
    rows = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"_c{i}").alias("_n")) for i, f in enumerate(feed.fields)]
    )
    return counts.select(F.inline(rows)).filter(F.col("_n") == 0).select(F.lit(topic).alias("topic"), "field")


# JSON value types accepted for each declared Spark type, as named by
# schema_of_variant.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _type_ok(declared: str, json_type: Column) -> Column:
    if declared == "string":
        return json_type == F.lit("STRING")
    if declared == "int":
        return json_type.isin(_INTEGER_TYPES)
    return json_type.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | json_type.startswith("DECIMAL")


def payload_key_audit(decoded: DataFrame, feed: S.Feed, topic: str) -> DataFrame:
    """Per payload key (declared, or seen in some JSON-object message):
    messages holding it, JSON nulls, and non-null values of the wrong JSON
    type for a declared key. Every declared key is listed."""
    declared = {f.name: _sql_type(f.dataType) for f in feed.payload_schema.fields}
    objects = decoded.filter("is_object")
    entries = F.try_variant_get(F.try_parse_json(payload_text(F.col("payload"))), "$", "map<string,variant>")
    kv = objects.select(F.explode(entries).alias("key_name", "_v"))
    json_type = F.schema_of_variant("_v")
    types = F.create_map(*[x for k, t in declared.items() for x in (F.lit(k), F.lit(t))])
    expected = types[F.col("key_name")]
    wrong = (
        F.when(expected == "string", ~_type_ok("string", json_type))
        .when(expected == "int", ~_type_ok("int", json_type))
        .when(expected == "double", ~_type_ok("double", json_type))
        .otherwise(F.lit(False))
    )
    is_null = F.is_variant_null("_v")
    seen = kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(is_null, True)).alias("nulls"),
        F.count(F.when(~is_null & wrong, True)).alias("wrong_type"),
    )
    spark = decoded.sparkSession
    listed = spark.createDataFrame([(k,) for k in declared], "key_name string")
    out = listed.join(seen, "key_name", "full_outer")
    return out.select(
        F.lit(topic).alias("topic"),
        "key_name",
        F.col("key_name").isin(list(declared)).alias("declared"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("wrong_type", F.lit(0)).cast("bigint").alias("wrong_type"),
    )
