"""Reporting jobs over the curated and merged tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions.columns import floor_to, utc_date
from hourcast.operators import dashboard as D
from hourcast.operators import reshape as R
from hourcast.plans import feeds
from hourcast.session import read_table

KELVIN = 273.15


def weather_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated weather table as one row per hour and city (the serving index layout)."""
    columns = [S.city_column(m, city) for city in S.CITIES for m in S.WEATHER_LONG_MEASURES]
    return R.weather_long(feeds.curate_weather(spark, data_dir, columns))


def weather_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city weather rows pivoted back to one wide row per hour."""
    return R.weather_wide(weather_long(spark, data_dir))


def price_vs_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price, load and weighted temperature (Celsius) per series from merged rows."""
    merged = feeds.join_feeds(spark, data_dir, ["price_actual", "total_load_actual", "temp_weighted"]).withColumn("day_start", floor_to(F.col("timestamp"), D.DAY))
    return merged.groupBy("series_id", "day_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price_actual").alias("avg_price"),
        F.avg("total_load_actual").alias("avg_load"),
        (F.avg("temp_weighted") - F.lit(KELVIN)).alias("avg_temp_c"),
    )


def daily_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each generation source in daily generation per series, over
    rows with every source present."""
    sources = S.ENERGY_GENERATION_COLUMNS
    energy = feeds.curate_energy(spark, data_dir, sources)
    complete = F.lit(True)
    for c in sources:
        complete = complete & F.col(c).isNotNull()
    daily = (
        energy.filter(complete)
        .withColumn("day_start", floor_to(F.col("timestamp"), D.DAY))
        .groupBy("series_id", "day_start")
        .agg(*[F.sum(c).alias(c) for c in sources])
    )
    total = None
    for c in sources:
        total = F.col(c) if total is None else total + F.col(c)
    daily = daily.withColumn("_total", total)
    shares = F.array(
        *[
            F.struct(
                F.lit(c).alias("source"),
                F.when(F.col("_total") != 0, F.col(c) / F.col("_total")).alias("share"),
            )
            for c in sources
        ]
    )
    return daily.select("series_id", "day_start", F.inline(shares))


def price_profile_by_business_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per series by weekday class and business-hour class."""
    merged = feeds.join_feeds(spark, data_dir, ["weekday", "business_hour", "price_actual"])
    return merged.groupBy("series_id", "weekday", "business_hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_actual").alias("avg_price")
    )


def temperature_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each city's and the weighted temperature with the load,
    per series; NULL where either does not vary."""
    regions = {**{city: S.city_column("temp", city) for city in S.CITIES}, "weighted": "temp_weighted"}
    merged = feeds.join_feeds(spark, data_dir, ["total_load_actual", *regions.values()])
    pairs = F.array(*[F.struct(F.lit(name).alias("region"), F.col(c).alias("temp")) for name, c in regions.items()])
    rows = merged.select("series_id", F.col("total_load_actual").alias("load"), F.inline(pairs))
    both = F.col("temp").isNotNull() & F.col("load").isNotNull()
    temp, load = F.when(both, F.col("temp")), F.when(both, F.col("load"))
    varies = (F.min(temp) < F.max(temp)) & (F.min(load) < F.max(load))
    return rows.groupBy("series_id", "region").agg(F.count_if(both).alias("n"), F.when(varies, F.corr(temp, load)).alias("correlation"))


def weather_city_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature extremes (Celsius) and rain per series and city."""
    measures = ["temp_min", "temp_max", "rain_1h"]
    weather = feeds.curate_weather(spark, data_dir, [S.city_column(m, city) for city in S.CITIES for m in measures])
    long = R.weather_long(weather.withColumn("day_start", floor_to(F.col("timestamp"), D.DAY)), measures, ["series_id", "day_start"])
    return long.groupBy("series_id", "city_name", "day_start").agg(
        (F.min("temp_min") - F.lit(KELVIN)).alias("min_temp_c"),
        (F.max("temp_max") - F.lit(KELVIN)).alias("max_temp_c"),
        F.sum("rain_1h").alias("rain_mm"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly 10th, 50th and 90th price percentiles per series
    (rank error at most n / accuracy), with the exact count."""
    energy = feeds.curate_energy(spark, data_dir, ["price_actual"]).filter(F.col("price_actual").isNotNull())
    month = F.trunc(utc_date(F.col("timestamp")), "month")
    energy = energy.withColumn("month_start", F.timestamp_seconds(F.unix_date(month).cast("bigint") * D.DAY))
    q = F.percentile_approx("price_actual", [0.1, 0.5, 0.9], accuracy)
    out = energy.groupBy("series_id", "month_start").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("series_id", "month_start", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


# The first five messages of each topic by msg_id, in SQL over the topic tables.
FEED_HEAD_SQL = """
SELECT topic, msg_id, series_id, sent_at, rank FROM (
  SELECT 'energy' AS topic, msg_id, series_id, sent_at,
         CAST(row_number() OVER (ORDER BY msg_id) AS INTEGER) AS rank
  FROM energy_msgs
  UNION ALL
  SELECT 'weather' AS topic, msg_id, series_id, sent_at,
         CAST(row_number() OVER (ORDER BY msg_id) AS INTEGER) AS rank
  FROM weather_msgs
) AS heads
WHERE rank <= 5
"""


def feed_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` messages of each topic in delivery order (a top-n per topic)."""
    parts = []
    for topic, table in (("energy", "energy_msgs"), ("weather", "weather_msgs")):
        first = read_table(spark, data_dir, table).select("msg_id", "series_id", "sent_at").orderBy("msg_id").limit(n)
        parts.append(first.select(F.lit(topic).alias("topic"), "*"))
    out = parts[0].unionByName(parts[1])
    rank = F.row_number().over(Window.partitionBy("topic").orderBy("msg_id"))
    return out.withColumn("rank", rank.cast("int"))


def read_topic_from_offset(spark: SparkSession, data_dir: str, topic: str = "energy",
                           start: str | int = "earliest") -> DataFrame:
    """Messages of a topic after a stored position (``earliest`` reads all),
    with the payload decoded as UTF-8 and invalid bytes replaced."""
    table = {"energy": "energy_msgs", "weather": "weather_msgs"}[topic]
    msgs = read_table(spark, data_dir, table)
    if start != "earliest":
        msgs = msgs.filter(F.col("msg_id") > F.lit(int(start)))
    text = F.call_function("make_valid_utf8", F.col("payload").cast("string"))
    return msgs.select("msg_id", "series_id", "sent_at", text.alias("text"))


POSITION_SCHEMA = "topic string, position bigint"


def stored_position(spark: SparkSession, position_table: str, topic: str) -> str | int:
    """The committed msg_id of a topic in a position table, or 'earliest'."""
    try:
        log = spark.read.schema(POSITION_SCHEMA).parquet(position_table)
    except AnalysisException:
        return "earliest"
    latest = log.where(F.col("topic") == topic).agg(F.max("position")).first()[0]
    return "earliest" if latest is None else latest


def resume_topic(spark: SparkSession, data_dir: str, topic: str, position_table: str) -> DataFrame:
    """Messages of a topic after its committed position (all when none is stored)."""
    return read_topic_from_offset(spark, data_dir, topic, stored_position(spark, position_table, topic))


def commit_position(spark: SparkSession, position_table: str, topic: str, consumed: DataFrame) -> None:
    """Adds the highest msg_id of the consumed messages to the log of positions,
    of which the highest counts (nothing changes when none were consumed)."""
    latest = consumed.agg(F.max("msg_id").alias("position")).where("position IS NOT NULL")
    latest.select(F.lit(topic).alias("topic"), "position").write.mode("append").parquet(position_table)
