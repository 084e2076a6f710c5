"""Data-quality jobs over the message topics and curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.operators import curate as CU
from hourcast.operators import quality as Q
from hourcast.operators import forecast as FC
from hourcast.plans import feeds, forecasting
from hourcast.session import materialize, new_output_dir
from hourcast.sources import messages as M


def _decoded(spark: SparkSession, data_dir: str, topic: str, keys: list[str] | None = None) -> DataFrame:
    return M.decode(M.read_topic(spark, data_dir, topic), S.FEEDS[topic], keys)


def _timed(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Decoded messages of which only the time is parsed."""
    return _decoded(spark, data_dir, topic, [])


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be used (not a JSON object, or no parseable time), with the reason."""
    return Q.malformed(_timed(spark, data_dir, "energy"), "energy").unionByName(
        Q.malformed(_timed(spark, data_dir, "weather"), "weather")
    )


def _energy_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return CU.energy_winners(M.read_topic(spark, data_dir, "energy"))


def energy_null_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy hours missing any used value or the day-ahead price, with the count missing."""
    return Q.energy_null_hours(_energy_winners(spark, data_dir))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated weather rows with at least one missing city measure."""
    return Q.rows_with_nulls(feeds.curate_weather(spark, data_dir))


def rows_at_null_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows that fall on energy null hours and would be purged with them."""
    weather = feeds.curate_weather(spark, data_dir, ["temp_weighted"])
    return Q.rows_at_keys(weather, energy_null_hours(spark, data_dir)).select(*S.KEYS, "temp_weighted")


def cleaned_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both curated feeds without the energy null hours. Weather nulls remove nothing."""
    winners = _energy_winners(spark, data_dir)
    bad = Q.energy_null_hours(winners)
    energy = CU.finish_energy(winners.filter(Q.all_present(Q.ENERGY_NEEDED)))
    weather = Q.purge_keys(feeds.curate_weather(spark, data_dir), bad)
    return energy, weather


def clean_feeds_offline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes both cleaned feeds to a new folder (inputs untouched, no index
    column) and lists the keys kept per feed, read back from what was written."""
    out_dir = out_dir or new_output_dir(spark, "cleaned")
    energy, weather = cleaned_feeds(spark, data_dir)
    energy.write.mode("errorifexists").parquet(f"{out_dir}/energy")
    weather.write.mode("errorifexists").parquet(f"{out_dir}/weather")
    return (
        spark.read.parquet(f"{out_dir}/energy").select(F.lit("energy").alias("feed"), *S.KEYS)
        .unionByName(spark.read.parquet(f"{out_dir}/weather").select(F.lit("weather").alias("feed"), *S.KEYS))
    )


def weather_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pressure and wind outliers and inverted temperature ranges per series and city."""
    return Q.weather_outliers(CU.weather_winners(M.read_topic(spark, data_dir, "weather")))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sends and revisions per topic and series."""
    return Q.delivery_report(_timed(spark, data_dir, "energy"), "energy").unionByName(
        Q.delivery_report(_timed(spark, data_dir, "weather"), "weather")
    )


def energy_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy hours delivered with differing payloads, and the price moves between deliveries."""
    decoded = _decoded(spark, data_dir, "energy", [S.ENERGY_TARGET])
    return Q.revision_report(decoded, F.col("p").getField(S.ENERGY_TARGET))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and series, messages arriving more than one hour behind the newest time seen."""
    return Q.late_arrivals(_timed(spark, data_dir, "energy"), "energy").unionByName(
        Q.late_arrivals(_timed(spark, data_dir, "weather"), "weather")
    )


def weather_replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay position of each weather message within its series, by event time then msg_id."""
    return Q.replay_order(_timed(spark, data_dir, "weather"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every curated energy and weather column."""
    return Q.column_profile(feeds.curate_energy(spark, data_dir), "energy").unionByName(
        Q.column_profile(feeds.curate_weather(spark, data_dir), "weather")
    )


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared payload fields that carry no value in any message of a topic."""
    return Q.all_null_fields(_decoded(spark, data_dir, "energy"), S.ENERGY, "energy").unionByName(
        Q.all_null_fields(_decoded(spark, data_dir, "weather"), S.WEATHER, "weather")
    )


def payload_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, null, mistyped and unknown payload keys per topic."""
    return Q.payload_key_audit(_timed(spark, data_dir, "energy"), S.ENERGY, "energy").unionByName(
        Q.payload_key_audit(_timed(spark, data_dir, "weather"), S.WEATHER, "weather")
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: hours in the span, hours each feed has, hours both cover, and the gaps."""
    e = feeds.curate_energy(spark, data_dir, []).select(*S.KEYS, F.lit(1).alias("_e"), F.lit(0).alias("_w"))
    w = feeds.curate_weather(spark, data_dir, []).select(*S.KEYS, F.lit(0).alias("_e"), F.lit(1).alias("_w"))
    hours = e.unionByName(w).groupBy(*S.KEYS).agg(F.max("_e").alias("_e"), F.max("_w").alias("_w"))
    per = hours.groupBy("series_id").agg(
        F.min("timestamp").alias("_lo"),
        F.max("timestamp").alias("_hi"),
        F.sum("_e").alias("energy_hours"),
        F.sum("_w").alias("weather_hours"),
        F.count(F.when((F.col("_e") == 1) & (F.col("_w") == 1), True)).alias("both_hours"),
    )
    span = (F.floor(F.unix_seconds("_hi") / 3600) - F.floor(F.unix_seconds("_lo") / 3600) + 1).cast("bigint")
    return per.select(
        "series_id",
        span.alias("span_hours"),
        F.col("energy_hours").cast("bigint").alias("energy_hours"),
        F.col("weather_hours").cast("bigint").alias("weather_hours"),
        "both_hours",
        (span - F.col("energy_hours")).cast("bigint").alias("missing_energy"),
        (span - F.col("weather_hours")).cast("bigint").alias("missing_weather"),
    )


def shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns at each stage from raw messages to predictions.

    Messages and objects are counted while the feeds are parsed, and the
    curated rows are written once for all later stages.
    """
    b = forecasting.bundle(spark, data_dir)
    one = F.lit(1)
    parts, curated = [], {}
    for name, finish in (("energy", feeds.curate_energy), ("weather", feeds.curate_weather)):
        totals = _timed(spark, data_dir, name).agg(F.count(one).alias("messages"), F.count_if("is_object").alias("objects"))
        parts.append((totals, {f"{name}_{stage}": stage for stage in ("messages", "objects")}))
        curated[name] = materialize(finish(spark, data_dir))
    merged = CU.join_feeds(curated["energy"], curated["weather"])
    scored = FC.score_rows(merged, b).agg(
        F.count(one).alias("joined"), F.count_if("complete").alias("complete"), F.count("window").alias("windows"), F.count(one).alias("predictions")
    )
    widths = {
        "energy_messages": len(M.MESSAGE_SCHEMA.fields), "weather_messages": len(M.MESSAGE_SCHEMA.fields),
        "energy_objects": len(S.ENERGY.fields), "weather_objects": len(S.WEATHER.fields),
        "energy_curated": len(S.ENERGY_COLUMNS), "weather_curated": len(S.WEATHER_COLUMNS),
        "joined": len(S.MERGED_COLUMNS), "complete": len(S.MERGED_COLUMNS), "windows": 4, "predictions": len(S.PREDICTION_COLUMNS),
    }

    def listed(totals: DataFrame, stages: dict[str, str]) -> DataFrame:
        """Counts of one row as a row per stage."""
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.col(c).alias("rows"), F.lit(widths[stage]).alias("columns")) for stage, c in stages.items()
        ])))

    parts += [(table.agg(F.count(one).alias("n")), {f"{name}_curated": "n"}) for name, table in curated.items()]
    parts.append((scored, {stage: stage for stage in ("joined", "complete", "windows", "predictions")}))
    return reduce(DataFrame.unionByName, [listed(*part) for part in parts])


def arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic and series: how far behind its event time each usable
    message arrives (broker arrival minus event time, in hours), as the exact
    count and maximum and approximate 50th, 90th and 99th percentiles (rank
    error at most n / accuracy). Guides the watermark delay of the streams."""
    parts = []
    for topic in ("energy", "weather"):
        rows = _timed(spark, data_dir, topic)
        delay = (F.unix_micros("sent_at") - F.unix_micros("timestamp")) / F.lit(3.6e9)
        q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
        out = rows.groupBy("series_id").agg(
            F.count(delay).alias("n"), q.alias("_q"), F.max(delay).alias("max_hours")
        ).filter(F.col("n") > 0)
        parts.append(out.select(
            F.lit(topic).alias("topic"), "series_id", "n",
            F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"),
            "max_hours",
        ))
    return parts[0].unionByName(parts[1])
