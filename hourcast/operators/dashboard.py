"""Time-bucketed tables behind the monitoring dashboard.

The dashboard reads the union of the serving tables (curated energy, curated
weather and predictions). Every panel buckets that union per series on
whole multiples of an interval since the epoch, aggregates one or more
metrics, and shows every bucket between the series' first and last row,
empty ones with NULL metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions.columns import floor_to

HOUR = 3600
DAY = 86400

# Candidate bucket widths, in hours, for the automatic interval.
AUTO_WIDTHS_HOURS = [1, 3, 12, 24, 168, 720, 8760]


def serving_union(*tables: DataFrame) -> DataFrame:
    """Stacks differently shaped serving tables by column name."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def bucket_min(c: Column) -> Column:
    return F.min(c)


def bucket_avg(c: Column) -> Column:
    return F.avg(c)


def bucket_last(c: Column, ts: Column | None = None) -> Column:
    """Value of the latest row of the bucket among rows where it is present."""
    ts = F.col("timestamp") if ts is None else ts
    return F.max_by(c, F.when(c.isNotNull(), ts))


def time_histogram(view: DataFrame, interval_seconds: int, metrics: dict[str, Column],
                   keys: list[str] | None = None) -> DataFrame:
    """Aggregates the metrics per key and bucket (``bucket_start``)."""
    keys = ["series_id"] if keys is None else keys
    bucket = floor_to(F.col("timestamp"), interval_seconds).alias("bucket_start")
    return view.groupBy(*keys, bucket).agg(*[m.alias(n) for n, m in metrics.items()])


def fill_gaps(rows: DataFrame, time_col: str, step_seconds: int, values: list[str],
              keys: list[str] | None = None) -> DataFrame:
    """Adds the missing steps between consecutive rows of each key, with NULL
    values, in one pass: each row also emits the empty steps up to the next
    row of its key. Rows per key are bounded by its span over the step, and
    the input is read once (no self-join). Steps are counted on the epoch, so
    clock changes of the session's time zone do not move them."""
    keys = ["series_id"] if keys is None else keys
    step = step_seconds * 1_000_000
    rows = rows.withColumn("_next", F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col)))
    nxt = F.col("_next")
    span = F.when(nxt.isNull(), F.array(F.col(time_col))).otherwise(
        F.transform(F.sequence(F.unix_micros(time_col), F.unix_micros(nxt) - step, F.lit(step)), lambda t: F.timestamp_micros(t))
    )
    out = rows.select(*keys, F.col(time_col).alias("_own"), *values, F.explode(span).alias(time_col))
    own = F.col(time_col) == F.col("_own")
    return out.select(*keys, time_col, *[F.when(own, F.col(v)).alias(v) for v in values])


def fill_buckets(buckets: DataFrame, interval_seconds: int, keys: list[str] | None = None) -> DataFrame:
    """Adds the empty buckets between each key's first and last bucket, with
    NULL metrics."""
    values = [c for c in buckets.columns if c not in (keys or ["series_id"]) + ["bucket_start"]]
    return fill_gaps(buckets, "bucket_start", interval_seconds, values, keys)


def panel(view: DataFrame, interval_seconds: int, metrics: dict[str, Column]) -> DataFrame:
    """One dashboard panel: histogram of the metrics with empty buckets filled."""
    filled = fill_buckets(time_histogram(view, interval_seconds, metrics), interval_seconds)
    return filled.select("series_id", "bucket_start", *metrics)


def scaled(c: Column, factor: float) -> Column:
    """Formula applied after aggregation, e.g. a unit change."""
    return c * F.lit(factor)


def price_forecast_metrics() -> dict[str, Column]:
    return {
        "min_predicted_price": bucket_min(F.col("predicted_price")),
        "min_price_actual": bucket_min(F.col("price_actual")),
    }


def gas_price_metrics() -> dict[str, Column]:
    return {
        "min_price_actual": bucket_min(F.col("price_actual")),
        "gas_scaled": scaled(bucket_min(F.col("generation_fossil_gas")), 0.02),
    }


# Cities drawn on the temperature panel, in its series order (no Madrid line).
TEMPERATURE_PANEL_CITIES = ["Valencia", "Seville", "Barcelona", "Bilbao"]


def temperature_metrics() -> dict[str, Column]:
    out = {"last_temp_weighted": bucket_last(F.col("temp_weighted")) - F.lit(273)}
    for city in TEMPERATURE_PANEL_CITIES:
        out[f"last_temp_{city.lower()}"] = bucket_last(F.col(S.city_column("temp", city))) - F.lit(273)
    return out


def wind_metrics() -> dict[str, Column]:
    return {
        f"min_wind_speed_{city.lower()}": bucket_min(F.col(S.city_column("wind_speed", city)))
        for city in S.CITIES
    }


def solar_price_metrics() -> dict[str, Column]:
    return {
        "avg_price_actual": bucket_avg(F.col("price_actual")),
        "solar_scaled": scaled(bucket_last(F.col("generation_solar")), 0.2),
    }


def auto_bucket_width(view: DataFrame, target: int = 100, widths_hours: list[int] | None = None) -> DataFrame:
    """Per series, the smallest candidate width whose bucket count over the
    series' span is at most ``target`` (else the widest), and that count."""
    widths = widths_hours or AUTO_WIDTHS_HOURS
    span = view.groupBy("series_id").agg(
        F.unix_seconds(F.min("timestamp")).alias("_lo"), F.unix_seconds(F.max("timestamp")).alias("_hi")
    )

    def count(w: int) -> Column:
        sec = w * HOUR
        return F.floor(F.col("_hi") / sec) - F.floor(F.col("_lo") / sec) + 1

    chosen_w, chosen_n = F.lit(widths[-1]), count(widths[-1])
    for w in reversed(widths[:-1]):
        fits = count(w) <= target
        chosen_w = F.when(fits, F.lit(w)).otherwise(chosen_w)
        chosen_n = F.when(fits, count(w)).otherwise(chosen_n)
    return span.select(
        "series_id",
        chosen_w.cast("int").alias("interval_hours"),
        chosen_n.cast("bigint").alias("n_buckets"),
    )


def hourly_grid(energy: DataFrame, column: str = "price_actual") -> DataFrame:
    """Every UTC hour of each series' span with the column's value at that
    hour, NULL where the hour is missing; nothing is interpolated."""
    hours = energy.select("series_id", floor_to(F.col("timestamp"), HOUR).alias("hour_start"),
                          F.when(F.col("timestamp") == floor_to(F.col("timestamp"), HOUR), F.col(column)).alias(column))
    hours = hours.groupBy("series_id", "hour_start").agg(F.max(column).alias(column))
    return fill_gaps(hours, "hour_start", HOUR, [column])
