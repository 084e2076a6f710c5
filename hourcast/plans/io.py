"""Export, replay and serving-table jobs.

Outputs go to fresh folders under the session's shared folder
(``spark.checkpoint.dir``) unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schema as S
from hourcast.operators import forecast as FC
from hourcast.plans import feeds, forecasting, quality
from hourcast.session import new_output_dir
from hourcast.sources import files


def export_energy_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Writes the curated energy table as headed CSV to a new folder; returns it."""
    out_dir = out_dir or new_output_dir(spark, "energy-csv")
    files.csv_sink(feeds.curate_energy(spark, data_dir), out_dir)
    return out_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated energy table exported as CSV and read back with every cell as text."""
    return files.csv_scan(spark, export_energy_csv(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated energy table exported as CSV and read back with inferred types."""
    return files.csv_scan_inferred(spark, export_energy_csv(spark, data_dir))


def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text CSV scan cast back to the curated energy types."""
    return files.schema_cast(csv_scan(spark, data_dir), S.energy_table_schema())


def export_feeds_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes both cleaned feeds as headed CSV to a new folder and reports, per
    feed, the data lines and header fields read back from the files."""
    out_dir = out_dir or new_output_dir(spark, "feeds-csv")
    energy, weather = quality.cleaned_feeds(spark, data_dir)
    parts = []
    for feed, df in (("energy", energy), ("weather", weather)):
        files.csv_sink(df, f"{out_dir}/{feed}")
        back = files.csv_scan(spark, f"{out_dir}/{feed}")
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(feed).alias("feed"), "n_rows", F.lit(len(back.columns)).alias("n_columns")
        ))
    return parts[0].unionByName(parts[1])


def publish_feed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned energy feed as JSON messages with explicit nulls, written
    to a new text folder for replay into the streaming jobs."""
    energy, _ = quality.cleaned_feeds(spark, data_dir)
    return published(energy, out_dir or new_output_dir(spark, "energy-topic"), keep_nulls=True)


def published(rows: DataFrame, out_dir: str, keep_nulls: bool) -> DataFrame:
    """Writes each row as one JSON message to a new text folder and returns the
    messages read back from it, each with its key.

    The key columns are written first, so they are parsed from the start of a
    message, without the many fields behind them. ``rows`` holds only numbers
    besides the keys: no value has a comma."""
    rows = rows.select(*S.KEYS, *[c for c in rows.columns if c not in S.KEYS])
    files.text_sink(rows.select(files.json_text(rows, keep_nulls).alias("value")), out_dir)
    keys = T.StructType([rows.schema[key] for key in S.KEYS])
    start = F.concat(F.substring_index("value", ",", len(S.KEYS)), F.lit("}"))
    return rows.sparkSession.read.text(out_dir).select(files.json_decode(start, keys).alias("k"), "value").select("k.*", "value")


def emit_merged_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes every merged row as a JSON message, NULL fields omitted, to a new text folder."""
    return published(feeds.join_feeds(spark, data_dir), out_dir or new_output_dir(spark, "merged-topic"), keep_nulls=False)


def decode_merged(messages: DataFrame, bundle: FC.Bundle) -> DataFrame:
    """Scorer-side decoding: parses merged messages and keeps those carrying
    the price and every model feature. Skipped messages are counted as the
    observed metric ``skipped`` when the result is computed;
    ``skipped_fields`` tells what they lack."""
    parsed = messages.select(files.json_decode(F.col("value"), S.merged_table_schema()).alias("m"))
    ok = F.col("m").isNotNull() & F.col("m.series_id").isNotNull() & F.col("m.timestamp").isNotNull()
    ok = ok & F.col("m.price_actual").isNotNull()
    for c in bundle.columns:
        ok = ok & F.col(f"m.`{c}`").isNotNull()
    flagged = parsed.withColumn("_ok", ok)
    flagged = flagged.observe("decode_merged", F.count(F.when(~F.col("_ok"), True)).alias("skipped"))
    return flagged.filter("_ok").select("m.series_id", "m.timestamp", "m.price_actual")


def decode_merged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published merged messages decoded for scoring; those lacking a model field are skipped."""
    return decode_merged(emit_merged_messages(spark, data_dir), forecasting.bundle(spark, data_dir))


def skipped_fields(messages: DataFrame, bundle: FC.Bundle) -> DataFrame:
    """Counts the merged messages that ``decode_merged`` skips, by what they lack.

    Per series and lacking field: ``n_skipped`` messages without it, and
    ``n_alone`` of them that lack nothing else, which filling this one field
    would save. The row whose ``field`` is NULL counts all skipped messages of
    the series. Messages that are not JSON or have no series or time count
    for series NULL, with no field.
    """
    needed = ["price_actual", *(c for c in bundle.columns if c != "price_actual")]
    parsed = messages.select(files.json_decode(F.col("value"), S.merged_table_schema()).alias("m"))
    usable = F.col("m.series_id").isNotNull() & F.col("m.timestamp").isNotNull()
    lacking = F.array_compact(F.array(*[F.when(F.col(f"m.`{c}`").isNull(), F.lit(c)) for c in needed]))
    found = parsed.select(F.when(usable, F.col("m.series_id")).alias("series_id"), F.when(usable, lacking).otherwise(F.array().cast("array<string>")).alias("lacking"))
    # Complete messages drop out of the counts, not before: a filter would parse each message once per field.
    skipped = F.col("series_id").isNull() | (F.size("lacking") > 0)
    each = found.select(
        "series_id", skipped.alias("skipped"), (skipped & (F.size("lacking") <= 1)).alias("alone"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "lacking")).alias("field"),
    )
    counts = each.groupBy("series_id", "field").agg(F.count_if("skipped").alias("n_skipped"), F.count_if("alone").alias("n_alone"))
    return counts.where("n_skipped > 0")


def skipped_merged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many merged messages the scorer cannot use, and which fields they lack."""
    return skipped_fields(emit_merged_messages(spark, data_dir), forecasting.bundle(spark, data_dir))


SERVING_TABLES = {
    "energy": S.energy_table_schema,
    "weather": S.weather_table_schema,
    "prediction": S.prediction_table_schema,
}


def reset_serving_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drops the energy, weather and prediction tables if present and
    recreates them empty; reports each table's columns and rows."""
    root = root or new_output_dir(spark, "serving")
    rows = []
    for name, schema in SERVING_TABLES.items():
        t = files.table_reset(spark, name, schema(), f"{root}/{name}")
        rows.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(t.columns)).alias("n_columns"), "n_rows"
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
