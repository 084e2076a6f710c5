"""Streaming jobs over stored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast import schema as S
from hourcast.session import new_output_dir
from hourcast.sources import messages as M
from hourcast.streaming import ingest as SI


def weather_stream_watermarked(spark: SparkSession, data_dir: str, delay: str = "1 hour",
                               out_dir: str | None = None) -> DataFrame:
    """Curates the weather topic as a stream: one-hour event-time watermark,
    repeated hours dropped as they arrive, outliers masked and features
    derived; runs until the stored topic is drained and returns the sink."""
    root = out_dir or new_output_dir(spark, "weather-stream")
    # As a pattern, the path may be a single file as well as a folder of part files.
    source = SI.topic_source(spark, f"{data_dir.rstrip('/')}/{M.TOPIC_TABLES['weather']}.{{parquet}}")
    rows = SI.curated_stream(source, S.WEATHER, delay)
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start(f"{root}/out")
    )
    query.awaitTermination()
    return spark.read.schema(S.weather_table_schema()).parquet(f"{root}/out")
