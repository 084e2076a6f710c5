"""Streaming jobs over stored topic files agree with the batch jobs."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from hourcast.plans import feeds, streams


def _inbox(tiny_dir, table):
    folder = tempfile.mkdtemp(prefix="inbox-")
    shutil.copy(os.path.join(tiny_dir, f"{table}.parquet"), folder)
    return folder


def _deliver(spark, data_dir, table, folder, files, of):
    """Adds some of ``of`` files to a topic folder, each holding a range of its
    messages in order."""
    msgs = spark.read.parquet(f"{data_dir}/{table}.parquet")
    low, high = msgs.selectExpr("min(msg_id)", "max(msg_id) + 1").first()
    for i in files:
        edges = [low + (high - low) * k // of for k in (i, i + 1)]
        msgs.where((F.col("msg_id") >= edges[0]) & (F.col("msg_id") < edges[1])).coalesce(1).write.mode("append").parquet(folder)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weather_stream_reads_a_table_of_part_files(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(f"{tiny_dir}/weather_msgs.parquet").repartition(3).write.parquet(f"{folder}/weather_msgs.parquet")
    keys = lambda df: sorted(df.select("series_id", "timestamp").collect())
    expected = keys(feeds.curate_weather(spark, tiny_dir))
    assert keys(streams.weather_stream_watermarked(spark, tiny_dir)) == expected
    assert keys(streams.weather_stream_watermarked(spark, folder)) == expected
