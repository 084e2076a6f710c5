"""Serving tables with one row per key, stored by UTC day.

A merge reads and rewrites only the days that its rows fall on. Applying the
same rows again gives the same table, so a merge that failed part-way is simply
repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.functions.columns import utc_day
from hourcast.session import materialize

DAY = "stored_day"


def _stored(spark: SparkSession, table: str, schema) -> DataFrame:
    """The table with its day column; empty if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(table).withColumn(DAY, F.col(DAY).cast("date"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn(DAY, F.lit(None).cast("date"))


def current(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows of the table (none if it does not exist yet)."""
    return _stored(spark, table, schema).drop(DAY)


def merge(spark: SparkSession, table: str, rows: DataFrame, mode: str = "insert") -> None:
    """Merges rows, unique in ``series_id, timestamp``, into the table.

    ``insert``: keys not yet in the table are added, existing rows are kept.
    ``upsert``: incoming rows replace existing rows with the same key.
    """
    rows = materialize(rows.withColumn(DAY, F.expr(utc_day())))
    days = rows.select(DAY).distinct()
    touched = _stored(spark, table, rows.drop(DAY).schema).join(F.broadcast(days), DAY, "left_semi").select(*rows.columns)
    if mode == "insert":
        merged = touched.unionByName(rows.join(touched.select(*S.KEYS), S.KEYS, "left_anti"))
    elif mode == "upsert":
        merged = touched.join(rows.select(*S.KEYS), S.KEYS, "left_anti").unionByName(rows)
    else:
        raise ValueError(f"unknown merge mode: {mode}")
    # Written aside first: the days to replace are those it was read from.
    merged = materialize(merged.repartition(DAY))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table)
