"""Boundary cases of the per-row expressions."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schema as S
from hourcast.functions import columns as C


def values(spark, data, ddl, expr):
    df = spark.createDataFrame([(v,) for v in data], ddl)
    return [r[0] for r in df.select((F.expr(expr) if isinstance(expr, str) else expr).alias("out")).collect()]


def test_pressure_mask_keeps_bounds(spark):
    got = values(spark, [930, 931, 1051, 1052, None], "x int", C.mask_pressure("x"))
    assert got == [None, 931, 1051, None, None]


def test_wind_mask_has_no_lower_bound(spark):
    got = values(spark, [-1.0, 50.0, 50.25], "x double", C.mask_wind("x"))
    assert got == [-1.0, 50.0, None]


def test_business_hour_classes(spark):
    got = values(spark, [8, 9, 13, 14, 16, 17, 20, 21, None], "x int", C.business_hour("x"))
    assert got == [0, 2, 2, 1, 1, 2, 2, 0, 0]


def test_weekday_class_thursday_friday(spark):
    days = [dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    got = values(spark, days, "d date", C.weekday_class("d"))
    assert got == [1, 2, 0, 0]


def test_event_time_offsets_and_junk(spark):
    raw = ["2015-01-01 00:00:00+01:00", "2015-01-01T00:00:00+01:00", "x", "", None,
           "2015-01-01 00:00:00", "2015-01-01 00:00:00Z", "2015-13-01 00:00:00+01:00"]
    got = values(spark, raw, "s string", F.unix_seconds(C.event_time(F.col("s"))))
    expected = int(dt.datetime(2014, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected, expected, None, None, None, None, None, None]


def test_calendar_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704412800,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        row = df.select(*[F.expr(sql).alias(name) for name, sql in C.calendar_columns("ts").items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2024-01-05 00:00 UTC is a Friday.
    assert (row.day, row.month, row.year, row.weekday, row.hour, row.business_hour) == (5, 1, 2024, 2, 0, 0)


def test_coal_total_nulls(spark):
    df = spark.createDataFrame([(3.0, 4.0), (3.0, None)], "generation_fossil_hard_coal double, generation_fossil_brown_coal_lignite double")
    assert [r[0] for r in df.selectExpr(C.coal_total()).collect()] == [7.0, None]


def test_temperature_features(spark):
    row = {S.city_column("temp", c): 280.0 for c in S.CITIES}
    row.update({"temp_max_Barcelona": 280.0, "temp_min_Barcelona": 283.0})
    df = spark.createDataFrame([row])
    out = df.selectExpr(f"{C.temp_weighted()} AS w", f"{C.temp_range('Barcelona')} AS r").first()
    assert abs(out.w - 280.0) < 1e-9 and out.r == 3.0
    none = df.withColumn("temp_Madrid", F.lit(None).cast("double")).selectExpr(C.temp_weighted()).first()[0]
    assert none is None
    assert abs(sum(S.temperature_weights().values()) - 1.0) < 1e-12


def test_curated_names():
    assert S.curated_name("generation fossil brown coal/lignite") == "generation_fossil_brown_coal_lignite"
    assert S.curated_name("generation hydro run-of-river and poundage") == "generation_hydro_run_of_river_and_poundage"
    assert len(S.ENERGY_COLUMNS) == 19 and len(S.WEATHER_COLUMNS) == 69 and len(S.MERGED_COLUMNS) == 84
