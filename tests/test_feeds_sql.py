"""Feed jobs compared value by value with their SQL statements run by DuckDB."""

import math

import duckdb
import pytest

from hourcast.plans import dashboard, energy_sql, feeds, quality, report_sql, reports, weather_sql


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for table in ("energy_msgs", "weather_msgs"):
        c.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    return c


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows, sql_rows, n_keys):
    got = {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in spark_rows}
    want = {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in sql_rows}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert all(same(g, w) for g, w in zip(got[k], row)), (k, got[k], row)


@pytest.mark.parametrize(
    "job, sql, n_keys",
    [
        (feeds.curate_energy, energy_sql.CURATE_ENERGY_SQL, 2),
        (quality.energy_null_hours, energy_sql.ENERGY_NULL_HOURS_SQL, 2),
        (dashboard.hourly_price_grid, energy_sql.HOURLY_PRICE_GRID_SQL, 2),
        (dashboard.daily_last_load, energy_sql.DAILY_LAST_LOAD_SQL, 2),
        (feeds.curate_weather, weather_sql.CURATE_WEATHER_SQL, 2),
        (feeds.join_feeds, weather_sql.JOIN_FEEDS_SQL, 2),
        (quality.rows_with_nulls, weather_sql.ROWS_WITH_NULLS_SQL, 2),
        (dashboard.panel_gas_price, report_sql.PANEL_GAS_PRICE_SQL, 2),
        (dashboard.panel_temperature, report_sql.PANEL_TEMPERATURE_SQL, 2),
        (dashboard.panel_wind, report_sql.PANEL_WIND_SQL, 2),
        (dashboard.panel_solar_price, report_sql.PANEL_SOLAR_PRICE_SQL, 2),
        (dashboard.auto_bucket_width, report_sql.AUTO_BUCKET_WIDTH_SQL, 1),
        (dashboard.daily_energy_summary, report_sql.DAILY_ENERGY_SUMMARY_SQL, 2),
        (quality.feed_coverage_gaps, report_sql.FEED_COVERAGE_GAPS_SQL, 1),
        (quality.weather_outlier_report, report_sql.WEATHER_OUTLIER_REPORT_SQL, 2),
        (reports.price_vs_weather_daily, report_sql.PRICE_VS_WEATHER_DAILY_SQL, 2),
        (reports.price_profile_by_business_hour, report_sql.PRICE_PROFILE_BY_BUSINESS_HOUR_SQL, 3),
        (reports.weather_long, report_sql.WEATHER_LONG_SQL, 3),
        (reports.weather_city_daily, report_sql.WEATHER_CITY_DAILY_SQL, 3),
    ],
)
def test_job_matches_sql(spark, small_dir, con, job, sql, n_keys):
    compare([tuple(r) for r in job(spark, small_dir).collect()], con.execute(sql).fetchall(), n_keys)
