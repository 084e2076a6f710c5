"""Report jobs compared with their SQL statements run by DuckDB on the same tables."""

import duckdb

from hourcast.plans import reports


def test_feed_head_matches_sql(spark, small_dir):
    con = duckdb.connect()
    for table in ("energy_msgs", "weather_msgs"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    expected = {(r[0], r[1], r[2], r[4]) for r in con.execute(reports.FEED_HEAD_SQL).fetchall()}
    got = {(r.topic, r.msg_id, r.series_id, r.rank) for r in reports.feed_head(spark, small_dir).collect()}
    assert got == expected and len(got) == 10
