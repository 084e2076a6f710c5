"""Dashboard bucketing and quality operators on small hand-built rows and brute force."""

import datetime as dt

from pyspark.sql import functions as F

from hourcast.operators import dashboard as D
from hourcast.operators import quality as Q
from hourcast.plans import quality
from hourcast.sources import messages as M
from hourcast import schema as S
from tests import brute_force as R

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hours(h):
    return BASE + dt.timedelta(hours=h)


def test_last_skips_nulls_and_empty_buckets_are_filled(spark):
    rows = [(1, hours(0), 5.0), (1, hours(2), None), (1, hours(4), 7.0), (2, hours(1), 3.0)]
    view = spark.createDataFrame(rows, "series_id long, timestamp timestamp, v double")
    out = D.panel(view, 3600, {"last_v": D.bucket_last(F.col("v")), "min_v": D.bucket_min(F.col("v"))})
    got = {(r.series_id, r.bucket_start.hour): (r.last_v, r.min_v) for r in out.collect()}
    assert got == {
        (1, 0): (5.0, 5.0), (1, 1): (None, None), (1, 2): (None, None), (1, 3): (None, None),
        (1, 4): (7.0, 7.0), (2, 1): (3.0, 3.0),
    }
    daily = D.panel(view, 86400, {"last_v": D.bucket_last(F.col("v"))}).collect()
    assert {(r.series_id, r.last_v) for r in daily} == {(1, 7.0), (2, 3.0)}


def test_auto_bucket_width(spark):
    rows = [(1, hours(0)), (1, hours(50)), (2, hours(0)), (2, hours(5000))]
    view = spark.createDataFrame(rows, "series_id long, timestamp timestamp")
    got = {r.series_id: (r.interval_hours, r.n_buckets) for r in D.auto_bucket_width(view, 100).collect()}
    # 51 hourly buckets fit in 100; 5001 hours need weekly buckets (30 of them).
    assert got[1] == (1, 51)
    assert got[2][0] == 168 and got[2][1] <= 100


def test_purge_removes_energy_null_hours_from_both_feeds(spark):
    energy = spark.createDataFrame([(1, hours(1)), (1, hours(2))], "series_id long, timestamp timestamp")
    weather = spark.createDataFrame([(1, hours(1)), (1, hours(2))], "series_id long, timestamp timestamp")
    bad = spark.createDataFrame([(1, hours(1))], "series_id long, timestamp timestamp")
    assert [r.timestamp.hour for r in Q.purge_keys(energy, bad).collect()] == [2]
    assert [r.timestamp.hour for r in Q.purge_keys(weather, bad).collect()] == [2]
    assert [r.timestamp.hour for r in Q.rows_at_keys(weather, bad).collect()] == [1]


def _usable_python(path, time_key):
    out = []
    for msg_id, series, obj in R.decoded_messages(path):
        if obj is None:
            continue
        ts = R.parse_time(obj.get(time_key))
        if ts is not None:
            out.append((series, msg_id, ts))
    return out


def test_late_arrivals_and_replay_order_match_brute_force(spark, small_dir):
    msgs = _usable_python(f"{small_dir}/weather_msgs.parquet", S.WEATHER_TIME_KEY)
    by_series = {}
    for series, msg_id, ts in sorted(msgs, key=lambda r: r[1]):
        by_series.setdefault(series, []).append((msg_id, ts))
    expected_late = {}
    for series, items in by_series.items():
        newest, late, lag = None, 0, None
        for _, ts in items:
            if newest is not None and (newest - ts).total_seconds() > 3600:
                late += 1
                h = (newest - ts).total_seconds() / 3600
                lag = h if lag is None else max(lag, h)
            newest = ts if newest is None else max(newest, ts)
        expected_late[series] = (len(items), late, lag)
    decoded = M.decode(M.read_topic(spark, small_dir, "weather"), S.WEATHER)
    # Small blocks force the carry across blocks to be exercised.
    got = {r.series_id: (r.messages, r.late, r.max_lag_hours) for r in Q.late_arrivals(decoded, "weather", block=64).collect()}
    assert got.keys() == expected_late.keys()
    for k, (n, late, lag) in expected_late.items():
        assert got[k][:2] == (n, late)
        assert (lag is None and got[k][2] is None) or abs(got[k][2] - lag) < 1e-9

    expected_rank = {}
    for series, items in by_series.items():
        for rank, (msg_id, _) in enumerate(sorted(items, key=lambda r: (r[1], r[0])), start=1):
            expected_rank[msg_id] = rank
    got_rank = {r.msg_id: r.replay_rank for r in Q.replay_order(decoded, block=64).collect()}
    assert got_rank == expected_rank


def test_delivery_report_counts(spark, small_dir):
    rows = quality.duplicate_delivery_report(spark, small_dir).collect()
    for r in rows:
        assert r.messages - r.resends >= r.hours and r.revised_hours <= r.hours
    energy = {r.series_id: r for r in rows if r.topic == "energy"}
    curated = quality.feed_coverage_gaps(spark, small_dir).collect()
    for c in curated:
        assert energy[c.series_id].hours == c.energy_hours


def _timed_payloads(path, time_key):
    import pyarrow.parquet as pq

    table = pq.read_table(path).to_pydict()
    decoded = R.decoded_messages(path)
    out = []
    for (msg_id, series, obj), payload in zip(decoded, table["payload"]):
        if obj is None:
            continue
        ts = R.parse_time(obj.get(time_key))
        if ts is not None:
            out.append((series, ts, msg_id, payload, obj))
    return out


def test_delivery_and_revision_reports_match_brute_force(spark, small_dir):
    rows = _timed_payloads(f"{small_dir}/energy_msgs.parquet", S.ENERGY_TIME_KEY)
    per_series, per_hour = {}, {}
    for series, ts, msg_id, payload, obj in rows:
        per_hour.setdefault((series, ts), []).append((msg_id, payload, obj))
    for (series, ts), items in per_hour.items():
        s = per_series.setdefault(series, [0, 0, 0, 0])
        payloads = [p for _, p, _ in items]
        s[0] += len(items)
        s[1] += 1
        s[2] += len(items) - len(set(payloads))
        s[3] += len(set(payloads)) >= 2
    got = {r.series_id: [r.messages, r.hours, r.resends, r.revised_hours]
           for r in quality.duplicate_delivery_report(spark, small_dir).collect() if r.topic == "energy"}
    assert got == per_series

    expected = {}
    for (series, ts), items in per_hour.items():
        if len({p for _, p, _ in items}) < 2:
            continue
        items.sort(key=lambda r: r[0])
        price = lambda obj: R.number(obj, S.ENERGY_TARGET)
        expected[(series, ts.replace(tzinfo=None))] = (
            len(items), items[0][0], items[-1][0], price(items[0][2]), price(items[-1][2]))
    got = {(r.series_id, r.timestamp): (r.deliveries, r.first_msg_id, r.last_msg_id, r.first_price, r.last_price)
           for r in quality.energy_revision_report(spark, small_dir).collect()}
    assert got == expected


def test_arrival_delay_quantiles_are_data_ranks(spark, small_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_dir}/weather_msgs.parquet").to_pydict()
    sent = dict(zip(table["msg_id"], table["sent_at"]))
    delays = {}
    for series, ts, msg_id, _, _ in _timed_payloads(f"{small_dir}/weather_msgs.parquet", S.WEATHER_TIME_KEY):
        delays.setdefault(series, []).append((sent[msg_id] - ts).total_seconds() / 3600)
    rows = [r for r in quality.arrival_delay_quantiles(spark, small_dir).collect() if r.topic == "weather"]
    assert {r.series_id for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.series_id])
        n = len(values)
        assert r.n == n and abs(r.max_hours - values[-1]) < 1e-9
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_daily_steps_ignore_clock_changes(spark):
    days = [1679702400 + 86400 * n for n in (0, 3)] + [1698451200 + 86400 * n for n in (0, 3)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        rows = spark.createDataFrame([(i // 2, day, 1) for i, day in enumerate(days)], "series_id long, s long, v int")
        filled = D.fill_gaps(rows.selectExpr("series_id", "timestamp_seconds(s) AS t", "v"), "t", 86400, ["v"])
        found = sorted(r.s for r in filled.selectExpr("unix_seconds(t) AS s").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [days[0] + 86400 * n for n in range(4)] + [days[2] + 86400 * n for n in range(4)]
