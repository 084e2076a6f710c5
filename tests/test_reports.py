"""Reports and audits against plain Python over the same messages."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.plans import dashboard, feeds, forecasting, io, quality, reports
from tests import brute_force as R


@pytest.fixture(scope="module")
def merged(spark, small_dir):
    return {(r.series_id, r.timestamp): r for r in feeds.join_feeds(spark, small_dir).collect()}


@pytest.fixture(scope="module")
def pairs(spark, small_dir, merged):
    """Per bundle, series and time: actual price and stored forecast, by walking
    through each series."""
    out = {}
    for bundle_id, b in forecasting.bundles(spark, small_dir).items():
        forecast = {(r.series_id, r.timestamp): r.forecast for r in forecasting.score_windows(spark, small_dir, [bundle_id]).collect()}
        for series in {key[0] for key in merged}:
            last, complete = None, 0
            for key in sorted(k for k in merged if k[0] == series):
                row = merged[key]
                if row.price_actual is None or any(row[c] is None for c in b.columns):
                    continue
                if complete >= 24:
                    out[bundle_id, *key] = (row.price_actual, forecast[last])
                last, complete = key, complete + 1
    return out


def close(found, expected):
    assert found.keys() == expected.keys()
    for key in found:
        assert found[key] == pytest.approx(expected[key], rel=1e-9, abs=1e-9, nan_ok=True)


def errors_by(pairs, key):
    groups = defaultdict(list)
    for (bundle, series, ts), (actual, predicted) in pairs.items():
        groups[key(bundle, series, ts)].append(predicted - actual)
    return {k: (len(e), np.sqrt(np.mean(np.square(e))), np.mean(np.abs(e)), np.mean(e)) for k, e in groups.items()}


def test_actual_vs_forecast(spark, small_dir, pairs):
    found = {(r.bundle_id, r.series_id, r.timestamp): (r.actual, r.predicted) for r in forecasting.actual_vs_forecast(spark, small_dir).collect()}
    close(found, {k: v for k, v in pairs.items() if k[0] == 101})


def test_forecast_panel(spark, small_dir):
    predicted = {(r.series_id, r.timestamp): r.predicted_price for r in forecasting.batch_forecast(spark, small_dir).collect()}
    prices = {(series, ts.replace(tzinfo=None)): row["price_actual"] for (series, ts), row in R.curate_energy(small_dir).items()}
    low = lambda values: min((v for v in values if v is not None), default=None)
    for r in dashboard.panel_price_forecast(spark, small_dir).collect():
        inside = lambda table: [v for (series, ts), v in table.items() if series == r.series_id and r.bucket_start <= ts < r.bucket_start + dt.timedelta(days=1)]
        assert r.min_price_actual == low(inside(prices)) and r.min_predicted_price == pytest.approx(low(inside(predicted)), rel=1e-9)


def test_contiguous_windows(spark, small_dir, merged):
    b, expected = forecasting.bundle(spark, small_dir), {}
    for series in {key[0] for key in merged}:
        times = sorted(ts for (s, ts), row in merged.items() if s == series and row.price_actual is not None and all(row[c] is not None for c in b.columns))
        if times:
            spans = [b - a for a, b in zip(times, times[23:])]
            expected[series] = (len(spans), sum(span == dt.timedelta(hours=23) for span in spans))
    assert {r.series_id: tuple(r)[1:] for r in forecasting.contiguous_windows(spark, small_dir).collect()} == expected


def test_column_profile_and_inferred_csv(spark, small_dir):
    energy = R.curate_energy(small_dir)
    found = {r.column_name: r for r in quality.column_profile(spark, small_dir).collect() if r.table_name == "energy"}
    assert list(found) == S.ENERGY_COLUMNS and {r.rows for r in found.values()} == {len(energy)}
    assert all(found[c].non_null == sum(row[c] is not None for row in energy.values()) for c in S.ENERGY_COLUMNS[2:])
    inferred = io.csv_scan_inferred(spark, small_dir)
    assert dict(inferred.dtypes)["series_id"] == "bigint" and dict(inferred.dtypes)["timestamp"] == "timestamp"
    assert inferred.agg(F.sum("price_actual")).first()[0] == pytest.approx(sum(r["price_actual"] or 0 for r in energy.values()))


def test_field_audits(spark, small_dir):
    objects = {t: [o for _, _, o in R.decoded_messages(f"{small_dir}/{t}_msgs.parquet") if o is not None] for t in ("energy", "weather")}
    empty = {(t, f) for t, feed in S.FEEDS.items() for f in feed.fields if all(o.get(f) is None for o in objects[t])}
    assert {tuple(r) for r in quality.all_null_columns(spark, small_dir).collect()} == empty and empty
    present = Counter((t, key) for t in objects for o in objects[t] for key in o)
    nulls = Counter((t, key) for t in objects for o in objects[t] for key, value in o.items() if value is None)
    for r in quality.payload_schema_audit(spark, small_dir).collect():
        assert (r.present, r.nulls) == (present[r.topic, r.key_name], nulls[r.topic, r.key_name])


def test_shape_audit(spark, small_dir, merged):
    found = {r.stage: (r.rows, r.columns) for r in quality.shape_audit(spark, small_dir).collect()}
    expected = {}
    for topic, key in (("energy", S.ENERGY_TIME_KEY), ("weather", S.WEATHER_TIME_KEY)):
        path = f"{small_dir}/{topic}_msgs.parquet"
        decoded = R.decoded_messages(path)
        expected |= {f"{topic}_messages": len(decoded), f"{topic}_objects": sum(o is not None for *_, o in decoded), f"{topic}_curated": len(R.first_deliveries(path, key))}
    windows = forecasting.complete_merged_rows(spark, small_dir).agg(F.sum("complete"), F.sum("windows")).first()
    expected |= {"joined": len(merged), "predictions": len(merged), "complete": windows[0], "windows": windows[1]}
    assert {stage: rows for stage, (rows, _) in found.items()} == expected
    assert found["energy_curated"][1] == 19 and found["joined"][1] == 84


def test_wide_weather_is_the_long_table_pivoted(spark, small_dir):
    curated = {(r.series_id, r.timestamp): r for r in feeds.curate_weather(spark, small_dir).collect()}
    rows = reports.weather_long_to_wide(spark, small_dir).collect()
    assert len(rows) == len(curated)
    assert all(r[c] == curated[r.series_id, r.timestamp][c] for r in rows for c in r.asDict())


def test_generation_mix_and_price_quantiles(spark, small_dir):
    days, months = defaultdict(Counter), defaultdict(list)
    for (series, ts), row in R.curate_energy(small_dir).items():
        if all(row[c] is not None for c in S.ENERGY_GENERATION_COLUMNS):
            days[series, ts.date()].update({c: row[c] for c in S.ENERGY_GENERATION_COLUMNS})
        if row["price_actual"] is not None:
            months[series, ts.date().replace(day=1)].append(row["price_actual"])
    found = {(r.series_id, r.day_start.date(), r.source): r.share for r in reports.daily_generation_mix(spark, small_dir).collect()}
    close(found, {(*key, c): day[c] / sum(day.values()) for key, day in days.items() for c in S.ENERGY_GENERATION_COLUMNS})
    for r in reports.approx_price_quantiles(spark, small_dir).collect():
        prices = sorted(months[r.series_id, r.month_start.date()])
        assert r.n == len(prices)
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert np.searchsorted(prices, value, "left") - 1 <= share * r.n <= np.searchsorted(prices, value, "right") + 1


def test_exports_hold_the_cleaned_feeds(spark, small_dir):
    nulls = {(r.series_id, r.timestamp) for r in quality.energy_null_hours(spark, small_dir).collect()}
    kept = {
        feed: {tuple(r) for r in table.select(*S.KEYS).collect()} - nulls
        for feed, table in (("energy", feeds.curate_energy(spark, small_dir)), ("weather", feeds.curate_weather(spark, small_dir)))
    }
    assert Counter(r.feed for r in quality.clean_feeds_offline(spark, small_dir).collect()) == {feed: len(keys) for feed, keys in kept.items()}
    assert {r.feed: r.n_rows for r in io.export_feeds_csv(spark, small_dir).collect()} == {feed: len(keys) for feed, keys in kept.items()}


def test_decoded_messages_are_the_complete_rows(spark, small_dir, merged):
    b = forecasting.bundle(spark, small_dir)
    complete = {key for key, row in merged.items() if row.price_actual is not None and all(row[c] is not None for c in b.columns)}
    assert {(r.series_id, r.timestamp) for r in io.decode_merged_messages(spark, small_dir).collect()} == complete
