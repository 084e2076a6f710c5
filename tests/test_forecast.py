"""Forecast windows and stored predictions, against hand-derived and brute-force results."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators import forecast as FC
from hourcast.plans import feeds, forecasting
from tests import brute_force as R


def mean_price_bundle(n):
    """A one-feature bundle whose model is the mean price of the window."""
    return FC.Bundle(
        bundle_id=1, name="mean", features=["f1"], x_offset=[0.0], x_scale=[1.0], pca_mean=[0.0],
        loadings=[[1.0]], y_offset=0.0, y_scale=1.0, weights=[[0.0, 1.0 / n] for _ in range(n)], bias=0.0,
    )


def test_alignment_follows_store_then_score(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    prices = [3, 6, 9, 12, 15, 18, 21]
    rows = [
        (7, base + dt.timedelta(hours=h), float(p), None if h == 3 else 1.0)
        for h, p in enumerate(prices)
    ]
    # A second series with one row checks that series do not mix.
    rows.append((8, base, 100.0, 1.0))
    merged = spark.createDataFrame(rows, "series_id long, timestamp timestamp, price_actual double, f1 double")
    out = FC.score_rows(merged, mean_price_bundle(3)).orderBy("series_id", "timestamp").collect()
    series7 = [r for r in out if r.series_id == 7]
    assert [round(r.predicted_price, 9) for r in series7] == [0, 0, 0, 6, 6, 10, 14]
    assert [None if r.forecast is None else round(r.forecast, 9) for r in series7] == [None, None, 6, None, 10, 14, 18]
    assert [r for r in out if r.series_id == 8][0].predicted_price == 0.0


def test_batch_forecast_matches_sequential_scorer(spark, small_dir):
    b = forecasting.bundle(spark, small_dir)
    steps = FC.with_steps(feeds.join_feeds(spark, small_dir), b).select("series_id", "timestamp", "step")
    per_series = {}
    for r in steps.orderBy("series_id", "timestamp").collect():
        per_series.setdefault(r.series_id, []).append((r.timestamp, None if r.step is None else np.array(r.step)))
    weights = np.array([w for row in b.weights for w in row])
    expected = R.stored_forecasts(per_series, weights, b.bias, b.window_length)
    expected = {k: (v * b.y_scale + b.y_offset if v != 0.0 else 0.0) for k, v in expected.items()}
    got = {(r.series_id, r.timestamp): r.predicted_price for r in forecasting.batch_forecast(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    worst = max(abs(got[k] - expected[k]) / max(1.0, abs(expected[k])) for k in got)
    assert worst < 1e-9


def test_steps_match_numpy(spark, tiny_dir):
    b = forecasting.bundle(spark, tiny_dir)
    rows = FC.with_steps(feeds.join_feeds(spark, tiny_dir), b).filter("complete").select(
        "price_actual", F.array(*FC.feature_values(b)).alias("x"), "scaled", "step").collect()
    assert rows
    off, sc, mean, load = map(np.array, (b.x_offset, b.x_scale, b.pca_mean, b.loadings))
    for r in rows:
        z = (np.array(r.x) - off) / sc
        np.testing.assert_allclose(r.scaled, z, rtol=1e-12)
        np.testing.assert_allclose(r.step[:-1], load @ (z - mean), rtol=1e-9, atol=1e-9)
        # Unscaling the last value gives the price back.
        assert abs(r.step[-1] * b.y_scale + b.y_offset - r.price_actual) < 1e-9 * max(1, abs(r.price_actual))


def test_windows_are_last_complete_steps(spark, small_dir):
    windows = forecasting.sequence_windows(spark, small_dir)
    counts = forecasting.complete_merged_rows(spark, small_dir)
    assert windows.count() == counts.agg(F.sum("windows")).first()[0]
    row = windows.first()
    assert len(row.window) == 24 and all(len(s) == 9 for s in row.window)


def test_forecasts_use_only_what_was_known(spark):
    base, n = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 3
    late = {2: 5, 4: 30, 7: 9}
    hour = lambda h: base + dt.timedelta(hours=h)
    rows = [(1, hour(h), float(h), [1.0, float(h)], hour(h + late.get(h, 0))) for h in range(12)] + [(2, hour(0), 5.0, [1.0, 5.0], hour(0))]
    steps = spark.createDataFrame(rows, "series_id long, timestamp timestamp, price_actual double, step array<double>, known_at timestamp")
    found = {(r.series_id, r.timestamp.hour): (r.window_end and r.window_end.hour, r.predicted_price) for r in FC.forecasts_as_known(steps, mean_price_bundle(n)).collect()}
    expected = {(2, 0): (None, None)}
    for q in range(12):
        known = [h for h in range(q) if h + late.get(h, 0) <= q]
        expected[1, q] = (known[-1] if known else None, sum(known[-n:]) / n if len(known) >= n else None)
    assert found.keys() == expected.keys()
    for key, (end, price) in expected.items():
        assert found[key][0] == end and (found[key][1] is None) == (price is None) and abs((found[key][1] or 0) - (price or 0)) < 1e-9


def test_forecast_as_known_covers_complete_rows(spark, small_dir):
    import pyarrow.parquet as pq

    sent = {}
    for topic, key in (("energy", "time"), ("weather", "dt_iso")):
        path = f"{small_dir}/{topic}_msgs.parquet"
        at = dict(zip(*(pq.read_table(path, columns=["msg_id", "sent_at"]).to_pydict().values())))
        for msg_id, series, obj in R.decoded_messages(path):
            ts = obj and R.parse_time(obj.get(key))
            if ts:
                hours = sent.setdefault((series, ts.replace(tzinfo=None)), {})
                hours[topic] = min(hours.get(topic, at[msg_id]), at[msg_id])
    known = {key: max(hours.values()).replace(tzinfo=None) for key, hours in sent.items() if len(hours) == 2}
    rows = forecasting.forecast_as_known(spark, small_dir).collect()
    complete = {}
    for r in rows:
        complete.setdefault(r.series_id, []).append(r.timestamp)
    assert len(rows) > 2000
    for r in rows:
        usable = [t for t in complete[r.series_id] if t < r.timestamp and known[r.series_id, t] <= r.timestamp]
        assert r.window_end == max(usable, default=None) and (r.predicted_price is None) == (len(usable) < 24)


def test_windows_are_scored_in_the_memory_of_their_batch(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [3.0, 4.0])], "id int, v array<double>").coalesce(1)
    copied = FC.batch_matrix_udf(2, lambda x: x.sum(axis=1) + 100 * x.flags.owndata, T.DoubleType())
    doubled = FC.batch_matrix_udf(2, lambda x: x * 2, T.ArrayType(T.DoubleType()))
    found = rows.select("id", copied("v"), doubled("v")).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 3.0, [2.0, 4.0]), (2, None, None), (3, 7.0, [6.0, 8.0])]
