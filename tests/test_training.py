"""Training, backtests and drift against numpy on the same merged rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hourcast.operators import drift
from hourcast.operators import forecast as FC
from hourcast.operators import recurrent as RN
from hourcast.plans import feeds, forecasting, reports, training

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module")
def merged(spark, small_dir):
    table = feeds.join_feeds(spark, small_dir).toPandas()
    return table.sort_values(["series_id", "timestamp"], ignore_index=True)


@pytest.fixture(scope="module")
def complete(merged):
    return merged.dropna(subset=["price_actual", *training.FEATURES]).reset_index(drop=True)


def cutoff(merged, share):
    first, last = merged["timestamp"].min(), merged["timestamp"].max()
    return (first + (last - first) * share).floor("h")


class Model:
    """Scaling, components and steps fitted on some rows with numpy."""

    def __init__(self, rows):
        x, y = rows[training.FEATURES].to_numpy(float), rows["price_actual"].to_numpy()
        self.low, self.span = x.min(axis=0), np.ptp(x, axis=0)
        self.span[self.span == 0] = 1
        self.y_low, self.y_span = y.min(), np.ptp(y) or 1.0
        z = (x - self.low) / self.span
        self.mean = z.mean(axis=0)
        self.loadings = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))[1][:, ::-1][:, :8]

    def windows(self, rows):
        """Per series: times, windows ending there, and scaled prices."""
        for series, own in rows.groupby("series_id"):
            z = (own[training.FEATURES].to_numpy(float) - self.low) / self.span - self.mean
            y = (own["price_actual"].to_numpy() - self.y_low) / self.y_span
            steps = np.column_stack([z @ self.loadings, y])
            full = [steps[i - 23 : i + 1].ravel() if i >= 23 else None for i in range(len(own))]
            yield series, own["timestamp"].to_numpy(), full, y


def ridge(x, y, penalty=1.0):
    mean, level = x.mean(axis=0), y.mean()
    weights = np.linalg.solve((x - mean).T @ (x - mean) + penalty * np.eye(x.shape[1]), (x - mean).T @ (y - level))
    return lambda v: (v - mean) @ weights + level


def rms(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_backtest_equals_fitting_each_fold(spark, small_dir, merged, complete):
    found = {r.fold: r for r in training.backtest_forecaster(spark, small_dir).collect()}
    starts = [cutoff(merged, f / 5) for f in range(1, 5)] + [merged["timestamp"].max() + HOUR]
    assert sorted(found) == [1, 2, 3, 4]
    for fold in found:
        start, end = starts[fold - 1 : fold + 1]
        model = Model(complete[complete["timestamp"] < start])
        x, y, last, when = [], [], [], []
        for _, times, windows, prices in model.windows(complete):
            for i in range(23, len(times) - 1):
                x.append(windows[i]), y.append(prices[i + 1]), last.append(prices[i]), when.append(times[i + 1])
        x, y, last, when = np.array(x), np.array(y), np.array(last), np.array(when)
        train, test = when < np.datetime64(start), (when >= np.datetime64(start)) & (when < np.datetime64(end))
        row = found[fold]
        assert (pd.Timestamp(row.test_start), row.n_train, row.n_test) == (start, train.sum(), test.sum())
        assert row.rmse == pytest.approx(rms(ridge(x[train], y[train])(x[test]) - y[test]) * model.y_span, rel=1e-6)
        assert row.persistence_rmse == pytest.approx(rms(last[test] - y[test]) * model.y_span, rel=1e-9)


def test_next_day_equals_a_fit_per_distance(spark, small_dir, merged, complete):
    cut = cutoff(merged, 0.7)
    model = Model(complete[complete["timestamp"] < cut])
    found = {(r.series_id, r.horizon): r for r in training.next_day_forecast(spark, small_dir).collect()}
    series = list(model.windows(complete))
    for horizon in (1, 7, 24):
        x, y, late = [], [], []
        for _, times, windows, prices in series:
            at = {t: p for t, p in zip(times, prices)}
            for t, window in zip(times, windows):
                label = t + np.timedelta64(horizon, "h")
                if window is not None and label in at:
                    x.append(window), y.append(at[label]), late.append(label >= np.datetime64(cut))
        x, y, late = np.array(x), np.array(y), np.array(late)
        expected = rms(ridge(x[~late], y[~late])(x[late]) - y[late]) * model.y_span
        predict = ridge(x, y)
        for name, times, windows, _ in series:
            if windows[-1] is None:
                assert (name, horizon) not in found
                continue
            row = found[name, horizon]
            assert row.rmse == pytest.approx(expected, rel=1e-6)
            assert pd.Timestamp(row.timestamp) == pd.Timestamp(times[-1]) + horizon * HOUR
            assert row.predicted_price == pytest.approx(predict(windows[-1]) * model.y_span + model.y_low, rel=1e-6)


def logistic(v):
    return 1 / (1 + np.exp(-v))


def one_window(window, weights):
    h, c = [0.0] * 8, [0.0] * 8
    for x in window:
        v = np.array([*x, *h, 1.0])
        a = [[float(weights[g, m] @ v) for m in range(8)] for g in range(4)]
        c = [logistic(a[1][m]) * c[m] + logistic(a[0][m]) * np.tanh(a[2][m]) for m in range(8)]
        h = [logistic(a[3][m]) * np.tanh(c[m]) for m in range(8)]
    return float(np.mean(h))


def test_recurrent_forecast_equals_a_loop_per_window(spark, small_dir):
    weights = np.array([[[0.3 * np.sin(g * m * k) for k in range(1, 19)] for m in range(1, 9)] for g in range(1, 5)])
    np.testing.assert_allclose(RN.stand_in_weights(9), weights)
    b = forecasting.bundle(spark, small_dir)
    rows = FC.score_rows(feeds.join_feeds(spark, small_dir), b, score=RN.scorer(b, weights)).select("series_id", "timestamp", "complete", "window", "predicted_price")
    stored = {(r.series_id, r.timestamp): r.predicted_price for r in forecasting.lstm_forecast(spark, small_dir).collect()}
    pending = {}
    for i, r in enumerate(rows.orderBy("series_id", "timestamp").collect()):
        assert stored[r.series_id, r.timestamp] == pytest.approx(pending.get(r.series_id, 0.0), abs=1e-9)
        if r.complete:
            pending[r.series_id] = one_window(r.window, weights) * b.y_scale + b.y_offset if r.window else 0.0


def test_a_later_row_never_changes_an_earlier_recurrent_forecast(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    bundle = FC.Bundle(1, "m", ["f1"], [0.0], [1.0], [0.0], [[1.0]], 0.0, 1.0, [[0.0, 0.0]] * 3, 0.0)
    score = RN.scorer(bundle, RN.stand_in_weights(2))

    def forecasts(changed):
        rows = [(1, base + dt.timedelta(hours=h), 9.0 if h == changed else float(h % 3), 1.0) for h in range(12)]
        table = spark.createDataFrame(rows, "series_id long, timestamp timestamp, price_actual double, f1 double")
        return [r.predicted_price for r in FC.score_rows(table, bundle, score=score).orderBy("timestamp").collect()]

    before, after = forecasts(None), forecasts(6)
    assert before[:7] == after[:7] and before[7:10] != after[7:10]


def test_trained_network_beats_a_constant(spark, small_dir, tmp_path):
    out = str(tmp_path / "lstm")
    rows = training.train_lstm(spark, small_dir, out)
    assert rows.count() == 576 and all(np.isfinite(r.value) for r in rows.collect())
    errors = {r.split: r for r in training.lstm_errors(spark, small_dir, out).collect()}
    train = training.lstm_examples(spark, small_dir).where("split = 'train'")
    constant = train.agg(F.stddev_pop("label")).first()[0] * forecasting.bundle(spark, small_dir).y_scale
    assert errors["train"].rmse <= 0.8 * constant and errors.keys() == {"train", "validation", "test"}
    learned, stand_in = (forecasting.lstm_forecast(spark, small_dir, w) for w in (out, None))
    assert learned.exceptAll(stand_in).count() > 0


def test_gradient_of_the_network(spark):
    # One plain gradient step must lower the error of random examples.
    dice = np.random.default_rng(1)
    x, y, weights = dice.normal(size=(40, 5, 3)), dice.uniform(size=40), dice.normal(0, 0.3, (4, 8, 12))
    examples = spark.createDataFrame([("train", r.ravel().tolist(), float(v)) for r, v in zip(x, y)], "split string, window array<double>, label double").coalesce(1)
    found = examples.select("window", "label").mapInPandas(RN._trainer(weights, 5, 1e-3, 40, 0), "n long, weights array<double>").first()
    # The first step moves each weight by the rate against the sign of its gradient.
    run, moved = RN.run_network(), np.array(found.weights).reshape(weights.shape) - weights
    loss = lambda w: np.mean((run(x, w)[0] - y) ** 2)
    for at in [(0, 1, 2), (1, 0, 11), (2, 7, 5), (3, 4, 0), (2, 2, 9)]:
        tilt = np.zeros_like(weights)
        tilt[at] = 1e-5
        slope = (loss(weights + tilt) - loss(weights - tilt)) / 2e-5
        assert np.sign(moved[at]) == -np.sign(slope)


def test_drift_equals_sorted_samples(spark, small_dir, merged):
    cuts = [cutoff(merged, 0.7), cutoff(merged, 0.85)]
    split = np.select([merged["timestamp"] < cuts[0], merged["timestamp"] < cuts[1]], ["train", "validation"], "test")
    found = {(r.feature, r.split): r for r in training.feature_drift(spark, small_dir).collect()}
    assert len(found) == 2 * 77
    for (feature, later), row in found.items():
        a, b = (merged.loc[split == s, feature].dropna().to_numpy(float) for s in ("train", later))
        values = np.union1d(a, b)
        gap = np.abs(np.searchsorted(np.sort(a), values, "right") / len(a) - np.searchsorted(np.sort(b), values, "right") / len(b)).max()
        assert (row.n_train, row.n) == (len(a), len(b))
        assert (row.distance, row.mean_train, row.mean) == pytest.approx((gap, a.mean(), b.mean()), rel=1e-9)


def test_drift_with_ties_and_missing_values(spark):
    rows = [("train", 1.0, None), ("train", 1.0, None), ("train", 2.0, 5.0), ("test", 1.0, None), ("test", 3.0, None), ("test", None, None)]
    table = spark.createDataFrame(rows, "split string, a double, b double")
    found = {r.feature: tuple(r)[1:] for r in drift.distribution_drift(table, ["a", "b"]).collect()}
    # No row is in the validation split; b has no value in the test split.
    assert found["a"] == ("test", 3, 2, 4 / 3, 2.0, 0.5) and found["b"] == ("test", 1, 0, 5.0, None, None)


def test_temperature_demand_correlation(spark, small_dir, merged):
    found = {(r.series_id, r.region): r for r in reports.temperature_demand_correlation(spark, small_dir).collect()}
    assert len(found) == 6 * merged["series_id"].nunique()
    for (series, region), row in found.items():
        own = merged[merged["series_id"] == series][["temp_weighted" if region == "weighted" else f"temp_{region}", "total_load_actual"]].dropna()
        assert row.n == len(own) and row.correlation == pytest.approx(own.corr().iloc[0, 1], abs=1e-9)


def test_large_partitions_need_fewer_passes(spark, monkeypatch):
    # Noise made up for the test, to which no network fits, so that training goes on to the end.
    dice, passes, trainer = np.random.default_rng(1), [], RN._trainer
    rows = [("train", [float(v) for v in dice.normal(size=10)], float(v)) for v in dice.normal(size=400)]
    examples = spark.createDataFrame(rows, "split string, window array<double>, label double").coalesce(1)
    monkeypatch.setattr(RN, "ROUND_EXAMPLES", 50)
    monkeypatch.setattr(RN, "_trainer", lambda *given: passes.append(given) or trainer(*given))
    assert RN.train(examples, 2, 5, rounds=60) is not None
    assert len(passes) <= 60 * 50 // 400 + 1


def test_examples_are_dealt_over_a_bounded_number_of_partitions(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(training, "PART_EXAMPLES", 20)
    monkeypatch.setattr(training, "MOST_PARTS", 3)
    few = training.lstm_examples(spark, tiny_dir)
    assert few.count() > 60 and few.rdd.getNumPartitions() == 3
