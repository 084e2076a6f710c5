"""Jobs that train, publish and watch over price models."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schema as S
from hourcast.operators import drift
from hourcast.operators import evaluate as E
from hourcast.operators import forecast as FC
from hourcast.operators import least_squares as LS
from hourcast.operators import quality as Q
from hourcast.operators import recurrent as RN
from hourcast.plans import evaluation, feeds, forecasting
from hourcast.session import materialize, new_output_dir

#: Merged columns that are model features: everything but the keys, the price
#: and the three-hour rain, which stations rarely report.
FEATURES = [c for c in S.MERGED_COLUMNS if c not in [*S.KEYS, "price_actual"] and not c.startswith("rain_3h_")]
WINDOW = 24
COMPONENTS = 8
#: Examples of the recurrent network in a partition, about, until there are
#: MOST_PARTS partitions; then these grow.
PART_EXAMPLES = 5000
MOST_PARTS = 48


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the price and each feature moved since the training period, to
    decide when to retrain."""
    columns = [c for c in S.MERGED_COLUMNS if c in FEATURES or c == "price_actual"]
    merged = materialize(feeds.join_feeds(spark, data_dir, columns))
    split = E.split_label(E.split_cutoffs(merged))
    return drift.distribution_drift(merged.select(split.alias("split"), *columns), columns)


def retrain_bundle(spark: SparkSession, data_dir: str, bundle_id: int = 201, bundle_name: str = "retrained", store: str | None = None) -> DataFrame:
    """Fits scaler, components and window model on the training period and
    publishes them in ``store``, a folder of bundles from which
    ``forecasting.batch_forecast(..., bundle_id, store)`` loads them. Returns
    the stored rows."""
    merged, _, cut, fitted, _ = evaluation.fitted(spark, data_dir, COMPONENTS)
    examples = E.window_examples(FC.score_rows(merged, fitted))
    train = examples.where(E.split_label(cut, F.col("label_timestamp")) == "train").select(F.flatten("window").alias("x"), "label")
    sums = LS.summed_products(train, lambda batch: [(0, LS.with_ones(np.stack(batch["x"].to_numpy()), batch["label"].to_numpy()))] if len(batch) else [])
    # A trace of a penalty, as some windows of a short history determine no single best model.
    model = LS.fit(sums[0], penalty=1e-9) if sums else np.zeros(WINDOW * (COMPONENTS + 1) + 1)
    fitted.bundle_id, fitted.name = bundle_id, bundle_name
    fitted.weights, fitted.bias = model[:-1].reshape(WINDOW, -1).tolist(), float(model[-1])
    return FC.publish_bundle(spark, fitted, store or new_output_dir(spark, "bundles"))


def train_lstm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains the recurrent network and stores its weights in ``out_dir``, from
    which ``forecasting.lstm_forecast(..., weights=out_dir)`` loads them. No
    rows without train examples."""
    out_dir = out_dir or new_output_dir(spark, "lstm")
    weights = RN.train(lstm_examples(spark, data_dir), COMPONENTS + 1, WINDOW)
    rows = [] if weights is None else RN.weight_rows(weights)
    spark.createDataFrame(rows, RN.WEIGHT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(RN.WEIGHT_SCHEMA).parquet(out_dir)


def lstm_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the default bundle with the next scaled price and its split.
    Their number alone decides over how many partitions they are dealt, and so
    what a network learns from them. A large partition is a row of blocks, each
    with hours of all series, as a network forgets what it saw long ago."""
    merged = materialize(feeds.join_feeds(spark, data_dir))
    split = E.split_label(E.split_cutoffs(merged), F.col("label_timestamp"))
    examples = E.window_examples(FC.score_rows(merged, forecasting.bundle(spark, data_dir)))
    examples = materialize(examples.select(*S.KEYS, split.alias("split"), F.flatten("window").alias("window"), "label"))
    n = examples.count()
    parts = min(1 + n // PART_EXAMPLES, MOST_PARTS)
    block = F.pmod(F.xxhash64(*S.KEYS, F.lit("block")), F.lit(max(n // parts // PART_EXAMPLES, 1)))
    return materialize(examples.repartition(parts, F.xxhash64(*S.KEYS)).sortWithinPartitions(block, *S.KEYS))


def lstm_errors(spark: SparkSession, data_dir: str, weights: str) -> DataFrame:
    """Error of a stored network per split, in price units."""
    network, b = RN.load_weights(spark.read.schema(RN.WEIGHT_SCHEMA).parquet(weights)), forecasting.bundle(spark, data_dir)
    examples = lstm_examples(spark, data_dir)
    found = RN.squared_errors(examples, network, WINDOW)
    return spark.createDataFrame([(split, n, mean**0.5 * b.y_scale) for split, (n, mean) in found.items()], "split string, n long, rmse double")


def _complete(merged: DataFrame) -> DataFrame:
    """Complete rows with their features as one array ``x``."""
    present = Q.all_present(["price_actual", *FEATURES])
    return merged.where(present).select(*S.KEYS, F.col("price_actual").alias("price"), F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("x"))


class Projection:
    """Min-max scaling followed by the leading components, as one affine map."""

    def __init__(self, low: np.ndarray, high: np.ndarray, sums: np.ndarray, unit_low: np.ndarray, unit_span: np.ndarray):
        """Price and features have the given ranges; ``sums`` are products of
        features that were scaled by ``unit_low`` and ``unit_span``."""
        span = np.where(high > low, high - low, 1.0)
        self.y_offset, self.y_scale = low[0], span[0]
        n, total = sums[-1, -1], sums[:-1, -1]
        ratio = unit_span / span[1:]
        covariance = (sums[:-1, :-1] - np.outer(total, total) / n) / n * np.outer(ratio, ratio)
        loadings = np.linalg.eigh(covariance)[1][:, ::-1][:, :COMPONENTS]
        mean = (total / n * unit_span + unit_low - low[1:]) / span[1:]
        self.matrix = loadings / span[1:, None]
        self.shift = -(low[1:] / span[1:] + mean) @ loadings


def _ranges(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Smallest and largest price and features per period."""
    values = [F.col("price"), *[F.col("x")[i] for i in range(len(FEATURES))]]
    found = rows.groupBy("period").agg(F.array(*map(F.min, values)).alias("low"), F.array(*map(F.max, values)).alias("high"))
    return {r["period"]: (np.array(r["low"]), np.array(r["high"])) for r in found.collect()}


def _projections(rows: DataFrame, uses: dict[int, list[int]]) -> dict[int, Projection]:
    """A projection per key of ``uses``, fitted on the listed periods of
    ``rows(period, price, x)``. Periods are summed up once for all of them."""
    ranges = _ranges(rows)
    if not ranges:
        return {}
    low, high = np.min([r[0] for r in ranges.values()], axis=0)[1:], np.max([r[1] for r in ranges.values()], axis=0)[1:]
    span = np.where(high > low, high - low, 1.0)

    def by_period(batch):
        scaled = (np.stack(batch["x"].to_numpy()) - low) / span if len(batch) else np.empty((0, len(low)))
        for period in batch["period"].unique():
            own = scaled[(batch["period"] == period).to_numpy()]
            yield int(period), np.column_stack([own, np.ones(len(own))])

    sums = LS.summed_products(rows.select("period", "x"), by_period)
    fitted = {}
    for key, periods in uses.items():
        held = [p for p in periods if p in sums]
        if held:
            fitted[key] = Projection(
                np.min([ranges[p][0] for p in held], axis=0), np.max([ranges[p][1] for p in held], axis=0), sum(sums[p] for p in held), low, span
            )
    return fitted


def _windows(rows: DataFrame, projections: list[Projection]) -> DataFrame:
    """Adds ``window``: the last 24 steps of each row's series, oldest first;
    a step holds components and scaled price of each projection in turn.
    Rows without a full window have NULL."""
    matrix = np.concatenate([np.pad(p.matrix, ((1, 0), (0, 1))) for p in projections], axis=1)
    shift = np.concatenate([np.append(p.shift, -p.y_offset / p.y_scale) for p in projections])
    for i, p in enumerate(projections):
        matrix[0, (i + 1) * (COMPONENTS + 1) - 1] = 1 / p.y_scale
    step = FC.batch_matrix_udf(len(FEATURES) + 1, lambda v: v @ matrix + shift, T.ArrayType(T.DoubleType()))
    steps = FC.by_series(rows.withColumn("step", step(F.concat(F.array("price"), "x"))).drop("x"))
    last = Window.partitionBy("series_id").orderBy("timestamp").rowsBetween(1 - WINDOW, 0)
    window = F.collect_list("step").over(last)
    return steps.withColumn("_steps", window).withColumn("window", F.when(F.size("_steps") == WINDOW, F.flatten("_steps"))).drop("_steps", "step")


def backtest_forecaster(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Retrains the price model at ``k`` - 1 successive cutoffs and measures its
    error on the period after each, beside simply repeating the last price.

    Messages are parsed once. Ranges, moments and products of examples are
    summed per period, and each fold adds up those of the periods before it.
    """
    merged = materialize(feeds.join_feeds(spark, data_dir, ["price_actual", *FEATURES]))
    cuts = E.split_cutoffs(merged, fractions=[Fraction(f, k) for f in range(1, k)])
    starts = merged.select(*[c.alias(f"c{i}") for i, c in enumerate(cuts)]).limit(1).collect()
    schema = "fold int, test_start timestamp, n_train bigint, n_test bigint, rmse double, persistence_rmse double"
    if not starts:
        return spark.createDataFrame([], schema)
    starts = list(starts[0])
    period = lambda ts: sum((F.unix_micros(ts) >= start).cast("int") for start in starts)
    rows = materialize(_complete(merged).withColumn("period", period("timestamp")))
    fitted = _projections(rows, {fold: list(range(fold)) for fold in range(1, k)})
    folds, width = sorted(fitted), COMPONENTS + 1
    if not folds:
        return spark.createDataFrame([], schema)
    following = Window.partitionBy("series_id").orderBy("timestamp")
    examples = _windows(rows, [fitted[fold] for fold in folds]).withColumns({"label": F.lead("price").over(following), "label_period": F.lead("period").over(following)})
    examples = examples.where("window IS NOT NULL AND label IS NOT NULL").select("window", "label", "label_period")
    scales = {fold: (fitted[fold].y_offset, fitted[fold].y_scale) for fold in folds}

    def by_fold(batch):
        if not len(batch):
            return
        steps, label, when = np.stack(batch["window"].to_numpy()).reshape(len(batch), WINDOW, len(folds), width), batch["label"].to_numpy(), batch["label_period"].to_numpy()
        for i, fold in enumerate(folds):
            offset, scale = scales[fold]
            matrix = LS.with_ones(steps[:, :, i].reshape(len(batch), -1), (label - offset) / scale)
            yield 2 * fold, matrix[when < fold]
            yield 2 * fold + 1, matrix[when == fold]

    sums = LS.summed_products(examples, by_fold)
    repeat = np.zeros(WINDOW * width + 1)
    repeat[-2] = 1
    out = []
    for fold in folds:
        train, test = sums.get(2 * fold), sums.get(2 * fold + 1)
        if train is not None and test is not None:
            scale = scales[fold][1]
            errors = [LS.root_mean_square(test, model) * scale for model in (LS.fit(train), repeat)]
            out.append((fold, starts[fold - 1], int(train[-2, -2]), int(test[-2, -2]), *map(float, errors)))
    found = spark.createDataFrame(out, schema.replace("test_start timestamp", "test_start bigint"))
    return found.withColumn("test_start", F.timestamp_micros("test_start"))


def next_day_forecast(spark: SparkSession, data_dir: str, horizons: int = 24) -> DataFrame:
    """Price of each series for every one of the next 24 hours after its last
    complete row, with the error to expect at each distance.

    Each distance has its own linear model over the last 24 complete rows. The
    expected error is that of a model fitted on the training period alone, over
    all later examples.
    """
    merged = materialize(feeds.join_feeds(spark, data_dir, ["price_actual", *FEATURES]))
    rows = materialize(_complete(merged).withColumn("period", (E.split_label(E.split_cutoffs(merged)) != "train").cast("int")))
    fitted = _projections(rows, {0: [0]})
    schema = "series_id bigint, horizon int, timestamp timestamp, predicted_price double, rmse double"
    if not fitted:
        return spark.createDataFrame([], schema)
    p, hour = fitted[0], 3_600_000_000
    y_offset, y_scale = p.y_offset, p.y_scale
    at = F.unix_micros("timestamp")
    windows = _windows(rows, [p]).withColumn("at", at)
    ahead = Window.partitionBy("series_id").orderBy("at").rangeBetween(1, horizons * hour)
    later = F.collect_list(F.struct(F.col("at"), "price", "period")).over(ahead)
    windows = windows.withColumn("later", later).where("window IS NOT NULL")
    exact = F.filter("later", lambda r: (r["at"] - F.col("at")) % hour == 0)
    labels = windows.select(
        "window", F.transform(exact, lambda r: F.floor((r["at"] - F.col("at")) / hour).cast("int")).alias("hours"),
        F.transform(exact, lambda r: r["price"]).alias("prices"), F.transform(exact, lambda r: r["period"]).alias("periods"),
    )

    def by_horizon(batch):
        if not len(batch):
            return
        x = np.stack(batch["window"].to_numpy())
        row = np.repeat(np.arange(len(batch)), batch["hours"].map(len))
        hours, prices, periods = (np.concatenate(batch[c].to_numpy()) for c in ("hours", "prices", "periods"))
        for h in range(1, horizons + 1):
            for late in (0, 1):
                some = (hours == h) & (periods == late)
                yield 2 * h + late, LS.with_ones(x[row[some]], (prices[some] - y_offset) / y_scale)

    sums = LS.summed_products(labels, by_horizon)
    models, errors = {}, {}
    for h in range(1, horizons + 1):
        parts = [sums[key] for key in (2 * h, 2 * h + 1) if key in sums]
        if parts:
            models[h] = LS.fit(sum(parts))
            errors[h] = LS.root_mean_square(parts[1], LS.fit(parts[0])) * y_scale if len(parts) == 2 else None
    if not models:
        return spark.createDataFrame([], schema)
    matrix = np.column_stack(list(models.values()))
    score = FC.batch_matrix_udf(len(matrix) - 1, lambda x: (x @ matrix[:-1] + matrix[-1]) * y_scale + y_offset, T.ArrayType(T.DoubleType()))
    latest = windows.groupBy("series_id").agg(F.max_by("window", "at").alias("window"), F.max("at").alias("at"))
    known = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lit(errors[h]).cast("double").alias("rmse")) for h in models])
    priced = latest.select("series_id", "at", F.inline(F.arrays_zip(known.alias("model"), score("window").alias("price"))))
    return priced.select(
        "series_id", "model.horizon", F.timestamp_micros(F.col("at") + F.col("model.horizon") * hour).alias("timestamp"), F.col("price").alias("predicted_price"), "model.rmse"
    )
