"""Next-hour price forecasting over the merged table.

A merged row is *complete* when its price and all model features are present.
Each complete row becomes a *step*: its features scaled per position,
projected onto the bundle's principal components, followed by the scaled
price. A window is the steps of the last ``n`` complete rows of a series
(oldest first, time gaps ignored), and a linear sequence model scores it into
the price of the next complete row. Every merged row then stores the forecast
made at the latest earlier complete row of its series, or 0 when none exists.

Model parameters come from a small, fixed-size parameter table, read once per
job behind a row-count check. Scaling is generated arithmetic; the two dense
products (projection onto components, window scoring) run as Arrow-batched
Arrow UDFs doing one matrix product per batch.

Per series the rows after de-duplication are bounded by the hours of the data
span, so windows partition by ``series_id`` alone. Ordinals of complete rows
let a RANGE frame collect exactly the last ``n`` complete steps without
separating complete and incomplete rows, so one shuffle serves the window,
the scoring and the alignment.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schema as S
from hourcast.functions.columns import quote, sql_double

DEFAULT_BUNDLE = 101


@dataclass
class Bundle:
    """Fitted artifacts of one model: scalers, PCA and a linear sequence model."""

    bundle_id: int
    name: str
    features: list[str]
    x_offset: list[float]
    x_scale: list[float]
    pca_mean: list[float]
    loadings: list[list[float]]
    y_offset: float
    y_scale: float
    weights: list[list[float]] = field(default_factory=list)
    bias: float = 0.0

    @property
    def columns(self) -> list[str]:
        return [S.model_column(f) for f in self.features]

    @property
    def window_length(self) -> int:
        return len(self.weights)

    @property
    def n_components(self) -> int:
        return len(self.loadings)


def _ordered(entries: dict[int, float]) -> list[float]:
    return [entries[k] for k in sorted(entries)]


def bundles_from_rows(rows) -> dict[int, Bundle]:
    """Builds bundles from parameter rows (bundle_id, bundle_name, kind, i, j, feature, value)."""
    raw: dict[int, dict] = {}
    for r in rows:
        b = raw.setdefault(
            r["bundle_id"],
            {"name": r["bundle_name"], "x_offset": {}, "x_scale": {}, "pca_mean": {}, "features": {},
             "pca_loading": {}, "weight": {}, "y_offset": 0.0, "y_scale": 1.0, "bias": 0.0},
        )
        kind = r["kind"]
        if kind in ("x_offset", "x_scale", "pca_mean"):
            b[kind][r["j"]] = r["value"]
            if r["feature"] is not None:
                b["features"][r["j"]] = r["feature"]
        elif kind in ("pca_loading", "weight"):
            b[kind].setdefault(r["i"], {})[r["j"]] = r["value"]
        elif kind in ("y_offset", "y_scale", "bias"):
            b[kind] = r["value"]
    out = {}
    for bid, b in raw.items():
        out[bid] = Bundle(
            bundle_id=bid,
            name=b["name"],
            features=[b["features"][k] for k in sorted(b["features"])],
            x_offset=_ordered(b["x_offset"]),
            x_scale=_ordered(b["x_scale"]),
            pca_mean=_ordered(b["pca_mean"]),
            loadings=[_ordered(b["pca_loading"][i]) for i in sorted(b["pca_loading"])],
            y_offset=b["y_offset"],
            y_scale=b["y_scale"],
            weights=[_ordered(b["weight"][t]) for t in sorted(b["weight"])],
            bias=b["bias"],
        )
    return out


def load_bundles(model_bundles: DataFrame, bundle_ids: list[int] | None = None) -> dict[int, Bundle]:
    """Reads the parameter rows of the given bundles (all when None) once.

    Rows equal in ``bundle_id, kind, i, j`` are copies, so one is kept.
    A bundle has about a thousand rows, however large the feeds are.
    """
    df = model_bundles
    if bundle_ids is not None:
        df = df.filter(F.col("bundle_id").isin([int(b) for b in bundle_ids]))
    df = df.dropDuplicates(["bundle_id", "kind", "i", "j"])
    bundles = bundles_from_rows(df.collect())
    missing = set(bundle_ids or []) - set(bundles)
    if missing:
        raise KeyError(f"unknown bundle ids: {sorted(missing)}")
    return bundles


BUNDLE_SCHEMA = "bundle_id bigint, bundle_name string, kind string, i int, j int, feature string, value double"


def bundle_rows(bundle: Bundle) -> list[tuple]:
    """A bundle as parameter rows, the inverse of ``bundles_from_rows``."""
    named = list(enumerate(bundle.features, start=1))
    rows = [(kind, None, j, feature, values[j - 1]) for kind, values in (("x_offset", bundle.x_offset), ("x_scale", bundle.x_scale), ("pca_mean", bundle.pca_mean)) for j, feature in named]
    rows += [("pca_loading", i, j, feature, loading[j - 1]) for i, loading in enumerate(bundle.loadings, start=1) for j, feature in named]
    rows += [("weight", i, j, None, value) for i, step in enumerate(bundle.weights, start=1) for j, value in enumerate(step, start=1)]
    rows += [(kind, None, None, None, getattr(bundle, kind)) for kind in ("y_offset", "y_scale", "bias")]
    return [(bundle.bundle_id, bundle.name, *row[:4], float(row[4])) for row in rows]


def publish_bundle(spark: SparkSession, bundle: Bundle, store: str) -> DataFrame:
    """Adds a bundle to a folder of bundles and returns its rows as stored.

    The bundle is one file, which appears whole or not at all, so a scorer never
    loads half a model. A bundle that exists is never replaced.
    """
    path = f"{store}/stored_id={bundle.bundle_id}"
    spark.createDataFrame(bundle_rows(bundle), BUNDLE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(BUNDLE_SCHEMA).parquet(path)


def read_bundles(spark: SparkSession, store: str) -> DataFrame:
    """The parameter rows of all bundles of a folder."""
    return spark.read.schema(BUNDLE_SCHEMA).parquet(store).drop("stored_id")


def load_bundle(model_bundles: DataFrame, bundle_id: int = DEFAULT_BUNDLE) -> Bundle:
    return load_bundles(model_bundles, [bundle_id])[bundle_id]


# ---------------------------------------------------------------------------
# Per-row expressions


def feature_values(bundle: Bundle) -> list[Column]:
    """The model features of a merged row in model order, as doubles."""
    return [F.col(c).cast("double") for c in bundle.columns]


def is_complete(bundle: Bundle) -> Column:
    """Price and every model feature present."""
    cols = ["price_actual"] + bundle.columns
    return F.expr(" AND ".join(f"{quote(c)} IS NOT NULL" for c in cols))


def scaled_sql(bundle: Bundle) -> str:
    """SQL array z with z_j = (x_j - offset_j) / scale_j."""
    terms = [
        f"(CAST({quote(c)} AS DOUBLE) - {sql_double(off)}) / {sql_double(sc)}"
        for c, off, sc in zip(bundle.columns, bundle.x_offset, bundle.x_scale)
    ]
    return "array(" + ", ".join(terms) + ")"


def scaled_values(bundle: Bundle) -> Column:
    """Array z with z_j = (x_j - offset_j) / scale_j."""
    return F.expr(scaled_sql(bundle))


def batch_matrix_udf(width: int, apply, result_type: T.DataType):
    """Arrow UDF over an array column: takes the non-NULL arrays of a batch as
    one matrix, applies ``apply`` to it and returns one result per row (NULL
    where the input is NULL). The matrix lies in the memory of the batch; an
    object per row would take several times as much.

    Everything the function uses is defined here, so it pickles by value and
    executors need no copy of this package.
    """

    def run(values: pa.Array) -> pa.Array:
        present = values.is_valid().to_numpy(zero_copy_only=False)
        matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        result = apply(matrix)
        found = pa.array(result.ravel(), pa.float64(), from_pandas=True)
        if result.ndim == 2:
            found = pa.ListArray.from_arrays(np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], found)
        return found if present.all() else found.take(pa.array(np.cumsum(present) - 1, mask=~present))

    return F.arrow_udf(run, result_type)


def projector(bundle: Bundle):
    """Vectorised projection of scaled feature arrays onto the bundle's
    components: pc_i = sum over j of (z_j - mean_j) * loading_ij, one dense
    matrix product per Arrow batch. The parameters travel with the function
    (a few kilobytes, fixed by the feature count)."""
    mean = np.asarray(bundle.pca_mean, dtype=np.float64)
    loadings = np.asarray(bundle.loadings, dtype=np.float64).T
    return batch_matrix_udf(len(mean), lambda z: (z - mean) @ loadings, T.ArrayType(T.DoubleType()))


def scorer(bundle: Bundle):
    """Vectorised linear sequence model on flattened windows (step by step,
    oldest first): bias plus the weighted sum of every value, converted back
    to a price."""
    weights = np.asarray([w for row in bundle.weights for w in row], dtype=np.float64)
    bias, y_scale, y_offset = bundle.bias, bundle.y_scale, bundle.y_offset
    return batch_matrix_udf(len(weights), lambda x: (bias + x @ weights) * y_scale + y_offset, T.DoubleType())


def scaled_target(bundle: Bundle, price: Column | None = None) -> Column:
    price = F.col("price_actual") if price is None else price
    return (price - F.lit(bundle.y_offset)) / F.lit(bundle.y_scale)


def unscale_target(bundle: Bundle, y: Column) -> Column:
    return y * F.lit(bundle.y_scale) + F.lit(bundle.y_offset)


def with_steps(merged: DataFrame, bundle: Bundle) -> DataFrame:
    """Adds ``complete``, ``scaled`` (z), ``pcs``, ``target_scaled`` and ``step``
    (all NULL on incomplete rows)."""
    ok = is_complete(bundle)
    target = f"(price_actual - {sql_double(bundle.y_offset)}) / {sql_double(bundle.y_scale)}"
    out = merged.select(
        "*",
        ok.alias("complete"),
        F.when(ok, F.expr(scaled_sql(bundle))).alias("scaled"),
        F.when(ok, F.expr(target)).alias("target_scaled"),
    )
    out = out.withColumn("pcs", projector(bundle)(F.col("scaled")))
    return out.withColumn("step", F.expr("CASE WHEN complete THEN concat(pcs, array(target_scaled)) END"))


def complete_steps(merged: DataFrame, bundle: Bundle) -> DataFrame:
    """``with_steps`` of the complete rows.

    They are told by their step. A condition on ``complete`` would be split, and
    its calendar parts moved below the de-duplication, where each of them parses
    every payload again.
    """
    return with_steps(merged, bundle).where("step IS NOT NULL")


def window_score(bundle: Bundle, flat: Column) -> Column:
    """Forecast price of a flattened window column (NULL stays NULL)."""
    return scorer(bundle)(flat)


def by_series(steps: DataFrame) -> DataFrame:
    """Hash-partitions step rows by series into the session's shuffle
    partition count. The stage after it (window frames and vectorised
    scoring) is CPU-bound; an explicit count keeps adaptive execution from
    merging its small shuffle partitions into a few tasks."""
    spark = steps.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = spark.sparkContext.defaultParallelism
    return steps.repartition(n, "series_id")


def score_rows(merged: DataFrame, bundle: Bundle, keep: list[str] | None = None, score=None) -> DataFrame:
    """Windows, forecasts and stored predictions for every merged row.

    Output columns: series_id, timestamp, price_actual, complete, ordinal
    (count of complete rows up to this one), step, window (the last n
    complete steps, on complete rows that have n), first_timestamp (oldest
    row of the window), forecast (on complete rows with a window) and
    predicted_price (forecast of the latest earlier complete row; 0 if none
    or if that row had no window).

    ``score`` turns a column of flattened windows into prices; by default it
    is the bundle's linear model. Each window is scored once, and rows are
    dealt by series again with their score, without the window unless it is
    asked for.
    """
    n = bundle.window_length
    rows = by_series(with_steps(merged, bundle).select(*S.KEYS, "price_actual", "complete", "step", *(keep or [])))
    by_time = Window.partitionBy("series_id").orderBy("timestamp")
    rows = rows.withColumn(
        "ordinal",
        F.sum(F.col("complete").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)),
    )
    by_ordinal = Window.partitionBy("series_id").orderBy("ordinal").rangeBetween(-(n - 1), 0)
    rows = rows.withColumns(
        {
            "_win": F.collect_list("step").over(by_ordinal),
            "_oldest": F.min(F.when(F.col("complete"), F.col("timestamp"))).over(by_ordinal),
        }
    )
    full = F.col("complete") & (F.size("_win") == n)
    rows = rows.withColumns(
        {"window": F.when(full, F.col("_win")), "first_timestamp": F.when(full, F.col("_oldest"))}
    ).drop("_win", "_oldest")
    rows = rows.withColumn("forecast", (score or scorer(bundle))(F.flatten("window")))
    latest = F.when(F.col("complete"), F.struct("forecast"))
    previous = F.last(latest, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("predicted_price", F.coalesce(previous.getField("forecast"), F.lit(0.0)))


def score_bundles(merged: DataFrame, bundles: list[Bundle], keep: list[str] | None = None) -> DataFrame:
    """score_rows for several bundles in one pass, one row per merged row and
    bundle (with ``bundle_id``).

    Bundles over the same features and window length share one shuffle, one
    sort and one set of window frames: each carries its own step, window and
    scores side by side, and the rows are split per bundle at the end.
    Bundles of different shapes are scored separately and stacked.
    """
    keep = keep or []
    first = bundles[0]
    if any(b.columns != first.columns or b.window_length != first.window_length for b in bundles):
        parts = [
            score_rows(merged, b, keep).withColumns(
                {"bundle_id": F.lit(b.bundle_id).cast("bigint"), "window_length": F.lit(b.window_length)}
            )
            for b in bundles
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    n = first.window_length
    ok = is_complete(first)
    targets = [f"(price_actual - {sql_double(b.y_offset)}) / {sql_double(b.y_scale)}" for b in bundles]
    base = merged.select(
        *S.KEYS, "price_actual", *keep, ok.alias("complete"),
        *[F.when(ok, F.expr(scaled_sql(b))).alias(f"_z{i}") for i, b in enumerate(bundles)],
        *[F.when(ok, F.expr(t)).alias(f"_y{i}") for i, t in enumerate(targets)],
    )
    steps = base.select(
        *S.KEYS, "price_actual", *keep, "complete",
        *[
            F.when(F.col("complete"), F.concat(projector(b)(F.col(f"_z{i}")), F.array(F.col(f"_y{i}")))).alias(f"_s{i}")
            for i, b in enumerate(bundles)
        ],
    )
    by_time = Window.partitionBy("series_id").orderBy("timestamp")
    rows = by_series(steps).withColumn(
        "ordinal", F.sum(F.col("complete").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    by_ordinal = Window.partitionBy("series_id").orderBy("ordinal").rangeBetween(-(n - 1), 0)
    frames = {f"_c{i}": F.collect_list(f"_s{i}").over(by_ordinal) for i in range(len(bundles))}
    frames["_oldest"] = F.min(F.when(F.col("complete"), F.col("timestamp"))).over(by_ordinal)
    rows = rows.withColumns(frames)
    full = F.col("complete") & (F.size("_c0") == n)
    windows = {f"_w{i}": F.when(full, F.col(f"_c{i}")) for i in range(len(bundles))}
    windows["first_timestamp"] = F.when(full, F.col("_oldest"))
    rows = rows.withColumns(windows)
    rows = rows.withColumns({f"_f{i}": scorer(b)(F.flatten(f"_w{i}")) for i, b in enumerate(bundles)})
    latest = F.when(F.col("complete"), F.struct(*[f"_f{i}" for i in range(len(bundles))]))
    rows = rows.withColumn("_prev", F.last(latest, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumns({f"_p{i}": F.coalesce(F.col("_prev").getField(f"_f{i}"), F.lit(0.0)) for i in range(len(bundles))})
    per_bundle = F.array(
        *[
            F.struct(
                F.lit(b.bundle_id).cast("bigint").alias("bundle_id"),
                F.lit(n).alias("window_length"),
                F.col(f"_s{i}").alias("step"),
                F.col(f"_w{i}").alias("window"),
                F.col(f"_f{i}").alias("forecast"),
                F.col(f"_p{i}").alias("predicted_price"),
            )
            for i, b in enumerate(bundles)
        ]
    )
    return rows.select(
        *S.KEYS, "price_actual", "complete", "ordinal", "first_timestamp", *keep, F.inline(per_bundle)
    )


def predictions(merged: DataFrame, bundle: Bundle) -> DataFrame:
    """The stored forecast of every merged row: series_id, timestamp, predicted_price."""
    return score_rows(merged, bundle).select(*S.KEYS, "predicted_price")


def actual_vs_forecast(scored: DataFrame, bundle: Bundle, keep: list[str] | None = None) -> DataFrame:
    """Complete rows whose latest earlier complete row made a forecast (its
    ordinal exceeds the window length), paired with that forecast. Scored
    rows of several bundles carry their own ``bundle_id``."""
    several = "bundle_id" in scored.columns
    n = F.col("window_length") if several else F.lit(bundle.window_length)
    has_prior = F.col("complete") & (F.col("ordinal") > n)
    bundle_id = F.col("bundle_id") if several else F.lit(bundle.bundle_id).cast("bigint")
    return scored.filter(has_prior).select(
        *S.KEYS,
        bundle_id.alias("bundle_id"),
        F.col("price_actual").alias("actual"),
        F.col("predicted_price").alias("predicted"),
        (F.col("predicted_price") - F.col("price_actual")).alias("error"),
        *(keep or []),
    )


def forecasts_as_known(steps: DataFrame, bundle: Bundle) -> DataFrame:
    """Forecast of each of ``steps(series_id, timestamp, price_actual, step,
    known_at)`` from the latest earlier steps of its series that were known at
    its time. ``window_end`` is the last of them; without a full window there
    is no forecast. A task holds the hours of one series.
    """
    n = bundle.window_length
    weights = np.asarray(bundle.weights, dtype=np.float64).ravel()
    bias, y_scale, y_offset = bundle.bias, bundle.y_scale, bundle.y_offset

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", ignore_index=True)
        at, known, values = rows["at"].to_numpy(), rows["known"].to_numpy(), np.stack(rows["step"].to_numpy())
        windows, ends = np.full((len(rows), n), -1), [None] * len(rows)
        for i in range(len(rows)):
            # Few hours are late, so the window is rarely much longer than n.
            start, found = i, ()
            while len(found) < n and start:
                start = max(i - 2 * max(i - start, n), 0)
                found = start + np.flatnonzero(known[start:i] <= at[i])
            if len(found):
                ends[i] = int(at[found[-1]])
            if len(found) >= n:
                windows[i] = found[-n:]
        full = windows[:, 0] >= 0
        price = np.full(len(rows), None, dtype=object)
        price[full] = (bias + values[windows[full]].reshape(full.sum(), len(weights)) @ weights) * y_scale + y_offset
        return pd.DataFrame({"series_id": rows["series_id"], "at": at, "price_actual": rows["price_actual"], "end": pd.array(ends, "Int64"), "predicted_price": price})

    micros = steps.select("series_id", F.unix_micros("timestamp").alias("at"), F.unix_micros("known_at").alias("known"), "price_actual", "step")
    found = micros.groupBy("series_id").applyInPandas(replay, "series_id long, at long, price_actual double, end long, predicted_price double")
    return found.select("series_id", F.timestamp_micros("at").alias("timestamp"), "price_actual", F.timestamp_micros("end").alias("window_end"), "predicted_price")
