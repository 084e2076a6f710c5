"""How much a price model relies on each of its features.

A feature is taken out by holding it at its mean in every complete row. A
linear model's forecast then changes by the feature's own share of it, so one
pass over the rows serves all features of all bundles, and no row is scored
again. Only sums per bundle and feature leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.operators import forecast as FC

SUMS = "bundle_id long, position int, feature string, rows long, level double, slope double, n long, squares double, rest double, rest_squares double"


def feature_importance(merged: DataFrame, bundle: FC.Bundle) -> DataFrame:
    """Forecast error of ``bundle`` and the error without each of its features:
    ``bundle_id, position, feature, n, rmse, rmse_without``. Without a complete
    row that follows a full window there are no rows."""
    rows = merged.where(FC.is_complete(bundle)).select(*S.KEYS, "price_actual", F.array(*FC.feature_values(bundle)).alias("x"))
    ordered = FC.by_series(rows).sortWithinPartitions(*S.KEYS).select("series_id", "price_actual", "x")
    total = {c: F.sum(c).alias(c) for c in ("rows", "level", "n", "squares", "rest", "rest_squares")}
    sums = ordered.mapInPandas(_error_sums(bundle), SUMS).groupBy("bundle_id", "position", "feature", "slope").agg(*total.values())
    # The mean of (rest + held) ** 2, where held is the constant share of the feature's mean.
    held = F.col("slope") * F.col("level") / F.col("rows")
    without = (F.col("rest_squares") + 2 * held * F.col("rest")) / F.col("n") + held * held
    return sums.where("n > 0").select(
        "bundle_id", "position", "feature", "n", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), F.sqrt(F.greatest(without, F.lit(0.0))).alias("rmse_without")
    )


def _error_sums(bundle: FC.Bundle):
    """Sums over a task's rows, which come series by series in order of time.

    ``level`` sums a feature's scaled values, ``squares`` the squared errors;
    ``rest`` is the error less the feature's share of the forecast.
    """
    weights, length = np.array(bundle.weights), bundle.window_length
    offset, scale, center = map(np.array, (bundle.x_offset, bundle.x_scale, bundle.pca_mean))
    shares = weights[:, :-1] @ np.array(bundle.loadings) * bundle.y_scale
    y_offset, y_scale, own = bundle.y_offset, bundle.y_scale, weights[:, -1]
    constant = bundle.bias * y_scale + y_offset - (shares @ center).sum()
    names = {"bundle_id": bundle.bundle_id, "position": np.arange(1, len(offset) + 1), "feature": bundle.features}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, n, squares = 0, 0, 0.0
        level, rest, rest_squares = np.zeros((3, len(offset)))
        series, z, price = None, np.empty((0, len(offset))), np.empty(0)
        for batch in batches:
            for name, part in batch.groupby("series_id", sort=False):
                # The last rows of the batch before belong to the windows of this one.
                keep = length if name == series else 0
                new = (np.stack(part["x"].to_numpy()) - offset) / scale
                series, z, price = name, np.concatenate([z[:keep], new]), np.concatenate([price[:keep], part["price_actual"]])
                rows, level = rows + len(new), level + new.sum(axis=0)
                count = len(z) - length
                if count > 0:
                    share = sum(shares[t] * z[t : t + count] for t in range(length))
                    repeated = sum(own[t] * (price[t : t + count] - y_offset) for t in range(length))
                    error = share.sum(axis=1) + repeated + constant - price[length:]
                    left = error[:, None] - share
                    n, squares = n + count, squares + (error**2).sum()
                    rest, rest_squares = rest + left.sum(axis=0), rest_squares + (left**2).sum(axis=0)
                z, price = z[-length:], price[-length:]
        if rows:
            yield pd.DataFrame(names | {"rows": rows, "level": level, "slope": shares.sum(axis=0), "n": n, "squares": squares, "rest": rest, "rest_squares": rest_squares})

    return run
