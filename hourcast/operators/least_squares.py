"""Linear fits from sums of products, which add up over any parts of the data.

For rows ``(x, 1, y)`` the sums of all products of two columns determine the
best weights and every squared error, so one pass over the examples serves any
number of fits and evaluations. Only these sums, whose size depends on the
number of columns, leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Partial sums of a key are added up in so many tasks before the last one.
SPREAD = 32


def summed_products(rows: DataFrame, cases: Callable[[pd.DataFrame], Iterable[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Sums of products per key. ``cases`` gives the keys of a batch of rows,
    each with a matrix of its rows."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, matrix in cases(batch):
                if len(matrix):
                    sums[key] = sums.get(key, 0) + matrix.T @ matrix
        slot = TaskContext.get().partitionId() % SPREAD
        yield pd.DataFrame({"key": list(sums), "slot": slot, "sums": [s.tobytes() for s in sums.values()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s) for s in parts["sums"])
        return parts.head(1).assign(sums=[total.tobytes()])

    schema = "key int, slot int, sums binary"
    found = rows.mapInPandas(partial, schema).groupBy("key", "slot").applyInPandas(add, schema).groupBy("key").applyInPandas(add, schema)
    square = lambda flat: flat.reshape(2 * [int(len(flat) ** 0.5)])
    return {row["key"]: square(np.frombuffer(row["sums"])) for row in found.collect()}


def with_ones(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x)), y])


def fit(sums: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and bias with the least sum of squared errors plus ``penalty``
    times the squared weights (the bias is free)."""
    n, x, y = sums[-2, -2], sums[:-2, -2], sums[-1, -2]
    spread = sums[:-2, :-2] - np.outer(x, x) / n
    weights = np.linalg.solve(spread + penalty * np.eye(len(x)), sums[:-2, -1] - x * y / n)
    return np.append(weights, (y - x @ weights) / n)


def root_mean_square(sums: np.ndarray, model: np.ndarray) -> float:
    """Error of a linear model over the rows behind ``sums``."""
    v = np.append(model, -1.0)
    return float(np.sqrt(max(v @ sums @ v, 0.0) / sums[-2, -2]))
