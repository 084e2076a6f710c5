"""A recurrent (LSTM) network as the sequence model: scoring and training.

The network has one layer. Its weights are an array P of 4 gates x units x
positions; a gate's input is the step, the previous output and a constant 1.
The forecast of a window is the mean of the last output, as a scaled price.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators import forecast as FC

UNITS = 8
#: Training steps that a task makes on a batch of rows before weights are averaged, at least.
LEAST_STEPS = 24
#: A pass over partitions with more train examples counts as several rounds.
ROUND_EXAMPLES = 5000
#: Passes over all train examples that may be made, however large partitions are.
LEAST_PASSES = 6
#: A network counts as trained once its error on train examples is below this
#: share of that of the best constant.
FITTED = 0.75
WEIGHT_SCHEMA = "gate int, unit int, position int, value double"


def stand_in_weights(width: int, units: int = UNITS) -> np.ndarray:
    """Fixed weights for a network that was not trained yet."""
    g, m, k = np.ogrid[1:5, 1 : units + 1, 1 : width + units + 2]
    return 0.3 * np.sin(g * m * k)


def weight_rows(weights: np.ndarray) -> list[tuple[int, int, int, float]]:
    return [(*(i + 1 for i in at), float(value)) for at, value in np.ndenumerate(weights)]


def load_weights(table: DataFrame) -> np.ndarray:
    """Weights from rows ``gate, unit, position, value`` (a few hundred)."""
    rows = table.collect()
    weights = np.zeros([max(row[i] for row in rows) for i in range(3)])
    for gate, unit, position, value in rows:
        weights[gate - 1, unit - 1, position - 1] = value
    return weights


def run_network():
    """The network as a function of ``x`` (windows, steps, values) and weights.

    Returns the scaled forecasts and what each step computed, from which
    ``gradient`` goes back. All windows of a batch advance together. It is
    built here so that executors need no copy of this package.
    """

    def run(x, weights, keep=False):
        units = weights.shape[1]
        flat = weights.reshape(4 * units, -1).T
        h, c, trace = np.zeros((len(x), units)), np.zeros((len(x), units)), []
        for t in range(x.shape[1]):
            v = np.concatenate([x[:, t], h, np.ones((len(x), 1))], axis=1)
            a = (v @ flat).reshape(len(x), 4, units)
            take, hold, give = (1 / (1 + np.exp(-a[:, g])) for g in (0, 1, 3))
            new = np.tanh(a[:, 2])
            before, c = c, hold * c + take * new
            h = give * np.tanh(c)
            if keep:
                trace.append((v, take, hold, new, give, before, c))
        return h.mean(axis=1), trace

    return run


def scorer(bundle: FC.Bundle, weights: np.ndarray):
    """Vectorised forecast prices of flattened windows."""
    run, steps = run_network(), bundle.window_length
    y_scale, y_offset = bundle.y_scale, bundle.y_offset
    width = bundle.n_components + 1
    return FC.batch_matrix_udf(
        steps * width, lambda x: run(x.reshape(len(x), steps, width), weights)[0] * y_scale + y_offset, T.DoubleType()
    )


def _trainer(weights: np.ndarray, steps: int, rate: float, batch: int, seed: int):
    """Task function: improves the weights on the examples of one partition."""
    run, least_steps = run_network(), LEAST_STEPS

    def gradient(x, y, w):
        units, flat = w.shape[1], w.reshape(4 * w.shape[1], -1)
        out, trace = run(x, w, keep=True)
        dh = np.repeat(((out - y) * 2 / len(y) / units)[:, None], units, axis=1)
        dc, total = np.zeros_like(dh), np.zeros_like(flat)
        for v, take, hold, new, give, before, c in reversed(trace):
            held = np.tanh(c)
            dc = dc + dh * give * (1 - held**2)
            da = np.concatenate([dc * new * take * (1 - take), dc * before * hold * (1 - hold), dc * take * (1 - new**2), dh * held * give * (1 - give)], axis=1)
            total += da.T @ v
            dh, dc = (da @ flat)[:, x.shape[2] : -1], dc * hold
        return total.reshape(w.shape)

    def improve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dice, w, n = np.random.default_rng(seed), weights.copy(), 0
        mean, square, step = np.zeros_like(w), np.zeros_like(w), 0
        for part in parts:
            x, y = np.stack(part["window"].to_numpy()).reshape(len(part), steps, -1), part["label"].to_numpy()
            n += len(part)
            epochs = -(-least_steps * batch // max(len(part), 1))
            order = np.concatenate([dice.permutation(len(part)) for _ in range(epochs)])
            for at in range(0, len(order), batch):
                some, step = order[at : at + batch], step + 1
                g = gradient(x[some], y[some], w)
                mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [w.ravel()]})

    return improve


def squared_errors(examples: DataFrame, weights: np.ndarray, steps: int) -> dict[str, tuple[int, float]]:
    """Number of examples and mean squared error in scaled prices per split."""
    run = run_network()
    width = weights.shape[2] - weights.shape[1] - 1
    score = FC.batch_matrix_udf(steps * width, lambda x: run(x.reshape(len(x), steps, width), weights)[0], T.DoubleType())
    error = score(F.col("window")) - F.col("label")
    return {row[0]: (row[1], row[2]) for row in examples.groupBy("split").agg(F.count("*"), F.avg(error * error)).collect()}


def train(examples: DataFrame, width: int, steps: int, rounds: int = 120, patience: int = 6) -> np.ndarray | None:
    """Trains on ``examples(split, window, label)`` with flattened windows.

    In each round every partition of the train examples improves the weights
    on its own, and their average, by number of examples, starts the next.
    Once the network fits the train examples (see ``FITTED``), training ends
    when the error on validation examples has not fallen for ``patience``
    rounds, and the weights with the least are returned; None without train
    examples. Other examples have no influence, and only weights come back to
    the driver.

    Every round is a pass over all train examples. In large partitions a pass
    makes as many steps as several rounds over small ones, so fewer are needed:
    ``rounds``, ``patience`` and the falling rate count by steps made.
    """
    seen = examples.where("split IN ('train', 'validation')")
    fit = seen.where("split = 'train'").select("window", "label")
    n, spread, parts = fit.withColumn("part", F.spark_partition_id()).agg(F.count("*"), F.var_pop("label"), F.count_distinct("part")).first()
    if not n:
        return None
    longer = max(n / parts / ROUND_EXAMPLES, 1)
    passes, patience = max(round(rounds / longer), min(rounds, LEAST_PASSES)), max(round(patience / longer), 1)
    weights = np.random.default_rng(7).normal(0, 0.2, (4, UNITS, width + UNITS + 1))
    weights[1, :, -1] += 1
    best, least, since = weights, (True, np.inf), 0
    for turn in range(passes):
        found = fit.mapInPandas(_trainer(weights, steps, 0.01 * 0.98 ** (turn * rounds / passes), 64, turn), "n long, weights array<double>")
        summed = found.select("n", F.posexplode("weights")).groupBy("pos").agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("w"))
        weights = np.array([row["w"] for row in sorted(summed.collect())]).reshape(weights.shape)
        errors = {split: error for split, (_, error) in squared_errors(seen, weights, steps).items()}
        unfit = errors["train"] > FITTED**2 * spread
        # Any network that fits beats one that does not.
        rank = (unfit, errors["train"] if unfit else errors.get("validation", errors["train"]))
        if rank < least:
            best, least, since = weights, rank, 0
        elif not least[0]:
            since += 1
            if since == patience:
                break
    return best
