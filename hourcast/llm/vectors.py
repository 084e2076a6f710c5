"""Near-duplicate embedding vectors by cells of a spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import connected_components, stored

#: Vectors on which cells are fitted, about: a larger table is sampled by hash.
SAMPLE = 20_000
#: Vectors of a label for which a cell is made, and the most cells of all labels (a fixed-size table in every task).
CELL, MOST_CELLS = 2_000, 4_096
#: Vectors compared with each other at once, on average at most.
BLOCK = 2_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest part against overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of a spherical k-means, started at evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, dimensions)


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links vectors of ``vectors(vec_id, embedding, label)`` whose labels are
    equal and whose cosine is at least ``least``.

    Equal vectors are compared once. Spherical k-means, fitted for each large
    label on a sample of bounded size, assigns every vector to a cell. A
    vector also visits each cell whose border is within half the distance that
    linked vectors can be apart: of a linked pair across a border, at least one
    is that near, so no link is lost. Within a cell, blocks of vectors are
    compared by matrix products in double precision; a large cell is split, and
    each pair of its blocks is a task of its own. A block returns counts and a
    few links that keep its groups together, never its pairs.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept``, true for
    the one vector of each group that stays. Vectors without a label, zero
    vectors and those that are NULL or hold NULL or non-finite values link with
    nothing, as do vectors of different lengths.
    """
    size = F.size("embedding")
    # Single precision stays as it is until vectors are compared: it takes half the room in every shuffle.
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    numbers = F.col("embedding").cast("array<float>" if single else "array<double>")
    usable = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & (size > 0)
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(usable, F.lit(False)).alias("usable"), numbers.alias("embedding"),
        "label", F.xxhash64("label", numbers).alias("h1"), F.xxhash64(F.lit(1), "label", numbers).alias("h2"),
    )
    distinct = stored(
        rows.where("usable").groupBy("h1", "h2").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label")
        ), "vectors",
    )
    parts = [_cell_links(distinct.where(F.size("embedding") == n), n, count, least) for n, count in distinct.groupBy(F.size("embedding")).count().collect()]
    alone = rows.where("NOT usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not parts:
        return alone
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    linked = (
        distinct.select("h1", "h2", "first", "copies").join(counts, "first", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return rows.where("usable").join(linked, ["h1", "h2"]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    ).union(alone)


def label_centres(distinct: DataFrame, dimensions: int, count: int) -> dict[str, np.ndarray]:
    """Cell centres for every label with enough vectors for two cells; the
    others are one cell each. There are at most ``MOST_CELLS`` centres."""
    size = max(CELL, count / MOST_CELLS)
    large = distinct.groupBy("label").agg(F.count("*").alias("members"), F.floor(F.count("*") / size).cast("int").alias("cells")).where("cells > 1").collect()
    if not large:
        return {}
    cells = {row["label"]: row["cells"] for row in large}
    # A share by hash: every task sends only its part of the sample, and nothing is sorted.
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(sum(row["members"] for row in large))) < SAMPLE
    sample = distinct.where(F.col("label").isin(list(cells)) & drawn).select("label", "embedding").toArrow()
    labels = np.asarray(sample.column("label").to_pylist(), object)
    rows = unit_rows(_matrix(sample.column("embedding").combine_chunks(), dimensions))
    own = {label: rows[labels == label] for label in cells}
    return {label: fit_cells(own[label], min(n, len(own[label]))) for label, n in cells.items() if len(own[label])}


def paired_blocks(assigned: DataFrame) -> DataFrame:
    """Deals vectors out to pairs of blocks, ``low`` and ``high``, of every
    ``cell`` they visit, so that each vector at home there meets all others once.

    Vectors at home in a cell fill its first blocks and meet those of all
    others; guests meet only them, not each other.
    """
    visiting = assigned.withColumn("cell", F.explode("visits"))
    at_home, key = F.col("home") == F.col("cell"), F.xxhash64("first")
    blocks = visiting.groupBy("label", "cell").agg(
        F.ceil(F.count_if(at_home) / BLOCK).cast("int").alias("own"), F.ceil(F.count_if(~at_home) / BLOCK).cast("int").alias("guests")
    ).where("own > 0")
    return (
        visiting.join(blocks, ["label", "cell"])
        .withColumn("block", F.when(at_home, F.pmod(key, "own")).otherwise(F.col("own") + F.pmod(key, "guests")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(at_home, F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("own", "guests", "other")
    )


def _cell_links(distinct: DataFrame, dimensions: int, count: int, least: float) -> DataFrame:
    """``first, links, root`` for vectors of one length: how many vectors a
    block links a vector with, and the block's representative of its group."""
    distinct = distinct.select("first", "copies", F.col("label").cast("string").alias("label"), "embedding")
    centres = label_centres(distinct, dimensions, count)
    cells = max(map(len, centres.values()), default=1)
    half = np.sqrt(max(2 - 2 * least, 0)) / 2

    def placed(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = unit_rows(_matrix(part.column("embedding"), dimensions))
        labels = part.column("label").dictionary_encode()
        codes = np.asarray(labels.indices)
        home, lists = np.zeros(len(rows), np.int32), [[0]] * len(rows)
        for code, label in enumerate(labels.dictionary.to_pylist()):
            if label not in centres:
                continue
            members, middle = np.flatnonzero(codes == code), centres[label]
            near = rows[members] @ middle.T
            home[members] = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * middle[home[members]] @ middle.T, 0))
            visits = near.max(axis=1, keepdims=True) - near <= half * apart + 1e-9
            for row, visited in zip(members, visits):
                lists[row] = np.flatnonzero(visited)
        arrays = [*part.columns, pa.array(home, pa.int32()), pa.array(lists, pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "home", "visits"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield placed(batch.slice(at, 1000))

    def compare(table: pa.Table) -> pa.Table:
        first, copies, home = (np.asarray(table.column(name)) for name in ("first", "copies", "home"))
        cell = table.column("cell")[0].as_py()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        block = np.asarray(table.column("block"))
        visits = np.zeros((len(first), cells), bool)
        lists = table.column("visits").combine_chunks()
        visits[np.repeat(np.arange(len(first)), np.diff(np.asarray(lists.offsets))), np.asarray(lists.flatten())] = True
        rows = unit_rows(_matrix(table.column("embedding").combine_chunks(), dimensions))
        a = np.flatnonzero(block == low)
        b = a if low == high else np.flatnonzero(block == high)
        near = rows[a] @ rows[b].T >= least
        if low == high:
            np.fill_diagonal(near, False)
        # Most vectors are near no other one; only those that are take part in what follows.
        some_a, some_b = near.any(axis=1), near.any(axis=0)
        near, a, b = near[np.ix_(some_a, some_b)], a[some_a], b[some_b]
        # All of a are at home here. A pair at home in two cells meets in each that the other visits; the lower cell counts it.
        near &= (home[b] == cell) | ~visits[np.ix_(a, home[b])] | (cell < home[b])
        links = np.zeros(len(first), np.int64)
        links[a] = near @ copies[b]
        if low != high:
            links[b] = near.T @ copies[a]
        root, last = first.copy(), None
        far = np.iinfo(np.int64).max
        while last is None or (root != last).any():
            last = root.copy()
            root[a] = np.minimum(root[a], np.where(near, root[b][None, :], far).min(axis=1, initial=far))
            root[b] = np.minimum(root[b], np.where(near, root[a][:, None], far).min(axis=0, initial=far))
        some = links > 0
        return pa.table({"first": first[some], "links": links[some], "root": root[some]})

    columns = f"first long, copies long, label string, embedding {dict(distinct.dtypes)['embedding']}"
    assigned = stored(distinct.mapInArrow(assign, f"{columns}, home int, visits array<int>"), "cells")
    return paired_blocks(assigned).groupBy("label", "cell", "low", "high").applyInArrow(compare, "first long, links long, root long")
