"""Packing of documents into training sequences of several lengths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import stored

#: Pieces packed together in one task, on average at most.
GROUP_PIECES = 10_000


def pack(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packs pieces into bins of several permitted capacities.

    Longest first, each piece goes to the open bin with the least room that
    still takes it. If none does, a bin opens with the capacity that costs
    least per unit of content, judged by filling it with the longest pieces
    still to come; of equal ones the largest. In the end each bin shrinks to the
    smallest capacity that holds its contents. Returns bin number and offset
    of each piece, and the capacity of each bin. Lengths must not exceed the
    largest capacity.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacities[-1] + 1)
    waiting = sum(1 << int(n) for n in np.flatnonzero(left) if n)
    rooms: dict[int, list[int]] = defaultdict(list)
    with_room = 0
    used: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def filled(capacity: int, first: int) -> int:
        room = capacity - first
        fits = waiting & ((1 << (room + 1)) - 1)
        while fits:
            length = fits.bit_length() - 1
            room -= min(room // length, int(left[length])) * length
            fits &= (1 << min(length, room + 1)) - 1
        return capacity - room

    for i in order:
        length = int(lengths[i])
        left[length] -= 1
        if not left[length]:
            waiting &= ~(1 << length)
        fitting = with_room >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                with_room &= ~(1 << room)
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (c / max(filled(c, length), 1), -c))
            at = len(used)
            used.append(0)
        bins[i], offsets[i] = at, used[at]
        used[at] += length
        rooms[room - length].append(at)
        with_room |= 1 << (room - length)
    return bins, offsets, np.asarray(capacities)[np.searchsorted(capacities, used)]


def packed_sequences(lengths: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096)) -> DataFrame:
    """Packs documents of ``lengths(doc_id, length)`` into sequences.

    A document longer than the largest capacity is cut into pieces of that
    capacity and a rest. Pieces are dealt at random into groups of bounded
    size, which tasks pack on their own (see ``pack``); at that size a group
    wastes no more than the whole would. The result depends on the rows alone.

    Returns one row per piece: ``doc_id, piece, start, length`` (place in the
    document), ``sequence_id, capacity, position`` (place in the sequence).
    Every row of the input is in the result; an empty or NULL length is a
    piece of length 0. Rows that repeat are packed each by itself.
    """
    largest = max(capacities)
    length = F.coalesce("length", F.lit(0)).cast("long")
    pieces = (
        lengths.select("doc_id", length.alias("whole"))
        .select("doc_id", "whole", F.explode(F.expr(f"sequence(0L, greatest(whole - 1, 0) div {largest})")).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * largest).alias("start"), F.least(F.col("whole") - F.col("piece") * largest, F.lit(largest)).alias("length"))
    )
    pieces = stored(pieces, "pieces")
    n = pieces.count()
    groups = max(-(-n // GROUP_PIECES), 1)

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets, sizes = pack(rows["length"].to_numpy(np.int64), capacities)
        return rows.assign(sequence_id=(int(rows["group"].iloc[0]) << 32) + bins, capacity=sizes[bins], position=offsets).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack_group, "doc_id long, piece long, start long, length long, sequence_id long, capacity long, position long"
    )
