"""Exact join of similar documents by the Jaccard similarity of their word
n-grams.

Shingles are counted once over the whole corpus. A set can only be similar to
another if enough of its shingles occur elsewhere, so most sets drop out after
that count; the rest keep their shared shingles, rarest first, and the first
few of them form an inverted index. Two relations between sets then save most
comparisons:

* A set that is highly similar to a hub of its index lists is linked to it and
  takes over the hub's answer (its group); only links that lead out of the
  group are still looked for.
* Index lists are kept in blocks by group, set size and position; a pair of
  blocks whose remaining lengths cannot reach the needed overlap, or that
  belong to one group, is skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import connected_components, shuffle_partitions, stored

#: Shingles that one task gathers before it hands them on.
FLUSH = 2_000_000
#: Characters hashed at once within a task.
CHUNK = 4_000_000
#: Rows of one shingle that its bucket takes, about. A shingle that would
#: exceed this if all flushes held it as often as one does is spread instead.
ONE_SHINGLE = 4_000_000
#: Frequency given to those shingles, which come last in every set.
LAST = 2**31 - 1
#: Characters behind one bucket of the shingle count, about a million shingles.
BUCKET_CHARS = 6_000_000

PACKED = (
    "bucket int, spread boolean, tokens array<long>, freqs array<int>, sets array<long>, counts array<int>, "
    "sizes array<int>, frequent array<long>, docs array<long>"
)
_LONGS, _INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
_PACKED_TYPES = [pa.int32(), pa.bool_(), _LONGS, _INTS, _LONGS, _INTS, _INTS, _LONGS, _LONGS]
_PACKED_NAMES = [field.split()[0] for field in PACKED.split(", ")]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as sorted 64-bit hashes, all texts
    after each other, and their number per text.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text of fewer than ``words`` words has its whole sequence
    as its only shingle; one without words, or NULL, has none.
    """
    split = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    total = int(lengths.sum())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, total)
    ends = np.cumsum(lengths)
    grams = _mix(hashes)
    for k in range(1, words):
        rest = max(total - k, 0)
        grams[:rest] = _mix(grams[:rest] + hashes[k:])
    keep = np.zeros(total, bool)
    for i in np.flatnonzero(lengths):
        start, end = ends[i] - lengths[i], ends[i]
        if lengths[i] < words:
            grams[start] = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes(), seed=int(lengths[i]))
            keep[start] = True
        else:
            end -= words - 1
            grams[start:end].sort()
            keep[start] = True
            keep[start + 1 : end] = grams[start + 1 : end] != grams[start : end - 1]
    before = np.concatenate([[0], np.cumsum(keep)])
    return grams[keep].view(np.int64), before[ends] - before[ends - lengths]


def _packed(rows: list[dict]) -> pa.RecordBatch:
    columns = [pa.array([row.get(name) for row in rows], kind) for name, kind in zip(_PACKED_NAMES, _PACKED_TYPES, strict=True)]
    return pa.RecordBatch.from_arrays(columns, _PACKED_NAMES)


def _runs(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(owner)))


def _dealt(bucket: np.ndarray, owner: np.ndarray, tokens: np.ndarray, sets: np.ndarray, freqs=None, **more) -> Iterator[pa.RecordBatch]:
    """Packs tokens, which lie set by set, into one row per bucket. Buckets
    hold few tokens of a set, so what each run repeats is kept to the set's id."""
    kind = np.uint16 if len(bucket) and bucket.max() < 2**16 else np.int64
    order = np.argsort(bucket.astype(kind), kind="stable")
    bucket, owner, tokens = bucket[order], owner[order], tokens[order]
    freqs = None if freqs is None else freqs[order]
    rows = []
    for start, length in zip(*_runs(bucket), strict=True):
        part = slice(start, start + length)
        first, counts = _runs(owner[part])
        who = owner[part][first]
        rows.append(
            {"bucket": int(bucket[start]), "tokens": tokens[part], "sets": sets[who], "counts": counts.astype(np.int32)}
            | ({} if freqs is None else {"freqs": freqs[part]})
            | more
        )
        if len(rows) == 2000:
            yield _packed(rows)
            rows = []
    if rows:
        yield _packed(rows)


def _listed(bucket: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sizes of sets, one row per bucket that will assemble them."""
    order = np.argsort(bucket, kind="stable")
    rows = [{"bucket": int(bucket[order[a]]), "sets": sets[order[a : a + n]], "sizes": sizes[order[a : a + n]].astype(np.int32)} for a, n in zip(*_runs(bucket[order]), strict=True)]
    if rows:
        yield _packed(rows)


def _scatter(buckets: int, words: int, frequent_from: int):
    """Task function: documents to shingles, packed by shingle bucket."""

    def flush(docs: list, tokens: list, counts: list) -> Iterator[pa.RecordBatch]:
        docs, tokens, counts = list(chain.from_iterable(docs)), np.concatenate(tokens), np.concatenate(counts)
        ends = np.cumsum(counts)
        sets = np.array([xxhash.xxh3_64_intdigest(tokens[e - c : e].tobytes()) for e, c in zip(ends, counts, strict=True)], np.uint64).view(np.int64)
        bucket = int(sets[0] % buckets) if len(sets) else 0
        yield _packed([{"bucket": bucket, "docs": docs, "sets": sets, "sizes": counts.astype(np.int32)}])
        new = np.zeros(len(sets), bool)
        new[np.unique(sets, return_index=True)[1]] = True
        yield from _listed(sets[new] % buckets, sets[new], counts[new])
        owner, inside = np.repeat(np.arange(len(sets)), counts), np.repeat(new, counts)
        owner, tokens = owner[inside], tokens[inside]
        bucket = tokens % buckets
        ordered = np.sort(tokens)
        first, often = _runs(ordered)
        frequent = ordered[first[often >= frequent_from]]
        if len(frequent):
            hot = np.isin(tokens, frequent)
            yield _packed([{"bucket": int(t % buckets), "frequent": [t]} for t in frequent.tolist()])
            yield from _dealt(sets[owner[hot]] % buckets, owner[hot], tokens[hot], sets, spread=True)
            bucket, owner, tokens = bucket[~hot], owner[~hot], tokens[~hot]
        yield from _dealt(bucket, owner, tokens, sets)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, tokens, counts, held = [], [], [], 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            chars = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
            chunk = chars // CHUNK
            for start, length in zip(*_runs(chunk), strict=True):
                found, sizes = shingle_sets(texts.slice(start, length).to_pylist(), words)
                docs.append(ids.slice(start, length).to_pylist())
                tokens.append(found)
                counts.append(sizes)
                held += len(found) + length
                if held >= FLUSH:
                    yield from flush(docs, tokens, counts)
                    docs, tokens, counts, held = [], [], [], 0
        if docs:
            yield from flush(docs, tokens, counts)

    return scatter


def _flat(table: pa.Table, name: str, kind) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return np.asarray(column.flatten(), dtype=kind)


def _share(buckets: int):
    """Task function: keeps the shingles of a bucket that several sets hold,
    with their frequency, packed by set."""

    def share(table: pa.Table) -> pa.Table:
        out = []
        listed = pc.is_valid(table.column("docs"))
        for row in table.filter(listed).select(["docs", "sets", "sizes"]).to_batches():
            for i in range(row.num_rows):
                out.append(_packed([{k: row.column(k)[i].values for k in ("docs", "sets", "sizes")} | {"bucket": 0}]))
        sized = table.filter(pc.and_(pc.invert(listed), pc.is_valid(table.column("sizes"))))
        out += sized.select(_PACKED_NAMES).to_batches()
        frequent = np.unique(_flat(table, "frequent", np.int64))
        rest = table.filter(pc.is_valid(table.column("tokens")))
        spread = np.asarray(pc.fill_null(rest.column("spread"), False))
        for hot in (True, False):
            part = rest.filter(pa.array(spread == hot))
            tokens, sets = _flat(part, "tokens", np.int64), _flat(part, "sets", np.int64)
            owner = np.repeat(np.arange(len(sets)), _flat(part, "counts", np.int32))
            if hot:
                freqs = np.full(len(tokens), LAST, np.int32)
            else:
                order = np.argsort(tokens)
                tokens, owner = tokens[order], owner[order]
                first, often = _runs(tokens)
                keep = np.repeat((often > 1) | np.isin(tokens[first], frequent), often)
                tokens, owner = tokens[keep], owner[keep]
                order = np.lexsort((sets[owner], tokens))
                tokens, owner = tokens[order], owner[order]
                again = np.zeros(len(tokens), bool)
                again[1:] = (tokens[1:] == tokens[:-1]) & (sets[owner[1:]] == sets[owner[:-1]])
                tokens, owner = tokens[~again], owner[~again]
                first, often = _runs(tokens)
                known = np.isin(tokens[first], frequent)
                freqs = np.repeat(np.where(known, LAST, often), often).astype(np.int32)
                keep = freqs > 1
                order = np.argsort(owner[keep], kind="stable")
                tokens, owner, freqs = tokens[keep][order], owner[keep][order], freqs[keep][order]
            if len(tokens):
                out += _dealt(sets[owner] % buckets, owner, tokens, sets, freqs)
        return pa.Table.from_batches(out, pa.schema(list(zip(_PACKED_NAMES, _PACKED_TYPES, strict=True))))

    return share


def _assemble(percent: int):
    """Task function: the shared shingles of each set, rarest first, for sets
    that share enough of them to have a similar one. ``indexed`` is the number
    of leading ones of which two similar sets have at least one in common."""

    def assemble(table: pa.Table) -> pa.Table:
        sized = pc.is_valid(table.column("sizes"))
        known, at = np.unique(_flat(table.filter(sized), "sets", np.int64), return_index=True)
        sizes = _flat(table.filter(sized), "sizes", np.int32)[at]
        table = table.filter(pc.invert(sized))
        tokens, freqs = _flat(table, "tokens", np.int64), _flat(table, "freqs", np.int32)
        owner = np.repeat(_flat(table, "sets", np.int64), _flat(table, "counts", np.int32))
        order = np.lexsort((tokens, freqs, owner))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner = tokens[new], owner[new]
        first, shared = _runs(owner)
        size = sizes[np.searchsorted(known, owner[first])]
        needed = -(-percent * size.astype(np.int64) // 100)
        able = shared >= needed
        offsets = np.concatenate([[0], np.cumsum(shared[able])])
        inside = np.repeat(able, shared)
        return pa.table({
            "set_id": owner[first[able]],
            "size": size[able],
            "tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[inside])),
            "indexed": (shared - needed + 1)[able].astype(np.int32),
        })

    return assemble


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar, by their whole overlap."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where((100 + percent) * common >= percent * (F.col("size_a").cast("long") + F.col("size_b")))
        .select("a", "b")
    )


def _leading_out(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different groups that an index list brings together.

    Lists are cut into blocks by group, size and position. Blocks are paired
    first, and only blocks that can hold a similar pair are opened.
    """
    reach = F.col("size") - F.col("position")
    blocks_of = ["token", "group", "size_block", "place_block"]
    entries = entries.withColumns({
        "reach": reach,
        "size_block": F.floor(F.log2("size") * 2).cast("int"),
        "place_block": F.floor(F.log2(reach)).cast("int"),
    })
    blocks = entries.groupBy(*blocks_of).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max("reach").alias("reach")
    )
    several = blocks.groupBy("token").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low < _high")
    blocks = blocks.join(several.select("token"), "token")
    left, right = (blocks.select("token", *(F.col(c).alias(f"{c}_{s}") for c in blocks.columns if c != "token")) for s in "ab")
    opened = left.join(right, "token").where(
        (F.col("group_a") < F.col("group_b"))
        & (100 * F.col("most_a") >= percent * F.col("least_b"))
        & (100 * F.col("most_b") >= percent * F.col("least_a"))
        & ((100 + percent) * F.least("reach_a", "reach_b") >= percent * (F.col("least_a") + F.col("least_b")))
    )
    for s, other in ("ab", "ba"):
        side = entries.select("token", *(F.col(c).alias(f"{c}_{s}") for c in blocks_of[1:]), F.col("set_id").alias(s), F.col("size").alias(f"s_{s}"), F.col("reach").alias(f"r_{s}"))
        # Only the sets that can be similar to one in the other block leave their own.
        opened = opened.join(side, ["token", *(f"{c}_{s}" for c in blocks_of[1:])]).where(
            (100 + percent) * F.least(f"r_{s}", f"reach_{other}") >= percent * (F.col(f"s_{s}") + F.col(f"least_{other}"))
        )
    return opened.where((100 + percent) * F.least("r_a", "r_b") >= percent * (F.col("s_a") + F.col("s_b"))).select("a", "b").distinct()


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles are similar.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets. Returns, per input row, ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest id reachable over links, itself included).
    No link between different sets is lost, and equal sets are compared once.
    A text that is NULL or has no words has an empty set and links with
    nothing; a NULL id keeps its row and counts for no group's smallest id.
    Other columns are ignored. Sets are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), chars // BUCKET_CHARS)
    frequent_from = max(ONE_SHINGLE // max(chars // BUCKET_CHARS, 1), 2)
    packed = stored(
        docs.mapInArrow(_scatter(buckets, words, frequent_from), PACKED).groupBy("bucket").applyInArrow(_share(buckets), PACKED), "shingles"
    )
    members = packed.where("docs IS NOT NULL").select(F.inline(F.arrays_zip("docs", "sets", "sizes"))).toDF("doc_id", "set_id", "n_shingles")
    sets = stored(
        packed.where("docs IS NULL").groupBy("bucket").applyInArrow(
            _assemble(percent), "set_id long, size int, tokens array<long>, indexed int"
        ),
        "sets",
    )
    own = F.col("size") - F.size("tokens")
    entries = sets.select("set_id", "size", own.alias("own"), F.posexplode(F.slice("tokens", 1, F.col("indexed")))).select(
        "set_id", "size", "own", (F.col("own") + F.col("pos")).alias("position"), F.col("col").alias("token")
    )
    hubs = entries.groupBy("token").agg(
        F.count("*").alias("n"), F.min(F.struct((F.col("own") / F.col("size")).alias("share"), "set_id")).alias("hub")
    ).where("n > 1").select("token", F.col("hub.set_id").alias("hub"), (-F.col("hub.share")).alias("central"))
    votes = entries.join(hubs, "token").where("set_id != hub").groupBy("set_id", "hub").agg(F.count("*").alias("n"), F.max("central").alias("central"))
    chosen = votes.groupBy("set_id").agg(F.max(F.struct("n", "central", "hub")).alias("closest"), F.max(F.struct("central", "n", "hub")).alias("middle"))
    nearest = chosen.select(F.col("set_id").alias("a"), F.explode(F.array_distinct(F.array("closest.hub", "middle.hub"))).alias("b"))
    links = stored(_verified(nearest, sets, percent), "hub-links")
    groups = connected_components(links)
    grouped = entries.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
    onward = _verified(_leading_out(grouped.select("token", "group", "set_id", "size", "position"), percent), sets, percent)
    groups = connected_components(links.union(onward))

    firsts = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "first", F.coalesce("component", "set_id").alias("group"))
    lowest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    named = firsts.join(lowest, "group").select("set_id", "component_id")
    filled = members.where("n_shingles > 0").join(named, "set_id").select("doc_id", F.col("n_shingles").cast("long"), "component_id")
    return filled.union(members.where("n_shingles = 0").select("doc_id", F.lit(0).cast("long"), "doc_id"))
