"""Token ids in fixed-width binary blocks with random access."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import shuffle_partitions

#: Ids in a block, at least; a document is never split between blocks.
BLOCK = 262_144
#: Words whose ids a worker remembers.
REMEMBERED = 1_500_000
#: A full stop or comma that ends a word.
_LAST_STOP = re.compile(rb"[.,](?=\s)(?<=[a-z].)")

_encoders: dict[str, tuple] = {}


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Packs ids into ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, length: int) -> np.ndarray:
    """``length`` ids from the ``start``-th on, without reading those before."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", length, start * width // 8).astype(np.uint32)
    first = start * width // 8
    part = np.frombuffer(packed, np.uint8)[first : ((start + length) * width + 7) // 8]
    bits = np.unpackbits(part, bitorder="little")[start * width - first * 8 :][: length * width]
    whole = np.zeros((length, 32), np.uint8)
    whole[:, :width] = bits.reshape(length, width)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


def _encoder(path: str) -> tuple:
    """The tokenizer, the words it has encoded, whether it ignores the case of
    A-Z and keeps a full stop apart from the word before it, and its added
    tokens in lower case, of which it does not ignore the case."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        whole, *parts = (e.ids for e in tokenizer.encode_batch(["The End.", "the", "end", "."], add_special_tokens=False))
        added = [token.content.encode().lower() for token in tokenizer.get_added_tokens_decoder().values()]
        _encoders[path] = tokenizer, {}, whole == [i for part in parts for i in part], added
    return _encoders[path]


def _folded(text: bytes, added: list[bytes]) -> list[bytes]:
    """Words of a text in lower case, with a last stop apart. Words that hold an
    added token in any case stay as they are."""
    lower = text.lower()
    if any(token in lower for token in added):
        words = text.split()
        return list(chain.from_iterable([w] if any(token in w.lower() for token in added) else _folded(w + b" ", []) for w in words))
    return _LAST_STOP.sub(rb" \g<0>", lower).split()


def encode(texts: list[str | None], path: str) -> list[bytes]:
    """Ids of each text as 32-bit integers.

    For tokenizers that never join across white space: words between ASCII
    white space are encoded once per worker and remembered. Where the tokenizer
    allows it, words that differ only in case or a last stop are one.
    """
    tokenizer, known, folds, added = _encoder(path)
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    words = [_folded(text, added) if folds else text.split() for text in raw]
    new = list(set(chain.from_iterable(words)).difference(known))
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = list(set(chain.from_iterable(words)))
    encoded = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
    known.update((word, array("I", e.ids).tobytes()) for word, e in zip(new, encoded, strict=True))
    return [b"".join(map(known.__getitem__, text)) for text in words]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every whole text of ``docs(doc_id, text)`` and writes the ids in
    ascending ``doc_id`` order (NULL first) below ``path``.

    Each id takes the fewest bits that hold the vocabulary; ``end_id`` closes
    each document, and a NULL text has nothing else. A row is a block:
    ``slot`` and ``block`` order the blocks, ``start`` counts the ids before it
    in its slot, ``doc_ids`` and ``offsets`` say where documents begin, and
    ``packed`` holds ``n_tokens`` ids of ``width`` bits. Spark commits the
    files, so tasks can be repeated, on any file system that Spark writes.
    """
    tokenizer, *_ = _encoder(tokenizer_file)
    width = max(int(max(tokenizer.get_vocab().values(), default=0)), end_id).bit_length()
    end = np.array([end_id], "<u4").tobytes()
    names = ["slot", "block", "start", "n_tokens", "width", "doc_ids", "offsets", "packed"]
    schema = "slot int, block int, start long, n_tokens long, width int, doc_ids array<long>, offsets array<long>, packed binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, block, start = TaskContext.get().partitionId(), 0, 0
        ids, parts, held = [], [], 0

        def closed() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(part) // 4 for part in parts])])
            row = [slot, block, start, int(offsets[-1]), width, ids, offsets[:-1], pack_ids(np.frombuffer(b"".join(parts), "<u4"), width)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, found in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist(), tokenizer_file), strict=True):
                    ids.append(doc_id)
                    parts.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= BLOCK:
                        yield closed()
                        block, start, ids, parts, held = block + 1, start + held, [], [], 0
        if ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        shuffle_partitions(docs.sparkSession), "doc_id"
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Reads the blocks below ``path`` back, one row per document: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian 32-bit integers)."""
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = blocks.groupBy("slot").agg(F.sum("n_tokens").alias("n")).select(
        "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slot_start")
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = [*row["offsets"][1:], row["n_tokens"]]
                ids = unpack_ids(row["packed"], row["width"], 0, row["n_tokens"])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(row["offsets"], ends, strict=True)]
                first = row["slot_start"] + row["start"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([first + a for a in row["offsets"]], pa.int64()),
                    pa.array([b - a for a, b in zip(row["offsets"], ends, strict=True)], pa.int64()), pa.array(sums, pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per partition that wrote blocks.
    return blocks.join(F.broadcast(slots), "slot").select(
        "slot_start", "start", "n_tokens", "width", "doc_ids", "offsets", "packed"
    ).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
