"""Corpus jobs over stored tables: each takes a session and the folder that
holds ``documents.parquet`` and the other tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import jaccard, licenses, lines, manifest, mixing, packing, sharding, token_files, toxicity, trie, vectors, winnow
from hourcast.llm.tables import lower_ascii, stored, word_count
from hourcast.session import new_output_dir, read_table


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 512 to 4096 words packed from all documents."""
    docs = read_table(spark, data_dir, "documents")
    return packing.packed_sequences(docs.select("doc_id", word_count(F.col("text")).alias("length")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with similar sets of five-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents by a network trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.train_on(docs, read_table(spark, data_dir, "labels")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.93 or more."""
    return vectors.similar_vectors(read_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of edited copies."""
    return winnow.edited_fingerprints(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mixed(read_table(spark, data_dir, "documents")).drop("body")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names, notices and identifier tags in all documents."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses as repeats of another's, as a compressed
    bitmap, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = lines.without_lines(docs, lines.repeated_lines(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "dropped")


def token_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of all documents and reads them back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_output_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(spark, path)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefixes that rebuilt conversations share, with the text that a
    cache of them would save. A rebuilt conversation opens with up to eight
    turns of another one, as prompts with a common opening do."""
    head_turns = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return trie.prefix_trie(read_table(spark, data_dir, "conversations"), F.col("conv_id") - F.col("conv_id") % 5, head_turns)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash tree of all documents by source. For one document in five, the
    root is folded from a text in lower case, which must not verify."""
    docs = read_table(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    replaced = F.when(changed, manifest.leaf_hash(*columns[:-1], lower_ascii(F.col("text"))))
    leaves = docs.select("doc_id", "source", manifest.leaf_hash(*columns).alias("leaf"), replaced.alias("replacement"))
    return manifest.hash_tree(leaves, "source", "doc_id")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near-equal bytes, by a stored slot map."""
    text = F.coalesce("text", F.lit(""))
    records = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.virtual_slot(F.col("doc_id")).alias("virtual_slot"),
    ), "records")
    path = new_output_dir(spark, "slot-map")
    sharding.write_map(sharding.rebalanced(sharding.slot_sizes(records), shards), path, version=1)
    placed = sharding.sharded(records, sharding.read_map(spark, path, version=1), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
