"""From raw documents to training sequences, stage by stage.

Each stage reads what the one before it kept, as stored Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import jaccard, lines, mixing, packing, toxicity
from hourcast.llm.tables import stored, word_count
from hourcast.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity network, trained on the labels of the
    table folder, rejects."""
    network = toxicity.train_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, network)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document already holds, and documents of
    which nothing stays."""
    cleaned = lines.cleaned_documents(docs, lines.repeated_lines(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group of similar ones.

    Of rows that repeat both id and text one stays. Documents without an id
    cannot be named as copies: of them, only exact copies go."""
    groups = jaccard.similar_documents(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    key = F.struct(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), F.xxhash64("text"))
    repeated = stored(docs.groupBy(key.alias("key")).count().where("count > 1").select(F.xxhash64("key").alias("key")), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, F.xxhash64(key) == F.col("key"), "left_anti")
    return once.union(kept.join(repeated, F.xxhash64(key) == F.col("key"), "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents from each source up to its target share, some twice or
    three times."""
    mixed = mixing.repeated_by(docs, mixing.mixed(docs))
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences: where each piece of text goes."""
    return packing.packed_sequences(docs.select("doc_id", word_count(F.col("text")).alias("length")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
