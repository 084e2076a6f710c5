"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Reads one Parquet table ``<data_dir>/<name>.parquet``; a known schema
    spares reading it from the file footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a private folder of
    its own, which is then registered as the checkpoint folder; a cluster
    session without it is an error, since a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hourcast-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes the DataFrame once to the shared checkpoint folder and returns
    it with its lineage cut, for jobs that read the same input in several
    passes: later passes read the written rows, and a lost executor does not
    send them back to the raw messages."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
