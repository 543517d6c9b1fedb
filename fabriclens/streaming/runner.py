"""Running file streams to completion with exactly-once outputs.

A stream reads a table folder as files arrive. Each micro-batch's results
are written under ``<table>/batch_id=<n>`` with overwrite, so a batch that
is replayed after a failure replaces its own earlier attempt instead of
adding a copy; together with the checkpointed source offsets and state this
gives exactly-once tables across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fabriclens.session import checkpoint_dir


def stream_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs and checkpoints, under a shared location.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table folder (or single file) read as a stream, schema taken from the data."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(
        hadoop_path.getParent().toString())


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as that batch's slice of ``table`` (replays overwrite)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    micro-batch.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed micro-batch slices of ``table`` (empty with ``schema`` when none yet)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").parquet(table)
