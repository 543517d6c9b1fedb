"""Writing intermediate results to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fabriclens.session import checkpoint_dir

#: Rows go to Python functions in Arrow batches of about this many bytes (one row at least).
BATCH_BYTES = 1 << 22
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and Spark knows the table's real size when it plans joins. Python
    functions in ``df`` get batches of bounded size, unless the session sets one:
    by default a batch may hold all texts of a task, in Spark and in Python.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    bounded = spark.conf.get(_BATCH_SETTING, None) is None
    if bounded:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if bounded:
            spark.conf.unset(_BATCH_SETTING)
    return spark.read.schema(df.schema).parquet(path)
