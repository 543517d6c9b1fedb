"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution lets Spark pick
# broadcast joins from measured sizes, coalesce small shuffle partitions and
# split skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fabriclens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate results there, so every executor must see it. Where
    the setting is missing, a session whose executors all run in this process
    gets a new temporary folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="fabriclens-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Iterative jobs call this once per round so that each round's plan stays
    one join deep and a lost executor recomputes at most one round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
