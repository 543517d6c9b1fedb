"""Running health of collection runs, as a streaming aggregation.

Redelivered responses are dropped by ``response_id``; the aggregate per
``(environment, device_ip, run_stamp)`` lives in checkpointed state, and
each trigger replaces the health table with the complete current result
(one row per device run, far fewer than responses), so restarts never
double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.sources.objects import table_path
from fabriclens.sources.responses import fetch_failed
from fabriclens.streaming.runner import read_stream, run_available, stream_root

HEALTH_SCHEMA = ("environment string, device_ip string, run_stamp string, responses long, "
                 "failed long, first_fetch timestamp, last_fetch timestamp")


def health_aggregate(responses: DataFrame) -> DataFrame:
    """Per device run: responses, failed responses, first and last fetch."""
    return (responses.dropDuplicates(["response_id"])
            .groupBy("environment", "device_ip", "run_stamp")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum(fetch_failed().cast("long")).alias("failed"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch")))


def health_stream(stream: DataFrame, out_dir: str) -> None:
    """Update the health table from everything available in ``stream``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/health")

    run_available(health_aggregate(stream), handle, f"{out_dir}/_checkpoint", "complete")


def health_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current health table."""
    return spark.read.schema(HEALTH_SCHEMA).parquet(f"{out_dir}/health")


def stream_collection_health(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses under ``root`` and return the run health table."""
    out_dir = stream_root(spark, "collection-health")
    health_stream(read_stream(spark, table_path(root, "api_responses")), out_dir)
    return health_table(spark, out_dir).select(
        "environment", "device_ip", "run_stamp", "responses", "failed",
        "first_fetch", "last_fetch")
