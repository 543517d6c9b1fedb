"""Landed responses -> flattened objects, as a stream with exactly-once output.

Redelivered copies (equal ``response_id``) are dropped by the stream's
deduplication state, so a copy arriving hours later is still recognised.
Usable responses (no error, status 200, a parseable body carrying its
list) are flattened into one row per list element and appended to the
object table; all others go to the quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.sources.objects import table_path
from fabriclens.sources.responses import envelope_status, fetch_failed, with_envelope
from fabriclens.streaming.runner import (read_batches, read_stream, run_available, stream_root,
                                         write_batch)

OBJECT_SCHEMA = ("response_id long, environment string, device_type string, class_key string, "
                 "run_stamp string, position int, dn string, attributes map<string,string>")
QUARANTINE_SCHEMA = "response_id long, environment string, device_type string, reason string"


def flatten_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(objects, quarantine)`` of a set of distinct responses."""
    env = with_envelope(responses)
    usable = ~fetch_failed() & F.col("_json_ok")
    keep = ["response_id", "environment", "device_type", "class_key", "run_stamp"]
    apic = (env.where(usable & (F.col("device_type") == "cisco_apic"))
            .select(*keep, F.posexplode("_imdata").alias("position", "_element"))
            .withColumn("attributes",
                        F.col("_element")[F.col("class_key")].getField("attributes"))
            .where(F.col("_element")[F.col("class_key")].isNotNull()))
    listed = (env.where(usable & F.col("device_type").isin("f5_ltm", "cisco_mso"))
              .select(*keep, F.posexplode("_items").alias("position", "attributes")))
    cols = [*keep, F.col("position").cast("int").alias("position"),
            F.col("attributes").getItem("dn").alias("dn"), "attributes"]
    objects = apic.select(*cols).unionByName(listed.select(*cols))
    status = envelope_status()
    quarantine = (env.where(~status.isin("ok", "count_mismatch") | ~usable)
                  .select("response_id", "environment", "device_type", status.alias("reason")))
    return objects, quarantine


def ingest_stream(stream: DataFrame, out_dir: str) -> None:
    """Run the ingestion over everything available in ``stream``; restartable from ``out_dir``."""
    distinct = stream.dropDuplicates(["response_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        objects, quarantine = flatten_responses(batch)
        write_batch(objects, f"{out_dir}/objects", batch_id)
        write_batch(quarantine, f"{out_dir}/quarantine", batch_id)

    run_available(distinct, handle, f"{out_dir}/_checkpoint")


def ingested_objects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The object table written so far."""
    return read_batches(spark, f"{out_dir}/objects", OBJECT_SCHEMA).drop("batch_id")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Responses set aside so far, with the reason."""
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def stream_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses under ``root`` into a new object table and return it."""
    out_dir = stream_root(spark, "ingest-responses")
    ingest_stream(read_stream(spark, table_path(root, "api_responses")), out_dir)
    return ingested_objects(spark, out_dir)
