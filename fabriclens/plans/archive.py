"""The whole history of all objects, each version stored once.

A version is an object with one set of attributes and the first and last of the
consecutive snapshots that hold it. Versions that may go on are kept in a partition
of their own per environment. A new snapshot rewrites only that partition and adds one for the
versions that ended before it, so its cost doesn't grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.operators.history import batch_steps
from fabriclens.session import cut_lineage
from fabriclens.sources.objects import (ATTRIBUTE_MAP, K, OBJECT, accepted, read_objects, snapshot_keys,
                                        snapshot_objects)
from fabriclens.sources.stored import output_folder

VERSION_COLUMNS = [*OBJECT, "first_batch", "last_batch", "attributes"]
VERSION_TYPE = ("class_name string, dn string, first_batch string, last_batch string, attributes map<string,string>, "
                "env string, ended string")
OPEN = "open"


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """The versions that :func:`add_snapshots` stored at ``table``."""
    return spark.read.schema(VERSION_TYPE).parquet(table)


def add_snapshots(objects: DataFrame, table: str, archive: DataFrame | None = None) -> DataFrame:
    """Add the snapshots of ``objects`` to the versions stored at ``table``, and return all versions.

    ``archive`` is the present content, None for a new table. Snapshots have to come in
    batch order: those not later than an environment's latest are known already and left out.
    """
    spark = objects.sparkSession
    fresh = batches = snapshot_keys(objects)
    if archive is not None:
        going_on = archive.where(F.col("ended") == OPEN)
        latest = going_on.groupBy("env").agg(F.max("last_batch").alias("latest"))
        fresh = fresh.join(latest, "env", "left").where(F.col("latest").isNull() | (F.col("batch") > F.col("latest")))
        batches = fresh.select(*K).unionByName(
            fresh.where("latest is not null").select("env", F.col("latest").alias("batch")))
    ends = F.broadcast(fresh.groupBy("env").agg(F.max("batch").alias("newest")))

    # The lists of snapshots are small. With them broadcast, the objects are shuffled once.
    entries = F.array_sort(F.map_entries("attributes")).alias("entries")
    series = (snapshot_objects(accepted(objects).join(F.broadcast(fresh), K, "left_semi"), together=OBJECT)
              .withColumn("attributes", F.from_json("attributes", ATTRIBUTE_MAP))
              .select(*OBJECT, "batch", F.col("batch").alias("since"), entries))
    if archive is not None:
        series = series.unionByName(going_on.join(ends, "env", "left_semi").select(
            *OBJECT, F.col("last_batch").alias("batch"), F.col("first_batch").alias("since"), entries))
    series = series.join(F.broadcast(batch_steps(batches)), K, "left")

    by_batch = Window.partitionBy(*OBJECT).orderBy("batch")
    goes_on = F.coalesce((F.lag("batch").over(by_batch) == F.col("prev_batch"))
                         & (F.lag("entries").over(by_batch) == F.col("entries")), F.lit(False))
    runs = (series.withColumn("goes_on", goes_on)
            .withColumn("first_batch", F.last(F.when(~F.col("goes_on"), F.col("since")), ignorenulls=True).over(by_batch))
            .withColumn("is_last", ~F.coalesce(F.lead("goes_on").over(by_batch), F.lit(False)))
            .where("is_last").join(ends, "env"))
    versions = runs.select(
        "class_name", "dn", "first_batch", F.col("batch").alias("last_batch"),
        F.map_from_entries("entries").alias("attributes"), "env",
        F.when(F.col("batch") == F.col("newest"), F.lit(OPEN)).otherwise(F.col("batch")).alias("ended"))
    parts = [versions]
    if archive is not None:
        versions = cut_lineage(versions)
        # Ended versions first: if the job stops in between, the next run finds them open still and writes the same again.
        parts = [versions.where(F.col("ended") != OPEN), versions.where(F.col("ended") == OPEN)]
    for part in parts:
        (part.hint("rebalance", "env", "ended").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("env", "ended").parquet(table))
    return read_archive(spark, table)


def rebuild_snapshot(archive: DataFrame, env: str, batch: str) -> DataFrame:
    """The objects of one snapshot: ``env, batch, class_name, dn, attributes``."""
    held = (F.col("env") == env) & (F.col("first_batch") <= batch) & (F.col("last_batch") >= batch)
    return archive.where(held).select("env", F.lit(batch).alias("batch"), "class_name", "dn", "attributes")


# -- queries over a data folder -------------------------------------------------

def snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of every object once; returns the versions."""
    return add_snapshots(read_objects(spark, root), output_folder(spark, "archive")).select(*VERSION_COLUMNS)
