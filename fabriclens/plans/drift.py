"""Configuration that one environment lacks or sets differently from most others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.plans.history import latest_batch_per_env
from fabriclens.plans.quality import prune_by_catalog
from fabriclens.sources.inventory import read_catalog
from fabriclens.sources.objects import K, accepted, read_objects


def _differing_names(left: Column, right: Column) -> Column:
    """Names whose entry is in only one of two entry lists, as sorted text."""
    entries = F.concat(F.array_except(left, right), F.array_except(right, left))
    return F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda e: e.key))), ",")


def build_environment_drift(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Departures of each environment's latest snapshot from what most environments have.

    An object is compared if more than half of the environments have it. Its norm is
    the attribute map that most of them have, and among equally common ones that of the
    smallest environment. Equal maps are counted first, so an object's group holds its
    different maps and the names of their environments.
    """
    latest = latest_batch_per_env(objects)
    configured = accepted(objects.where(F.col("dn").startswith("uni/") & (F.col("class_name") != "fvCEp")))
    pruned = prune_by_catalog(configured.join(latest, K, "left_semi"), catalog)
    variants = (pruned.select("class_name", "dn", F.struct(*K).alias("place"),
                              F.array_sort(F.map_entries("attributes")).alias("entries"))
                .groupBy("class_name", "dn", "entries")
                .agg(F.array_sort(F.collect_list("place")).alias("places")))
    rank = F.struct((-F.size("places")).alias("n"), F.get("places", F.lit(0)).alias("smallest"), "entries")
    compared = variants.groupBy("class_name", "dn").agg(
        F.min(rank)["entries"].alias("norm"), F.collect_list(F.struct("entries", "places")).alias("variants"))
    # One row with all environments.
    everywhere = latest.agg(F.collect_list(F.struct(*K)).alias("everywhere"))
    shared = (compared.crossJoin(F.broadcast(everywhere)).withColumn("present", F.flatten("variants.places"))
              .where(F.size("present") * 2 > F.size("everywhere")))
    different = (shared.select("class_name", "dn", "norm", F.explode("variants").alias("variant"))
                 .where(F.col("variant.entries") != F.col("norm"))
                 .select("class_name", "dn", F.explode("variant.places").alias("place"), F.lit("different").alias("status"),
                         _differing_names(F.col("variant.entries"), F.col("norm")).alias("differs")))
    missing = shared.select("class_name", "dn", F.explode(F.array_except("everywhere", "present")).alias("place"),
                            F.lit("missing").alias("status"), F.lit(None).cast("string").alias("differs"))
    return different.unionByName(missing).select("place.*", "class_name", "dn", "status", "differs")


# -- queries over a data folder -------------------------------------------------

def environment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where an environment's latest configuration departs from most others."""
    return build_environment_drift(read_objects(spark, root), read_catalog(spark, root))
