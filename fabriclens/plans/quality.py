"""Data-quality checks and schema discovery over stored snapshot objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.functions.values import blank_to_null
from fabriclens.sources.inventory import read_catalog
from fabriclens.sources.objects import (ATTRIBUTE_MAP, K, SNAPSHOT_PATTERN, accepted,
                                        collapse_repeats, read_objects, shuffled,
                                        snapshot_batch, snapshot_env, snapshot_objects)


def build_snapshot_discovery(objects: DataFrame) -> DataFrame:
    """Every stored export name: accepted or not, its env and batch, object and class counts."""
    per_class = objects.groupBy("snapshot", "class_name").count()
    snap = F.col("snapshot")
    ok = F.coalesce(snap.rlike(SNAPSHOT_PATTERN), F.lit(False))
    return (per_class.groupBy("snapshot")
            .agg(F.sum("count").alias("objects"), F.count("class_name").alias("classes"))
            .select("snapshot", ok.alias("accepted"),
                    F.when(ok, snapshot_env(snap)).alias("env"),
                    F.when(ok, snapshot_batch(snap)).alias("batch"),
                    "objects", "classes"))


def build_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Objects stored more than once in one snapshot, and whether the copies agree.

    Copies are rare, so rows are shuffled by object before they are counted: a
    count ahead of the shuffle would hold nearly every row of an input split.
    """
    versions = shuffled(objects, ["snapshot", "class_name", "dn"]).groupBy("snapshot", "class_name", "dn", "attributes",
                               "collected_at").count()
    return (versions.groupBy("snapshot", "class_name", "dn")
            .agg(F.sum("count").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1)
            .withColumn("identical", F.col("versions") == 1))


def build_late_collected_objects(objects: DataFrame, minutes: int = 60) -> DataFrame:
    """Distinct rows read more than ``minutes`` after their snapshot's UTC stamp."""
    rows = accepted(objects).select(*K, "class_name", "dn", "attributes", "collected_at").distinct()
    stamp = F.try_to_timestamp(F.concat(F.col("batch"), F.lit("+0000")), F.lit("yyyyMMdd_HHmmZ"))
    delay_us = F.unix_micros("collected_at") - F.unix_micros(stamp)
    return (rows.withColumn("_delay_us", delay_us)
            .where(F.col("_delay_us") > minutes * 60 * 1_000_000)
            .select(*K, "class_name", "dn", "collected_at",
                    F.floor(F.col("_delay_us") / 60_000_000).cast("bigint").alias("delay_minutes")))


#: Tasks that share the objects of one class in one snapshot.
SHARES = 32


def build_class_attributes(objects: DataFrame) -> DataFrame:
    """Per class and attribute name: objects having it, blank values, snapshots having it.

    Objects of one class and snapshot meet in a few tasks. Dealt out by ``dn`` alone, every task would
    hold and pass on counts for every snapshot.
    """
    rows = accepted(objects).withColumn("share_of_dn", F.pmod(F.hash("dn"), F.lit(SHARES)))
    rows = collapse_repeats(rows.select(*K, "class_name", "dn", "share_of_dn", "collected_at", "attributes"),
                            [*K, "class_name", "dn", "share_of_dn"], [*K, "class_name", "share_of_dn"], every_class=True)
    entries = rows.select(*K, "class_name",
                          F.explode(F.from_json("attributes", ATTRIBUTE_MAP)).alias("attribute", "value"))
    per_snapshot = entries.groupBy("class_name", "attribute", *K).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("value") == "", F.lit(1))).alias("blanks"))
    return per_snapshot.groupBy("class_name", "attribute").agg(
        F.sum("objects").alias("objects"), F.sum("blanks").alias("blanks"),
        F.count(F.lit(1)).alias("snapshots"))


def attribute_names(objects: DataFrame, class_name: str) -> list[str]:
    """Names of the attributes seen on a class; only the names reach the driver."""
    rows = snapshot_objects(objects, class_name)
    names = (rows.select(F.explode(F.map_keys(F.from_json("attributes", ATTRIBUTE_MAP)))
                         .alias("name")).distinct())
    return sorted(r.name for r in names.collect())


def wide_class(objects: DataFrame, class_name: str, names: list[str] | None = None) -> DataFrame:
    """One class as a table with one column per attribute name seen (text, as stored)."""
    if names is None:
        names = attribute_names(objects, class_name)
    rows = snapshot_objects(objects, class_name)
    parsed = rows.select(*K, "dn", F.from_json("attributes", ATTRIBUTE_MAP).alias("_a"))
    taken = [n for n in names if n not in (*K, "dn")]
    return parsed.select(*K, "dn", *[F.col("_a")[n].alias(n) for n in taken])


def prune_by_catalog(objects: DataFrame, catalog: DataFrame,
                     catalog_name: str = "fabric_classes.json") -> DataFrame:
    """Collapsed objects with the catalog's listed attributes removed (flag 1 entries only)."""
    drops = (catalog.where((F.col("catalog") == catalog_name)
                           & (F.col("remove_properties_flag") == 1))
             .groupBy(F.col("key").alias("class_name"))
             .agg(F.array_distinct(F.flatten(F.collect_list("remove_properties"))).alias("_drop")))
    rows = snapshot_objects(objects).join(drops, "class_name", "left")
    attrs = F.from_json("attributes", ATTRIBUTE_MAP)
    pruned = F.when(F.col("_drop").isNull(), attrs).otherwise(
        F.map_filter(attrs, lambda k, v: ~F.array_contains(F.col("_drop"), k)))
    return rows.select(*K, "class_name", "dn", pruned.alias("attributes"))


#: Relations by class: the attribute that names the target, and the target's class.
RELATIONS = {
    "fvRsBd": ("tDn", "fvBD"),
    "fvRsCons": ("tDn", "vzBrCP"),
    "fvRsProv": ("tDn", "vzBrCP"),
    "vlanCktEp": ("epgDn", "fvAEPg"),
    "infraRsAccBaseGrp": ("tDn", "infraAccBndlGrp"),
    "fvRsPathAtt": ("tDn", "l1PhysIf"),
    "fvCEp": ("fabricPathDn", "l1PhysIf"),
}
BUNDLE_GROUP = "uni/infra/funcprof/accbundle-"
PORT_PATH = r"^(topology/pod-\d+)/paths-(\d+)/pathep-\[(.*)\]\z"


def build_broken_references(objects: DataFrame) -> DataFrame:
    """Relations whose target is blank, or no object of the same snapshot.

    A path to a single port stands for that port. Bundles and other groups are no
    objects of the target class, so such targets are not judged.
    """
    parsed = F.from_json("attributes", "tDn string, epgDn string, fabricPathDn string")
    related = snapshot_objects(objects, list(RELATIONS)).withColumn("_a", parsed)
    target, target_class = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (attribute, other) in RELATIONS.items():
        is_this = F.col("class_name") == name
        target = F.when(is_this, blank_to_null(F.col("_a")[attribute])).otherwise(target)
        target_class = F.when(is_this, F.lit(other)).otherwise(target_class)
    related = related.select(*K, "class_name", "dn", target.alias("target"), target_class.alias("target_class"))
    value = F.col("target")
    target_dn = (F.when(F.col("target_class") == "l1PhysIf", F.when(
                     value.rlike(PORT_PATH), F.regexp_replace(value, PORT_PATH, r"$1/node-$2/sys/phys-[$3]")))
                 .when(F.col("target_class") == "infraAccBndlGrp", F.when(value.startswith(BUNDLE_GROUP), value))
                 .otherwise(value))
    judged = related.withColumn("target_dn", target_dn).where("target is null or target_dn is not null")
    targets = accepted(objects.where(F.col("class_name").isin(*{other for _, other in RELATIONS.values()}))).select(
        *K, F.col("class_name").alias("target_class"), F.col("dn").alias("target_dn")).distinct()
    broken = judged.join(targets, [*K, "target_class", "target_dn"], "left_anti")
    return broken.select(*K, "class_name", "dn", "target",
                         F.when(value.isNull(), "blank").otherwise("missing").alias("status"))


# -- queries over a data folder -------------------------------------------------

def snapshot_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Stored exports with their acceptance, environment and batch."""
    return build_snapshot_discovery(read_objects(spark, root))


def duplicate_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects stored more than once within one snapshot."""
    return build_duplicate_objects(read_objects(spark, root))


def late_collected_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects read more than an hour after their snapshot's stamp."""
    return build_late_collected_objects(read_objects(spark, root))


def class_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute names of every stored class and how often they occur."""
    return build_class_attributes(read_objects(spark, root))


def class_scan(spark: SparkSession, root: str, class_name: str = "faultInst") -> DataFrame:
    """One stored class as a wide table (default: fault instances)."""
    return wide_class(read_objects(spark, root), class_name)


def drop_properties(spark: SparkSession, root: str,
                    catalog: str = "fabric_classes.json") -> DataFrame:
    """Stored controller objects pruned by the controller catalog's drop lists."""
    return prune_by_catalog(read_objects(spark, root), read_catalog(spark, root), catalog)


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Relations that point nowhere."""
    return build_broken_references(read_objects(spark, root))
