"""Fabric health reports: optics, power supplies, faults, software, errors, VLANs, ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.operators.lists import sorted_list
from fabriclens.plans.interfaces import (build_interface_errors, build_interface_inventory,
                                         build_leaf_vlans, build_node_inventory,
                                         build_static_bindings, build_transceivers)
from fabriclens.sources.objects import K, class_table, read_objects


def build_optic_inventory_summary(optics: DataFrame) -> DataFrame:
    """Optics per model and vendor per snapshot, with distinct serials."""
    return (optics.groupBy(*K, "guiCiscoEID", "guiName")
            .agg(F.count(F.lit(1)).alias("optics"),
                 F.count_distinct("guiSN").alias("serials")))


def build_duplicate_optic_serials(optics: DataFrame) -> DataFrame:
    """Serials reported on more than one port of a snapshot, with the ports listed."""
    ports = optics.where(F.col("guiSN").isNotNull()).select(*K, "guiSN", "dn").distinct()
    return (ports.groupBy(*K, "guiSN")
            .agg(F.count(F.lit(1)).alias("ports"), sorted_list("dn").alias("port_list"))
            .where(F.col("ports") > 1))


def build_node_hardware_health(objects: DataFrame) -> DataFrame:
    """Power supplies per switch and snapshot, those not ``ok`` and their states."""
    t = class_table(objects, "eqptPsu", ["operSt"], blank_as_null=False)
    rows = t.select(*K, D.node_id_or_null("dn").alias("node"), "operSt")
    bad = ~F.coalesce(F.col("operSt") == "ok", F.lit(False))
    states = rows.where(F.col("operSt").isNotNull() & (F.col("operSt") != "ok")) \
        .select(*K, "node", "operSt").distinct() \
        .groupBy(*K, "node").agg(sorted_list("operSt").alias("states"))
    counts = rows.groupBy(*K, "node").agg(F.count(F.lit(1)).alias("psus"),
                                         F.count(F.when(bad, F.lit(1))).alias("not_ok"))
    return counts.join(states, [*K, "node"], "left") \
        .select(*K, "node", "psus", "not_ok", "states")


def build_fault_summary(objects: DataFrame) -> DataFrame:
    """Faults per snapshot, severity and code, with the number of distinct objects hit."""
    t = class_table(objects, "faultInst", ["severity", "code"])
    rows = t.select(*K, "severity", "code", D.fault_target("dn").alias("target"))
    return (rows.groupBy(*K, "severity", "code")
            .agg(F.count(F.lit(1)).alias("faults"), F.count_distinct("target").alias("ports")))


def build_software_version_drift(nodes: DataFrame) -> DataFrame:
    """Leaf and spine switches not on the most common version of their snapshot."""
    switches = nodes.where(F.col("role").isin("leaf", "spine"))
    counts = (switches.where(F.col("version").isNotNull())
              .groupBy(*K, "version").count())
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy(*K).orderBy(F.col("count").desc(), F.col("version").desc())))
    majority = ranked.where(F.col("_r") == 1).select(*K, F.col("version").alias("majority"))
    return (switches.join(majority, K, "left")
            .where(F.col("version").isNull() | ~F.col("version").eqNullSafe(F.col("majority")))
            .select(*K, "dn", "name", "version", "majority"))


def top_per_group(df: DataFrame, keys: list[str], order: list, n: int,
                  spread: str, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..n within ``keys`` by ``order`` (exact), with a two-stage ranking.

    Each group is first cut to its top ``n`` within ``buckets`` hash buckets
    of ``spread``, so a group holding a large share of the rows is ranked by
    many tasks; the final ranking sees at most ``n x buckets`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(spread), F.lit(buckets))
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    pre = (df.withColumn("_bucket", bucket)
           .withColumn("_r", F.row_number().over(local))
           .where(F.col("_r") <= n).drop("_r", "_bucket"))
    final = Window.partitionBy(*keys).orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= n))


def build_error_port_ranking(errors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ports with the most input errors per snapshot."""
    rows = errors.where(F.col("_inErrors") > 0)
    ranked = top_per_group(rows, K, [F.col("_inErrors").desc(), F.col("dn").asc()], n, "dn")
    return ranked.select(*K, F.col("rank").cast("int").alias("rank"), "dn", "_inErrors")


def build_node_error_summary(errors: DataFrame) -> DataFrame:
    """Per switch and snapshot: ports with counters, ports with errors, input totals."""
    rows = errors.withColumn("node", D.node_id_or_null("dn"))
    return rows.groupBy(*K, "node").agg(
        F.count(F.lit(1)).alias("ports"),
        F.count(F.when(F.col("_haveError"), F.lit(1))).alias("error_ports"),
        F.coalesce(F.sum("_inErrors"), F.lit(0)).cast("bigint").alias("in_errors"),
        F.coalesce(F.sum("_inDiscards"), F.lit(0)).cast("bigint").alias("in_discards"))


def build_vlan_conflicts(leaf: DataFrame) -> DataFrame:
    """VLANs deployed on one switch for more than one EPG."""
    rows = (leaf.where(F.col("encap").isNotNull() & F.col("epgDn").isNotNull())
            .select(*K, D.node_id_or_null("dn").alias("node"), "encap", "epgDn").distinct())
    return (rows.groupBy(*K, "node", "encap")
            .agg(F.count(F.lit(1)).alias("epgs"), sorted_list("epgDn").alias("epg_list"))
            .where(F.col("epgs") > 1))


def build_policy_group_coverage(inventory: DataFrame) -> DataFrame:
    """Per switch: ports, ports with a policy group, without, and repeated by overlaps."""
    per_port = inventory.groupBy(*K, "_nodeid", "dn").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("_policyGrp").isNotNull()).alias("_covered"))
    return (per_port.groupBy(*K, "_nodeid").agg(
        F.count(F.lit(1)).alias("ports"),
        F.count(F.when(F.col("_covered"), F.lit(1))).alias("covered"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("repeated"))
        .select(*K, "_nodeid", "ports", "covered",
                (F.col("ports") - F.col("covered")).alias("uncovered"), "repeated"))


PORT_DN = r"^topology/pod-([^/]+)/node-([^/]+)/sys/phys-\[(.*)\]$"


def build_unused_ports(objects: DataFrame) -> DataFrame:
    """Admin-up ports that are down with no static binding and no learned endpoint."""
    ports = class_table(objects, "l1PhysIf", ["adminSt"], blank_as_null=False)
    ports = (ports.where((F.col("adminSt") == "up") & F.col("dn").rlike(PORT_DN))
             .select(*K, "dn",
                     F.regexp_extract("dn", PORT_DN, 1).alias("_pod"),
                     F.regexp_extract("dn", PORT_DN, 2).alias("node"),
                     F.regexp_extract("dn", PORT_DN, 3).alias("port")))
    ports = ports.withColumn("path", F.concat(
        F.lit("topology/pod-"), "_pod", F.lit("/paths-"), "node", F.lit("/pathep-["), "port",
        F.lit("]")))
    state = class_table(objects, "ethpmPhysIf", ["operSt", "operStQual"], blank_as_null=False)
    down = (state.where((F.col("operSt") == "down") & F.col("dn").endswith("/phys"))
            .select(*K, D.strip_suffix("dn", "/phys").alias("dn"), "operStQual"))
    bound = class_table(objects, "fvRsPathAtt", ["tDn"], blank_as_null=False) \
        .select(*K, F.col("tDn").alias("path"))
    learned = class_table(objects, "fvCEp", ["fabricPathDn"], blank_as_null=False) \
        .select(*K, F.col("fabricPathDn").alias("path"))
    return (ports.join(down, [*K, "dn"], "inner")
            .join(bound, [*K, "path"], "left_anti")
            .join(learned, [*K, "path"], "left_anti")
            .select(*K, "dn", "node", "port", "operStQual"))


def build_epg_port_footprint(bindings: DataFrame) -> DataFrame:
    """Per EPG: distinct paths, switches and VLANs of its static bindings."""
    rows = bindings.where(F.col("dn").isNotNull())
    paths = (rows.where(F.col("tDn").isNotNull()).select(*K, "dn", "tDn").distinct()
             .groupBy(*K, "dn").agg(F.count(F.lit(1)).alias("paths")))
    nodes = (rows.where(F.col("tDn").isNotNull())
             .select(*K, "dn", F.explode(D.path_nodes("tDn")).alias("node")).distinct()
             .groupBy(*K, "dn").agg(F.count(F.lit(1)).alias("nodes")))
    vlans = (rows.where(F.col("encap").isNotNull()).select(*K, "dn", "encap").distinct()
             .groupBy(*K, "dn").agg(F.count(F.lit(1)).alias("vlans")))
    epgs = rows.select(*K, "dn").distinct()
    return (epgs.join(paths, [*K, "dn"], "left").join(nodes, [*K, "dn"], "left")
            .join(vlans, [*K, "dn"], "left")
            .select(*K, "dn", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("paths", "nodes", "vlans")]))


# -- queries over a data folder -------------------------------------------------

def optic_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Installed optics by model and vendor per snapshot."""
    return build_optic_inventory_summary(build_transceivers(read_objects(spark, root)))


def duplicate_optic_serials(spark: SparkSession, root: str) -> DataFrame:
    """Optic serials seen on more than one port of a snapshot."""
    return build_duplicate_optic_serials(build_transceivers(read_objects(spark, root)))


def node_hardware_health(spark: SparkSession, root: str) -> DataFrame:
    """Power supplies per switch and those not in the ok state."""
    return build_node_hardware_health(read_objects(spark, root))


def fault_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raised faults by severity and code, with the objects they touch."""
    return build_fault_summary(read_objects(spark, root))


def software_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Switches not on their fabric's most common software version."""
    return build_software_version_drift(build_node_inventory(read_objects(spark, root)))


def error_port_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten ports with the most input errors in each snapshot."""
    return build_error_port_ranking(build_interface_errors(read_objects(spark, root)))


def node_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per switch: ports with counters and errors, total input errors and discards."""
    return build_node_error_summary(build_interface_errors(read_objects(spark, root)))


def vlan_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """VLANs deployed on one switch for several EPGs."""
    return build_vlan_conflicts(build_leaf_vlans(read_objects(spark, root)))


def policy_group_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per switch, ports with an access policy group, none, or several."""
    return build_policy_group_coverage(build_interface_inventory(read_objects(spark, root)))


def unused_ports(spark: SparkSession, root: str) -> DataFrame:
    """Enabled but down ports with no binding and no endpoint."""
    return build_unused_ports(read_objects(spark, root))


def epg_port_footprint(spark: SparkSession, root: str) -> DataFrame:
    """How widely each EPG is deployed."""
    return build_epg_port_footprint(build_static_bindings(read_objects(spark, root)))
