"""Physical topology from neighbour discovery (LLDP adjacencies).

Each adjacency names the local switch in its dn and the neighbour by
system name; the name is resolved to a switch of the same snapshot when
exactly one switch carries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.values import whole_number
from fabriclens.operators.graph import connected_components
from fabriclens.sources.objects import K, class_table, read_objects


def switches(objects: DataFrame) -> DataFrame:
    """``env, batch, dn, name, node`` of every topSystem; node is the numeric id."""
    t = class_table(objects, "topSystem", ["name", "id"], blank_as_null=False)
    return t.select(*K, "dn", "name", whole_number("id").alias("node"))


def unique_names(systems: DataFrame) -> DataFrame:
    """``env, batch, name, node`` for names carried by exactly one switch of a snapshot."""
    return (systems.where(F.col("name").isNotNull())
            .groupBy(*K, "name")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("node").alias("node"))
            .where(F.col("_n") == 1).drop("_n"))


def build_lldp_neighbors(objects: DataFrame) -> DataFrame:
    """One row per adjacency with the local switch, port and resolved neighbour."""
    adj = class_table(objects, "lldpAdjEp", ["sysName", "mgmtIp", "portIdV"])
    port = F.regexp_extract("dn", r"if-\[([^\]]*)\]", 1)
    rows = adj.select(*K, "dn", D.node_id_or_null("dn").alias("node"),
                      F.when(F.col("dn").rlike(r"if-\[[^\]]*\]"), port).alias("interface"),
                      F.col("sysName").alias("neighbor"), "mgmtIp", "portIdV")
    names = unique_names(switches(objects)).select(
        *K, F.col("name").alias("neighbor"), F.col("node").alias("neighbor_node"))
    return (rows.join(names, [*K, "neighbor"], "left")
            .select(*K, "dn", "node", "interface", "neighbor", "neighbor_node", "mgmtIp",
                    "portIdV"))


def build_fabric_topology_components(objects: DataFrame) -> DataFrame:
    """Connected pieces of the switch graph per snapshot, labelled by smallest node id."""
    nodes = switches(objects).select(*K, "node")
    links = (build_lldp_neighbors(objects)
             .select(*K, F.col("node").try_cast("bigint").alias("a"),
                     F.col("neighbor_node").alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    return connected_components(nodes, links, K).select(*K, "node", "component", "size")


# -- queries over a data folder -------------------------------------------------

def lldp_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each switch port's discovered neighbour, resolved to a switch where possible."""
    return build_lldp_neighbors(read_objects(spark, root))


def fabric_topology_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the physical topology per snapshot."""
    return build_fabric_topology_components(read_objects(spark, root))
