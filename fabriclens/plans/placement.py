"""Where endpoints and VLANs sit on the switches, and what hangs on each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.values import blank_to_null, whole_number
from fabriclens.operators.lists import sorted_list
from fabriclens.plans.contracts import consumers, providers
from fabriclens.plans.interfaces import build_interface_inventory, build_leaf_vlans, build_static_bindings
from fabriclens.sources.objects import K, class_table, read_objects


def _part(text: str, pattern: str) -> Column:
    return blank_to_null(F.regexp_extract(text, pattern, 1))


def build_switch_outage_impact(objects: DataFrame) -> DataFrame:
    """Per switch and endpoint group that loses endpoints with it: how many, of how many, and who depends on the group.

    Endpoints on a path over two switches survive the loss of either. They are counted
    per group and switch first; a group's total then adds up these few rows.
    """
    endpoints = class_table(objects, "fvCEp", ["fabricPathDn"]).select(
        *K, D.endpoint_epg("dn").alias("epg"), whole_number(_part("fabricPathDn", r"/paths-(\d+)/")).alias("node"))
    per_node = endpoints.groupBy(*K, "epg", "node").agg(F.count(F.lit(1)).alias("cut"))
    totals = per_node.withColumn("endpoints", F.sum("cut").over(Window.partitionBy(*K, "epg")))
    lost = totals.where("node is not null")
    served = (providers(objects).where("contract is not null").distinct()
              .join(lost.select(*K, F.col("epg").alias("provider_epg")).distinct(), [*K, "provider_epg"], "left_semi"))
    dependents = (served.join(consumers(objects).distinct(), [*K, "contract"])
                  .where(F.col("consumer_epg") != F.col("provider_epg"))
                  .select(*K, F.col("provider_epg").alias("epg"), "consumer_epg").distinct()
                  .groupBy(*K, "epg").agg(F.count(F.lit(1)).alias("dependents")))
    return lost.join(dependents, [*K, "epg"], "left").select(
        *K, "node", "epg", "endpoints", "cut", (F.col("cut") == F.col("endpoints")).alias("down"),
        F.coalesce("dependents", F.lit(0)).alias("dependents"))


def build_vlan_deployment_check(objects: DataFrame) -> DataFrame:
    """VLANs per switch and endpoint group, asked for by static bindings or deployed, and whether both agree."""
    wanted = build_static_bindings(objects).select(
        *K, F.explode(D.path_nodes("tDn")).alias("node"), F.col("dn").alias("epg"), F.col("encap").alias("vlan"),
        F.lit(True).alias("wanted"), F.coalesce(F.col("instrImedcy") == "immediate", F.lit(False)).alias("immediate"))
    deployed = build_leaf_vlans(objects).select(
        *K, D.node_id_or_null("dn").alias("node"), F.col("epgDn").alias("epg"), D.vlan_number("encap").alias("vlan"),
        F.lit(False).alias("wanted"), F.lit(False).alias("immediate"))
    rows = wanted.unionByName(deployed).withColumn("node", whole_number("node")).dropna(subset=["node", "epg", "vlan"])
    status = F.when(F.col("all_wanted"), "missing").when(F.col("any_wanted"), "ok").otherwise("unexpected")
    return (rows.groupBy(*K, "node", "epg", "vlan")
            .agg(F.max("wanted").alias("any_wanted"), F.min("wanted").alias("all_wanted"), F.max("immediate").alias("immediate"))
            .select(*K, "node", "epg", "vlan", status.alias("status"), "immediate"))


def build_endpoint_locations(objects: DataFrame) -> DataFrame:
    """Every learned endpoint with its group, VLAN and port, and what the port inventory says about that port."""
    path = F.col("fabricPathDn")
    port_dn = F.regexp_replace(path, r"^(topology/pod-\d+)/paths-(\d+)/pathep-\[(.*)\]\z", r"$1/node-$2/sys/phys-[$3]")
    endpoints = class_table(objects, "fvCEp", ["mac", "ip", "encap", "fabricPathDn"]).select(
        *K, "dn", D.endpoint_epg("dn").alias("epg"), "mac", F.nullif("ip", F.lit("0.0.0.0")).alias("ip"),
        D.vlan_number("encap").alias("vlan"), _part("fabricPathDn", r"/(?:prot)?paths-(\d+(?:-\d+)?)/").alias("node"),
        _part("fabricPathDn", r"pathep-\[(.*)\]").alias("port"), F.when(port_dn != path, port_dn).alias("port_dn"))
    # Overlapping selectors repeat a port; its other columns are the same on each row.
    inventory = build_interface_inventory(objects).select(*K, F.col("dn").alias("port_dn"), "descr", "operSt", "_policyGrp")
    ports = inventory.distinct().groupBy(*K, "port_dn").agg(
        F.max("descr").alias("descr"), F.max("operSt").alias("operSt"), sorted_list("_policyGrp").alias("_policyGrp"))
    return endpoints.join(ports, [*K, "port_dn"], "left").select(
        *K, "dn", "epg", "mac", "ip", "vlan", "node", "port", "descr", "operSt", "_policyGrp")


# -- queries over a data folder -------------------------------------------------

def switch_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each endpoint group loses when a switch goes down."""
    return build_switch_outage_impact(read_objects(spark, root))


def vlan_deployment_check(spark: SparkSession, root: str) -> DataFrame:
    """VLANs that bindings ask for against those the switches deploy."""
    return build_vlan_deployment_check(read_objects(spark, root))


def endpoint_locations(spark: SparkSession, root: str) -> DataFrame:
    """Where every learned endpoint is plugged in."""
    return build_endpoint_locations(read_objects(spark, root))
