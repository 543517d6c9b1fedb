"""Address space: configured networks, overlaps, and where endpoints sit.

Networks and addresses are compared as bit strings. Network ``N/p``
contains address (or network) ``A/q`` exactly when ``p <= q`` and the first
``p`` bits agree, so each candidate is looked up by an equi-join on
``(env, batch, family, p, first p bits)`` for every prefix length ``p``
configured in the snapshot. This replaces a range join or a pairwise
comparison with hash joins; the prefix lengths per snapshot are few (at
most 33 + 129), and a supernet matched by many addresses is a skewed key on
the address side of an inner join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.cidr import address_bits, network_bits, settled, with_network
from fabriclens.operators.history import batch_steps
from fabriclens.plans.contracts import bridge_domain_relations
from fabriclens.sources.objects import K, accepted, class_table, read_objects


def build_subnet_networks(objects: DataFrame) -> DataFrame:
    """Every configured gateway with owner, network, family and validity."""
    t = class_table(objects, "fvSubnet", ["ip"])
    rows = t.select(*K, "dn", D.subnet_owner("dn").alias("owner"), F.col("ip").alias("gateway"))
    out = settled(with_network(rows, "gateway", "subnet", "family"))
    return out.select(*K, "dn", "owner", "gateway", "subnet", "family",
                      F.col("family").isNotNull().alias("valid"))


def _valid_networks(networks: DataFrame) -> DataFrame:
    """Valid networks with prefix length and network bits.

    The rows are hash-partitioned on ``(env, batch, dn)`` once: every join
    that uses the networks more than once then reads the same exchange
    (Spark reuses it), so the attribute parsing runs once per query.
    The key is fine-grained, so a snapshot holding a third of all rows
    still spreads over all tasks.
    """
    return settled(networks.where(F.col("valid"))
                   .withColumn("plen", F.substring_index("subnet", "/", -1).try_cast("int"))
                   .withColumn("bits", network_bits(F.col("subnet")))).repartition(*K, "dn")


def _prefix_lengths(nets: DataFrame) -> DataFrame:
    """Distinct prefix lengths configured per snapshot and family (a few dozen rows each)."""
    return nets.select(*K, "family", F.col("plen").alias("q")).distinct()


def build_overlapping_subnets(networks: DataFrame) -> DataFrame:
    """Pairs of networks of one snapshot and family where one contains the other.

    Each network emits its own bit prefix at every shorter-or-equal length that
    the snapshot has configured; a probe that equals another network's bits at
    that network's length is a containing network.
    Duplicates collapse through the final ``distinct``.
    """
    nets = _valid_networks(networks).select(*K, "family", "dn", "subnet", "plen", "bits")
    outer = nets.select(*K, "family", F.col("dn").alias("x_dn"), F.col("subnet").alias("x_net"),
                        F.col("plen").alias("q"), F.col("bits").alias("key"))
    inner = (nets.join(_prefix_lengths(nets), [*K, "family"]).where(F.col("q") <= F.col("plen"))
             .withColumn("key", F.substring("bits", 1, F.col("q"))))
    pairs = (inner.join(outer, [*K, "family", "q", "key"], "inner")
             .where(F.col("dn") != F.col("x_dn")))
    first = F.col("x_dn") < F.col("dn")
    return (pairs.select(
        *K,
        F.when(first, F.col("x_dn")).otherwise(F.col("dn")).alias("dn_a"),
        F.when(first, F.col("x_net")).otherwise(F.col("subnet")).alias("subnet_a"),
        F.when(first, F.col("dn")).otherwise(F.col("x_dn")).alias("dn_b"),
        F.when(first, F.col("subnet")).otherwise(F.col("x_net")).alias("subnet_b"),
        (F.col("x_net") == F.col("subnet")).alias("same_network"))
        .distinct())


def endpoints(objects: DataFrame) -> DataFrame:
    """Learned endpoints with a valid IP address other than ``0.0.0.0``."""
    t = class_table(objects, "fvCEp", ["ip"], blank_as_null=False)
    rows = t.select(*K, "dn", "ip", D.endpoint_epg("dn").alias("epg"))
    rows = settled(with_network(rows.where(~F.col("ip").contains("/")), "ip", "_net", "family"))
    return settled(rows.where(F.col("family").isNotNull() & (F.col("ip") != "0.0.0.0"))
            .withColumn("bits", address_bits(F.substring_index("_net", "/", 1)))
            .drop("_net"))


def build_endpoint_subnet_match(objects: DataFrame, networks: DataFrame) -> DataFrame:
    """Each endpoint's most specific configured network, and whether it is its own EPG's."""
    nets = _valid_networks(networks).select(
        *K, "family", F.col("plen").alias("q"), F.col("bits").alias("key"),
        F.col("dn").alias("net_dn"), "subnet", "owner")
    eps = endpoints(objects)
    probes = (eps.join(_prefix_lengths(_valid_networks(networks)), [*K, "family"], "inner")
              .withColumn("key", F.substring("bits", 1, F.col("q"))))
    best = (probes.join(nets, [*K, "family", "q", "key"], "inner")
            .groupBy(*K, "dn")
            .agg(F.min(F.struct((-F.col("q")).alias("nq"), "owner", "net_dn", "subnet"))
                 .alias("_m"))
            .select(*K, "dn", F.col("_m.subnet").alias("subnet"), F.col("_m.owner").alias("owner")))
    bds = bridge_domain_relations(objects).select(*K, "epg", "bd")
    joined = (eps.select(*K, "dn", "ip", "epg")
              .join(best, [*K, "dn"], "left")
              .join(bds, [*K, "epg"], "left"))
    own = F.coalesce((F.col("owner") == F.col("epg")) | (F.col("owner") == F.col("bd")),
                     F.lit(False))
    return joined.select(*K, "dn", "ip", "epg", "subnet", "owner", own.alias("own"))


def build_address_space_usage(objects: DataFrame) -> DataFrame:
    """Per configured network: owners, distinct endpoint addresses, the share in use, and use in the snapshot before.

    An address counts in its most specific network only. Addresses are compared in
    their canonical form, and made distinct before they are counted.
    """
    networks = build_subnet_networks(objects)
    matched = build_endpoint_subnet_match(objects, networks).where("subnet is not null")
    used = (with_network(matched, "ip", "address").select(*K, "subnet", "address").distinct()
            .groupBy(*K, "subnet").agg(F.count(F.lit(1)).alias("used")))
    owners = (networks.where("valid").select(*K, "subnet", "family", "owner").distinct()
              .groupBy(*K, "subnet", "family").agg(F.count(F.lit(1)).alias("owners")))
    now = owners.join(used, [*K, "subnet"], "left").withColumn("used", F.coalesce("used", F.lit(0)))
    steps = batch_steps(accepted(objects))
    before = now.select("env", F.col("batch").alias("prev_batch"), "subnet", F.col("used").alias("prev_used"))
    free_bits = F.when(F.col("family") == "ipv4", 32).otherwise(128) - F.substring_index("subnet", "/", -1).cast("int")
    return (now.join(steps, K, "left").join(before, ["env", "prev_batch", "subnet"], "left")
            .select(*K, "subnet", "owners", "used", (F.col("used") / F.pow(F.lit(2.0), free_bits)).alias("share"), "prev_used"))


# -- queries over a data folder -------------------------------------------------

def subnet_networks(spark: SparkSession, root: str) -> DataFrame:
    """Every configured gateway with its network and validity."""
    return build_subnet_networks(read_objects(spark, root))


def overlapping_subnets(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping networks within a snapshot."""
    return build_overlapping_subnets(build_subnet_networks(read_objects(spark, root)))


def endpoint_subnet_match(spark: SparkSession, root: str) -> DataFrame:
    """Longest-prefix network of every learned endpoint address."""
    objects = read_objects(spark, root)
    return build_endpoint_subnet_match(objects, build_subnet_networks(objects))


def address_space_usage(spark: SparkSession, root: str) -> DataFrame:
    """How full each configured network is, now and in the snapshot before."""
    return build_address_space_usage(read_objects(spark, root))
