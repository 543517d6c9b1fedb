"""Security-contract analysis.

Which networks does each contract link, and through which filters? The
reports, per snapshot:

* ``epg_subnets``            networks of each EPG: its own subnets plus its bridge domain's
* ``contract_filters``       one row per filter attached to a contract subject
* ``contract_pairs``         consumer x provider EPGs of each contract, with its filter list
* ``contract_subnet_matrix`` consumer networks x provider networks of each contract

Every join carries the snapshot key ``(env, batch)``.

Scale notes. A popular contract (``uni/tn-common/brc-default`` is consumed
by a large share of EPGs) makes the consumer side of the pairing heavily
skewed. The pairing is therefore written as a left outer join plus an anti
join rather than one full outer join: adaptive execution can split a skewed
partition on the preserved side of a left join, but not of a full outer
join. The matrix itself has (consumer subnets x provider subnets) rows per
pair, which no plan can shrink; its joins are left joins on the pair side,
which adaptive execution can split likewise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.cidr import with_network
from fabriclens.operators.lists import in_order, sorted_list
from fabriclens.sources.objects import K, class_table, read_objects

REPORT_NAMES = {
    "epgbd_ip": "epg_subnets",
    "filter": "contract_filters",
    "contract": "contract_pairs",
    "contract_epgip": "contract_subnet_matrix",
}

REPORT_ORDER = {
    "epg_subnets": ["epg"],
    "contract_filters": ["contract"],
    "contract_pairs": ["contract"],
    "contract_subnet_matrix": ["contract"],
}


def _keys_equal(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                null_safe: tuple[str, ...] = ()):
    cond = None
    for lc, rc in pairs:
        term = (left[lc].eqNullSafe(right[rc]) if lc in null_safe
                else left[lc] == right[rc])
        cond = term if cond is None else cond & term
    return cond


def bridge_domain_relations(objects: DataFrame) -> DataFrame:
    """``env, batch, rel_dn, epg, bd`` from ``fvRsBd``; a blank target reads null."""
    return (class_table(objects, "fvRsBd", ["tDn"])
            .select(*K, F.col("dn").alias("rel_dn"),
                    D.strip_suffix("dn", "/rsbd").alias("epg"),
                    F.col("tDn").alias("bd")))


def subnet_gateways(objects: DataFrame) -> DataFrame:
    """``env, batch, dn, owner, gateway`` from ``fvSubnet``."""
    return (class_table(objects, "fvSubnet", ["ip"])
            .select(*K, "dn", D.subnet_owner("dn").alias("owner"),
                    F.col("ip").alias("gateway")))


def build_epg_subnets(objects: DataFrame) -> DataFrame:
    """Networks of each EPG: own subnets, then the bridge domain's; nothing deduplicated.

    Each relation looks up subnets by two owners (the EPG and its bridge
    domain). A relation with neither keeps one row with a null gateway.
    """
    rel = bridge_domain_relations(objects)
    subnets = subnet_gateways(objects).select(*K, "owner", "gateway")
    lookups = rel.select(*K, "rel_dn", "epg", "bd",
                         F.explode(F.array_compact(F.array("epg", "bd"))).alias("owner"))
    matched = lookups.join(subnets, [*K, "owner"], "inner").drop("owner")
    owners = subnets.select(*K, "owner").distinct()
    bare = (rel
            .join(owners.withColumnRenamed("owner", "epg"), [*K, "epg"], "left_anti")
            .join(owners.withColumnRenamed("owner", "bd"), [*K, "bd"], "left_anti")
            .withColumn("gateway", F.lit(None).cast("string")))
    rows = matched.unionByName(bare).select(*K, "epg", "bd", "gateway")
    return with_network(rows, "gateway", "subnet")


def build_contract_filters(objects: DataFrame) -> DataFrame:
    """One row per filter attachment: ``contract, filter, action``."""
    return (class_table(objects, "vzRsSubjFiltAtt", ["tnVzFilterName", "action"])
            .select(*K, D.filter_contract("dn").alias("contract"),
                    F.col("tnVzFilterName").alias("filter"), "action"))


def consumers(objects: DataFrame) -> DataFrame:
    return (class_table(objects, "fvRsCons", ["tDn"])
            .select(*K, D.consumer_epg("dn").alias("consumer_epg"),
                    F.col("tDn").alias("contract")))


def providers(objects: DataFrame) -> DataFrame:
    return (class_table(objects, "fvRsProv", ["tDn"])
            .select(*K, D.provider_epg("dn").alias("provider_epg"),
                    F.col("tDn").alias("contract")))


def filter_lists(filters: DataFrame) -> DataFrame:
    """Per contract, its filter names sorted as text, repeats kept; action ignored."""
    return (filters.where(F.col("contract").isNotNull())
            .groupBy(*K, "contract").agg(sorted_list("filter").alias("filter")))


def pair_parties(cons: DataFrame, prov: DataFrame, match_null_keys: bool = True) -> DataFrame:
    """Every consumer x provider of an equal contract; unpaired parties kept once.

    With ``match_null_keys`` consumers and providers with a null contract
    pair with each other, as a pandas merge does.
    """
    null_safe = ("contract",) if match_null_keys else ()
    on = [("env", "env"), ("batch", "batch"), ("contract", "contract")]
    c, p = cons.alias("c"), prov.alias("p")
    paired = (c.join(p, _keys_equal(c, p, on, null_safe), "left")
              .select("c.env", "c.batch", "c.consumer_epg", "c.contract", "p.provider_epg"))
    consumed = cons.select(*K, "contract").distinct().alias("c")
    provider_only = (p.join(consumed, _keys_equal(p, consumed, on, null_safe), "left_anti")
                     .select("env", "batch", F.lit(None).cast("string").alias("consumer_epg"),
                             "contract", "provider_epg"))
    return paired.unionByName(provider_only)


def build_contract_pairs(objects: DataFrame, match_null_keys: bool = True) -> DataFrame:
    """``consumer_epg, contract, provider_epg, filter`` per snapshot."""
    cons, prov = consumers(objects), providers(objects)
    lists = filter_lists(build_contract_filters(objects))
    pairs = pair_parties(cons, prov, match_null_keys)
    with_filters = pairs.join(lists, [*K, "contract"], "left")
    parties = cons.select(*K, "contract").unionByName(prov.select(*K, "contract")).distinct()
    filter_only = (lists.join(parties, [*K, "contract"], "left_anti")
                   .select(*K, F.lit(None).cast("string").alias("consumer_epg"), "contract",
                           F.lit(None).cast("string").alias("provider_epg"), "filter"))
    return (with_filters.select(*K, "consumer_epg", "contract", "provider_epg", "filter")
            .unionByName(filter_only))


def build_contract_subnet_matrix(pairs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Each pair x consumer subnets x provider subnets; a missing side is one null row."""
    lookup = subnets.select(*K, "epg", "subnet")
    consumer_side = lookup.withColumnRenamed("epg", "consumer_epg") \
        .withColumnRenamed("subnet", "consumer_subnet")
    provider_side = lookup.withColumnRenamed("epg", "provider_epg") \
        .withColumnRenamed("subnet", "provider_subnet")
    return (pairs
            .join(consumer_side, [*K, "consumer_epg"], "left")
            .join(provider_side, [*K, "provider_epg"], "left")
            .select(*K, "contract", "consumer_epg", "consumer_subnet",
                    "provider_epg", "provider_subnet", "filter"))


def contract_reports(objects: DataFrame, match_null_keys: bool = True) -> dict[str, DataFrame]:
    """The four contract reports of every snapshot, by report name."""
    subnets = build_epg_subnets(objects)
    pairs = build_contract_pairs(objects, match_null_keys)
    return {
        "epg_subnets": subnets,
        "contract_filters": build_contract_filters(objects),
        "contract_pairs": pairs,
        "contract_subnet_matrix": build_contract_subnet_matrix(pairs, subnets),
    }


# -- queries over a data folder -------------------------------------------------

def epg_subnets(spark: SparkSession, root: str) -> DataFrame:
    """Networks of each EPG, with gateway and network prefix."""
    return in_order(build_epg_subnets(read_objects(spark, root)), REPORT_ORDER["epg_subnets"])


def contract_filters(spark: SparkSession, root: str) -> DataFrame:
    """Filters attached to each contract, with their action."""
    return in_order(build_contract_filters(read_objects(spark, root)), REPORT_ORDER["contract_filters"])


def contract_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Consumer and provider EPGs linked by each contract, with its filter list."""
    return build_contract_pairs(read_objects(spark, root))


def contract_subnet_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which consumer networks each contract links to which provider networks."""
    objects = read_objects(spark, root)
    return build_contract_subnet_matrix(build_contract_pairs(objects),
                                        build_epg_subnets(objects))
