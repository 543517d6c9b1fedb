"""Access rules: which network may reach which other one, through which filter.

A contract allows every network of its consumers to reach every network of its
providers. The networks of each side are made distinct before they are paired, so
the many pairs of endpoint groups behind them are never formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.plans.contracts import build_contract_filters, build_epg_subnets, consumers, providers
from fabriclens.sources.objects import K, accepted, read_objects

RULE = ["consumer_subnet", "provider_subnet", "filter", "action"]


def build_contract_rules(objects: DataFrame) -> DataFrame:
    """``env, batch, contract`` and the rules it gives, each once."""
    networks = build_epg_subnets(objects).where(F.col("subnet") != "").select(*K, "epg", "subnet")

    def side(parties: DataFrame, name: str) -> DataFrame:
        found = parties.where("contract is not null").withColumnRenamed(f"{name}_epg", "epg").join(networks, [*K, "epg"])
        return found.select(*K, "contract", F.col("subnet").alias(f"{name}_subnet")).distinct()
    filters = build_contract_filters(objects).where("contract is not null and filter is not null").distinct()
    return (side(consumers(objects), "consumer").join(side(providers(objects), "provider"), [*K, "contract"])
            .join(filters, [*K, "contract"]).select(*K, "contract", *RULE))


def build_access_rule_changes(objects: DataFrame) -> DataFrame:
    """Rules found in only one of two consecutive snapshots of an environment.

    Each rule counts for its own snapshot and for the comparison with the next one.
    A rule that both have meets itself there, so one grouping finds the others.
    """
    order = Window.partitionBy("env").orderBy("batch")
    snapshots = accepted(objects).select(*K).distinct().withColumns(
        {"before": F.lag("batch").over(order), "after": F.lead("batch").over(order)})
    own = F.when(F.col("before").isNotNull(), F.struct("batch", F.col("before").alias("prev_batch"), F.lit(True).alias("now")))
    later = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("batch"), F.col("batch").alias("prev_batch"),
                                                        F.lit(False).alias("now")))
    compared = (build_contract_rules(objects).join(snapshots, K)
                .select("env", *RULE, F.explode(F.array_compact(F.array(own, later))).alias("side"))
                .select("env", "side.*", *RULE))
    return (compared.groupBy("env", "batch", "prev_batch", *RULE)
            .agg(F.max("now").alias("now"), F.min("now").alias("always_now")).where(F.col("now") == F.col("always_now"))
            .select("env", "batch", "prev_batch", *RULE, F.when(F.col("now"), "added").otherwise("removed").alias("change")))


def build_contract_removal_impact(objects: DataFrame) -> DataFrame:
    """Per contract, its rules and those that no other contract of the snapshot gives."""
    rules = build_contract_rules(objects)
    shared = rules.groupBy(*K, *RULE).agg(F.count(F.lit(1)).alias("contracts"), F.min("contract").alias("contract"))
    own = shared.where("contracts = 1").groupBy(*K, "contract").agg(F.count(F.lit(1)).alias("only_here"))
    totals = rules.groupBy(*K, "contract").agg(F.count(F.lit(1)).alias("rules"))
    named = [t.select(*K, "contract") for t in (consumers(objects), providers(objects), build_contract_filters(objects))]
    contracts = named[0].union(named[1]).union(named[2]).where("contract is not null").distinct()
    return (contracts.join(totals, [*K, "contract"], "left").join(own, [*K, "contract"], "left")
            .select(*K, "contract", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rules", "only_here")]))


# -- queries over a data folder -------------------------------------------------

def access_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Network-to-network rules that appeared or vanished between consecutive snapshots."""
    return build_access_rule_changes(read_objects(spark, root))


def contract_removal_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rules that each contract gives, and how many would vanish with it."""
    return build_contract_removal_impact(read_objects(spark, root))
