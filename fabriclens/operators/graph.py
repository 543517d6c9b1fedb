"""Graph operators over edge tables, evaluated as rounds of distributed joins.

Both operators keep the whole graph in Spark: each round is one join of the
current frontier (or labels) with the edges plus one aggregation, so the
work per round is spread over tasks by the join key. The driver only counts
whether a round changed anything. Rounds run until a fixed point; each
round's result is checkpointed so the plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabriclens.session import cut_lineage


def shortest_hops(edges: DataFrame, keys: list[str], src: str = "src",
                  dst: str = "dst") -> DataFrame:
    """``keys, src, dst, hops``: every ``dst`` reachable from ``src`` and the fewest edges.

    Breadth-first and semi-naive: round ``h`` extends only the pairs first
    reached in round ``h - 1`` by one edge and keeps the pairs not seen
    before, so each pair is produced once, at its shortest distance. Pairs
    with ``src == dst`` are left out; repeated edges count once.
    """
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
         .select(*keys, F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    step_edges = e.select(*keys, F.col("src").alias("_via"), F.col("dst").alias("_next"))
    reach = cut_lineage(e.withColumn("hops", F.lit(1)))
    frontier = reach
    hops = 1
    while True:
        hops += 1
        step = (frontier.select(*keys, "src", F.col("dst").alias("_via"))
                .join(step_edges, [*keys, "_via"], "inner")
                .select(*keys, "src", F.col("_next").alias("dst"))
                .where(F.col("src") != F.col("dst"))
                .distinct())
        fresh = cut_lineage(step.join(reach.select(*keys, "src", "dst"), [*keys, "src", "dst"],
                                      "left_anti")
                            .withColumn("hops", F.lit(hops)))
        if fresh.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(fresh))
        frontier = fresh
    return reach.select(*keys, F.col("src").alias(src), F.col("dst").alias(dst),
                        F.col("hops").cast("int").alias("hops"))


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str],
                         node: str = "node", a: str = "a", b: str = "b") -> DataFrame:
    """``keys, node, component, size``: components of an undirected graph.

    ``component`` is the smallest node of the component. Labels start as the
    node itself; each round every node takes the smallest label among itself
    and its neighbours, until no label changes (at most the graph's diameter
    plus one rounds). Edges to nodes not in ``nodes`` are ignored.
    """
    ids = nodes.select(*keys, F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    one_way = edges.select(*keys, F.col(a).alias("a"), F.col(b).alias("b"))
    both = (one_way.unionByName(one_way.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")))
    known_a = ids.withColumnRenamed("node", "a")
    known_b = ids.withColumnRenamed("node", "b")
    adj = cut_lineage(both.join(known_a, [*keys, "a"], "left_semi")
                      .join(known_b, [*keys, "b"], "left_semi").distinct())
    labels = cut_lineage(ids.withColumn("label", F.col("node")))
    while True:
        offers = (labels.select(*keys, F.col("node").alias("a"), "label")
                  .join(adj, [*keys, "a"], "inner")
                  .select(*keys, F.col("b").alias("node"), "label"))
        updated = cut_lineage(labels.unionByName(offers).groupBy(*keys, "node")
                              .agg(F.min("label").alias("label")))
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), [*keys, "node"])
                   .where(F.col("label") < F.col("_old")))
        labels = updated
        if changed.isEmpty():
            break
    sizes = labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, [*keys, "label"])
            .select(*keys, F.col("node").alias(node), F.col("label").alias("component"), "size"))
