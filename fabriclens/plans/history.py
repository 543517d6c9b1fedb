"""Change over time: counters, objects, bindings, endpoints and port state.

Every report compares snapshots of one environment in batch order and never
compares across environments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.values import blank_to_null, whole_number
from fabriclens.operators.history import compare_consecutive, previous_sighting
from fabriclens.plans.interfaces import build_static_bindings
from fabriclens.sources.objects import (ATTRIBUTE_MAP, K, OBJECT, accepted, class_table, read_objects,
                                        snapshot_keys, snapshot_objects)
from fabriclens.sources.stored import output_folder


def _delta(cur: str, prev: str):
    c, p = F.col(cur), F.col(prev)
    return F.when(c.isNull() | p.isNull(), F.lit(None).cast("bigint")) \
        .when(c >= p, c - p).otherwise(c)


def build_counter_deltas(objects: DataFrame) -> DataFrame:
    """Input error/discard growth per port between the port's consecutive snapshots.

    A counter that dropped was reset: its growth is its current value.
    """
    t = class_table(objects, "rmonIfIn", ["errors", "discards"])
    ports = t.select(*K, D.strip_suffix("dn", "/dbgIfIn").alias("dn"),
                     whole_number("errors").alias("errors"),
                     whole_number("discards").alias("discards"))
    seq = previous_sighting(ports, ["env", "dn"], ["errors", "discards"])
    dropped = ((F.col("errors") < F.col("prev_errors"))
               | (F.col("discards") < F.col("prev_discards")))
    return (seq.where(F.col("prev_batch").isNotNull())
            .select("env", "dn", "batch", "prev_batch",
                    _delta("errors", "prev_errors").alias("errors_delta"),
                    _delta("discards", "prev_discards").alias("discards_delta"),
                    F.coalesce(dropped, F.lit(False)).alias("reset")))


def _canonical_map(attributes):
    """Attribute map as a sorted entry array, so that equal maps compare equal."""
    return F.array_sort(F.map_entries(F.from_json(attributes, ATTRIBUTE_MAP)))


def build_snapshot_object_changes(objects: DataFrame) -> DataFrame:
    """Objects added, removed or changed between consecutive snapshots of an environment."""
    in_env, in_object = Window.partitionBy("env").orderBy("batch"), Window.partitionBy(*OBJECT).orderBy("batch")
    steps = snapshot_keys(objects).select(*K, F.lag("batch").over(in_env).alias("prev_batch"),
                                          F.lead("batch").over(in_env).alias("next_batch"))
    # All snapshots of an object meet in one shuffle; the list of snapshots is small.
    seen = (snapshot_objects(objects, together=OBJECT).join(F.broadcast(steps), K)
            .withColumns({"_before": F.lag("batch").over(in_object), "_after": F.lead("batch").over(in_object),
                          "_old": F.lag("attributes").over(in_object)}))
    differs = (~F.col("attributes").eqNullSafe(F.col("_old"))
               & ~_canonical_map("attributes").eqNullSafe(_canonical_map("_old")))
    arrived = F.when(F.col("prev_batch").isNotNull(), F.when(
        ~F.col("_before").eqNullSafe(F.col("prev_batch")), F.lit("added")).when(differs, F.lit("changed")))
    left = F.when(F.col("next_batch").isNotNull() & ~F.col("_after").eqNullSafe(F.col("next_batch")), F.lit("removed"))
    changes = F.array(F.struct("batch", "prev_batch", arrived.alias("change")),
                      F.struct(F.col("next_batch").alias("batch"), F.col("batch").alias("prev_batch"), left.alias("change")))
    return (seen.select(*OBJECT, F.inline(changes)).where(F.col("change").isNotNull())
            .select("env", "batch", "prev_batch", "class_name", "dn", "change"))


def build_binding_churn(bindings: DataFrame) -> DataFrame:
    """Per EPG, static bindings (path, VLAN) added and removed since the previous batch."""
    rows = bindings.select(*K, "dn", "tDn", "encap").distinct()
    cmp = compare_consecutive(rows, ["dn", "tDn", "encap"])
    return (cmp.groupBy("env", "batch", "prev_batch", "dn")
            .agg(F.count(F.when(~F.col("prev_present"), F.lit(1))).alias("added"),
                 F.count(F.when(~F.col("cur_present"), F.lit(1))).alias("removed"))
            .where((F.col("added") + F.col("removed")) > 0)
            .select("env", "batch", "prev_batch", "dn", "added", "removed"))


def endpoint_sightings(objects: DataFrame) -> DataFrame:
    """``env, batch, mac, epg, path``: one per MAC and batch, the smallest (epg, path)."""
    t = class_table(objects, "fvCEp", ["mac", "fabricPathDn"], blank_as_null=False)
    rows = t.select(*K, F.upper("mac").alias("mac"), D.endpoint_epg("dn").alias("epg"),
                    F.col("fabricPathDn").alias("path")).where(F.col("mac").isNotNull())
    return (rows.groupBy(*K, "mac").agg(F.min(F.struct("epg", "path")).alias("_s"))
            .select(*K, "mac", "_s.epg", "_s.path"))


def build_endpoint_moves(objects: DataFrame) -> DataFrame:
    """Endpoints whose EPG or path changed since the previous batch they were seen in."""
    seq = previous_sighting(endpoint_sightings(objects), ["env", "mac"], ["epg", "path"])
    moved = ~(F.col("epg").eqNullSafe(F.col("prev_epg"))
              & F.col("path").eqNullSafe(F.col("prev_path")))
    return (seq.where(F.col("prev_batch").isNotNull() & moved)
            .select("env", "mac", "batch", "prev_batch", "prev_epg", "epg", "prev_path", "path"))


def build_port_state_changes(objects: DataFrame) -> DataFrame:
    """Ports whose operational state differs from the previous batch that reported it."""
    t = class_table(objects, "ethpmPhysIf", ["operSt"])
    rows = t.select(*K, D.strip_suffix("dn", "/phys").alias("dn"), F.col("operSt").alias("state"))
    seq = previous_sighting(rows, ["env", "dn"], ["state"])
    return (seq.where(F.col("prev_batch").isNotNull()
                      & ~F.col("state").eqNullSafe(F.col("prev_state")))
            .select("env", "dn", "batch", "prev_batch", "prev_state", "state"))


def latest_batch_per_env(objects: DataFrame) -> DataFrame:
    return snapshot_keys(objects).groupBy("env").agg(F.max("batch").alias("batch"))


def build_latest_snapshot_objects(objects: DataFrame) -> DataFrame:
    """Objects of each environment's newest snapshot, repeats collapsed, attributes parsed."""
    latest = latest_batch_per_env(objects)
    rows = snapshot_objects(accepted(objects).join(F.broadcast(latest), K, "left_semi"))
    return rows.select(*K, "class_name", "dn",
                       F.from_json("attributes", ATTRIBUTE_MAP).alias("attributes"))


STATE_COLUMNS = ["env", "class_name", "dn", "attributes", "first_batch", "last_batch",
                 "latest_batch"]


def merge_snapshot(state: DataFrame | None, snapshot: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Upsert one snapshot's objects into a current-state table.

    ``state`` has ``STATE_COLUMNS`` (or is None for an empty table);
    ``snapshot`` holds collapsed objects ``env, batch, class_name, dn,
    attributes`` of one or more snapshots applied together. An object takes
    the attributes of the newest batch containing it; first and last batches
    widen; re-applying a snapshot changes nothing, and applying an older
    snapshot late cannot overwrite newer attributes. ``batches`` lists the
    ``env, batch`` of ``snapshot`` where they are known without reading it.
    """
    incoming = snapshot.select("env", "class_name", "dn", "batch", "attributes")
    if state is None:
        merged_rows = incoming.select("env", "class_name", "dn",
                                      F.col("batch").alias("first_batch"),
                                      F.col("batch").alias("last_batch"), "attributes")
    else:
        merged_rows = state.select("env", "class_name", "dn", "first_batch", "last_batch",
                                   "attributes").unionByName(
            incoming.select("env", "class_name", "dn", F.col("batch").alias("first_batch"),
                            F.col("batch").alias("last_batch"), "attributes"))
    merged = merged_rows.groupBy("env", "class_name", "dn").agg(
        F.min("first_batch").alias("first_batch"),
        F.max_by("attributes", "last_batch").alias("attributes"),
        F.max("last_batch").alias("last_batch"))
    envs = (incoming if batches is None else batches).groupBy("env").agg(F.max("batch").alias("_in_latest"))
    if state is not None:
        envs = (envs.unionByName(state.select("env", F.col("latest_batch").alias("_in_latest")))
                .groupBy("env").agg(F.max("_in_latest").alias("_in_latest")))
    return (merged.join(F.broadcast(envs), "env", "left")
            .select("env", "class_name", "dn", "attributes", "first_batch", "last_batch",
                    F.col("_in_latest").alias("latest_batch")))


def state_view(state: DataFrame) -> DataFrame:
    """The reported columns of a current-state table."""
    return state.select("env", "class_name", "dn",
                        F.from_json("attributes", ATTRIBUTE_MAP).alias("attributes"),
                        "first_batch", "last_batch",
                        (F.col("last_batch") == F.col("latest_batch")).alias("present"))


def upsert_snapshots(objects: DataFrame, table: str, state: DataFrame | None = None) -> DataFrame:
    """Merge snapshot objects into the state stored at ``table`` and return the new state.

    ``state`` is what an earlier call returned, None for a new table. The table has a
    partition per environment, and only those with new snapshots are written again
    (Spark's dynamic partition overwrite, which puts them in place at the end).
    """
    rows, batches = snapshot_objects(objects, together=OBJECT), snapshot_keys(objects)
    if state is not None:
        state = state.join(F.broadcast(batches), "env", "left_semi")
    merged = merge_snapshot(state, rows, batches)
    (merged.hint("rebalance", "env").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("env").parquet(table))
    return objects.sparkSession.read.schema(merged.schema).parquet(table)


# -- queries over a data folder -------------------------------------------------

def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each port's input error and discard counters between snapshots."""
    return build_counter_deltas(read_objects(spark, root))


def snapshot_object_changes(spark: SparkSession, root: str) -> DataFrame:
    """Objects added, removed or changed between consecutive snapshots."""
    return build_snapshot_object_changes(read_objects(spark, root))


def binding_churn(spark: SparkSession, root: str) -> DataFrame:
    """Static bindings added and removed per EPG between consecutive snapshots."""
    return build_binding_churn(build_static_bindings(read_objects(spark, root)))


def endpoint_moves(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints that changed EPG or attachment path."""
    return build_endpoint_moves(read_objects(spark, root))


def port_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ports whose operational state changed."""
    return build_port_state_changes(read_objects(spark, root))


def latest_snapshot_objects(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of each environment as the current view."""
    return build_latest_snapshot_objects(read_objects(spark, root))


def current_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all snapshots into a stored current-state table; returns the state of every object."""
    return state_view(upsert_snapshots(read_objects(spark, root), output_folder(spark, "current-state")))
