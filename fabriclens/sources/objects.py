"""Stored snapshot objects.

``fabric_objects`` holds one row per object per stored snapshot:
``snapshot, class_name, dn, attributes (JSON text), collected_at``. A snapshot
named ``ciscoapic_<env>_<yyyyMMdd>_<HHmm>`` belongs to environment ``env``
and batch ``yyyyMMdd_HHmm``; rows under other names come from other tools and
belong to no snapshot.

The same ``dn`` recurs in every environment and snapshot, so the snapshot key
``K = (env, batch)`` leads every join and grouping built on these helpers.

Objects stored more than once in a snapshot collapse to one: the copy with
the latest ``collected_at`` wins, then the greatest attributes text. The
collapse ranks the copies of each ``(env, batch, class_name, dn)`` after one
shuffle on that key; such keys hold one or two rows each, so the work never
concentrates on a single task. The shuffle is asked for explicitly, since Spark
would otherwise rank, and so sort, the rows of each input split before it too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fabriclens.functions.values import blank_to_null

K = ["env", "batch"]

#: Bytes of input files per partition of a shuffle of whole objects; they take many times that in memory.
PARTITION_BYTES = 8 << 20

#: Into this many partitions at most, tasks write the rows of a shuffle straight to files. With more, they first
#: hold all rows of their part of the input in memory (``spark.shuffle.sort.bypassMergeThreshold``).
DIRECT_PARTITIONS = 200

#: Bytes of input files that one task reads at most.
SPLIT_BYTES = 128 << 20

#: One object through all snapshots of its environment.
OBJECT = ["env", "class_name", "dn"]

SNAPSHOT_PATTERN = r"^ciscoapic_([^_]+)_([0-9]{8}_[0-9]{4})\z"

OBJECTS_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("dn", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

ATTRIBUTE_MAP = T.MapType(T.StringType(), T.StringType())


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """The raw ``fabric_objects`` table under ``root``."""
    return spark.read.parquet(table_path(root, "fabric_objects"))


def snapshot_env(snapshot: Column) -> Column:
    """Environment of an accepted snapshot name, else null."""
    value = F.regexp_extract(snapshot, SNAPSHOT_PATTERN, 1)
    return F.when(value != "", value)


def snapshot_batch(snapshot: Column) -> Column:
    """Batch stamp ``yyyyMMdd_HHmm`` of an accepted snapshot name, else null."""
    value = F.regexp_extract(snapshot, SNAPSHOT_PATTERN, 2)
    return F.when(value != "", value)


def accepted(objects: DataFrame) -> DataFrame:
    """Rows of accepted snapshots, with ``env`` and ``batch`` added.

    The ``startswith`` test reaches the Parquet scan as a pushed filter; the
    full pattern is checked after it. Objects that already carry ``env`` and
    ``batch`` (freshly collected ones) are returned unchanged.
    """
    if "env" in objects.columns and "batch" in objects.columns:
        return objects
    snap = F.col("snapshot")
    # In an accepted name the parts around the environment have fixed lengths.
    return (objects
            .where(snap.startswith("ciscoapic_") & snap.rlike(SNAPSHOT_PATTERN))
            .withColumn("env", F.substr(snap, F.lit(11), F.length(snap) - 24))
            .withColumn("batch", F.substr(snap, F.lit(-13))))


def snapshot_keys(objects: DataFrame) -> DataFrame:
    """Distinct ``(env, batch)`` of accepted snapshots."""
    named = "env" in objects.columns and "batch" in objects.columns
    return accepted(objects.select(*(K if named else ["snapshot"])).distinct()).select(*K)


def shuffled(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` shuffled by ``keys``, into more partitions than usual where the input files are large.

    The session's number of partitions is fixed, so what one task has to sort would grow with the input.
    More than ``DIRECT_PARTITIONS`` are only used once a partition would outgrow what a task reads of the
    input, as from there on it takes less memory to hold that part than to sort the partition.
    """
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    needed, usual = size // PARTITION_BYTES, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that come from no file have no known size, which Spark gives as a huge one.
    if needed >= 100_000:
        return rows.repartition(*keys)
    if size <= DIRECT_PARTITIONS * SPLIT_BYTES:
        needed = min(needed, DIRECT_PARTITIONS)
        if usual > DIRECT_PARTITIONS:
            return rows.repartition(max(needed, rows.sparkSession.sparkContext.defaultParallelism), *keys)
    return rows.repartition(needed, *keys) if usual < needed else rows.repartition(*keys)


def collapse_repeats(rows: DataFrame, keys: list[str], together: list[str] | None = None,
                     every_class: bool = False) -> DataFrame:
    """One row per ``keys``: latest ``collected_at``, then greatest attributes text.

    Rows are shuffled by ``together``, some of the keys (default: all), so that a later
    step which brings those together needs no shuffle of its own.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col("collected_at").desc_nulls_last(), F.col("attributes").desc_nulls_last())
    by = together or keys
    # One class is a small part of the input, whose size says little about it.
    dealt = shuffled(rows, by) if every_class else rows.repartition(*by)
    return (dealt.withColumn("_copy", F.row_number().over(order))
            .where(F.col("_copy") == 1).drop("_copy"))


def snapshot_objects(objects: DataFrame,
                     classes: str | Iterable[str] | None = None,
                     together: list[str] | None = None) -> DataFrame:
    """Collapsed objects of accepted snapshots, optionally limited to classes.

    Columns: ``env, batch, class_name, dn, collected_at, attributes``. For
    ``together`` see :func:`collapse_repeats`.
    """
    rows = objects
    if classes is not None:
        names = [classes] if isinstance(classes, str) else list(classes)
        rows = rows.where(F.col("class_name").isin(names))
    rows = accepted(rows).select(*K, "class_name", "dn", "collected_at", "attributes")
    return collapse_repeats(rows, [*K, "class_name", "dn"], together, every_class=classes is None)


def class_table(objects: DataFrame, class_name: str,
                fields: Iterable[str], blank_as_null: bool = True) -> DataFrame:
    """A declared view of one class: ``env, batch, dn`` plus the named attributes.

    Only the named attributes are parsed from the JSON text. Attribute names
    are matched exactly; a missing attribute reads as null, and with
    ``blank_as_null`` so does ``''``.
    """
    fields = list(fields)
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    rows = snapshot_objects(objects, class_name)
    parsed = rows.select(*K, "dn", F.from_json("attributes", schema).alias("_a"))
    cols = []
    for f in fields:
        value = F.col("_a").getField(f)
        cols.append((blank_to_null(value) if blank_as_null else value).alias(f))
    return parsed.select(*K, "dn", *cols)


def attribute_map(attributes: Column) -> Column:
    """The attributes JSON text as ``map<string,string>``."""
    return F.from_json(attributes, ATTRIBUTE_MAP)
