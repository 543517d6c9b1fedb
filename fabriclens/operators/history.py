"""Snapshot-to-snapshot comparison.

Snapshots of one environment follow each other in batch order (the stamp
``yyyyMMdd_HHmm`` sorts as text). Two ways of pairing are used:

* :func:`previous_sighting` - for a keyed series (a port, an endpoint), the
  previous batch *in which that key was seen*: a ``lag`` over a window
  partitioned by the key, so each task holds one key's short history.
* :func:`batch_steps` - the previous batch *of the environment*, from the
  distinct batches (a small table); rows of batch ``b`` are then matched
  with rows of the environment's next batch by an equi-join on
  ``(env, batch, key)``, with no window over whole snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_sighting(df: DataFrame, keys: list[str], carry: list[str],
                      order: str = "batch") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for ``c`` in ``carry`` from the key's previous row."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn(f"prev_{order}", F.lag(order).over(w))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def batch_steps(batches: DataFrame) -> DataFrame:
    """``env, batch, prev_batch`` for every batch that has a predecessor in its environment."""
    w = Window.partitionBy("env").orderBy("batch")
    return (batches.select("env", "batch").distinct()
            .withColumn("prev_batch", F.lag("batch").over(w))
            .where(F.col("prev_batch").isNotNull()))


def compare_consecutive(rows: DataFrame, keys: list[str], value: str | None = None,
                        batches: DataFrame | None = None) -> DataFrame:
    """Match each row with the same key in the environment's previous batch.

    Returns ``env, batch, prev_batch, *keys, cur_present, prev_present``
    (plus ``cur_value`` and ``prev_value`` when ``value`` is given) for
    every key present in a batch or in its predecessor, for batches that
    have a predecessor. ``batches`` defaults to the batches of ``rows``.
    Keys are compared null-safely.
    """
    steps = batch_steps(batches if batches is not None else rows)
    cols = [*keys] + ([value] if value else [])
    cur = (rows.select("env", "batch", *cols).join(steps, ["env", "batch"], "inner")
           .withColumn("cur_present", F.lit(True)))
    nxt = steps.select("env", F.col("prev_batch").alias("batch"),
                       F.col("batch").alias("next_batch"))
    prev = (rows.select("env", "batch", *cols).join(nxt, ["env", "batch"], "inner")
            .select("env", F.col("next_batch").alias("batch"), F.col("batch").alias("prev_batch"),
                    *cols).withColumn("prev_present", F.lit(True)))
    if value:
        cur = cur.withColumnRenamed(value, "cur_value")
        prev = prev.withColumnRenamed(value, "prev_value")
    shared = ["env", "batch", "prev_batch", *keys]
    prev = prev.select(*[F.col(c).alias(f"_p_{c}") for c in shared],
                       *[c for c in prev.columns if c not in shared])
    cond = None
    for c in shared:
        term = (F.col(c).eqNullSafe(F.col(f"_p_{c}")) if c in keys
                else F.col(c) == F.col(f"_p_{c}"))
        cond = term if cond is None else cond & term
    joined = cur.join(prev, cond, "full")
    out = [F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) for c in shared]
    out += [F.coalesce(F.col("cur_present"), F.lit(False)).alias("cur_present"),
            F.coalesce(F.col("prev_present"), F.lit(False)).alias("prev_present")]
    if value:
        out += [F.col("cur_value"), F.col("prev_value")]
    return joined.select(*out)
