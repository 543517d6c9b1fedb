"""Error-growth alerts from snapshot objects arriving as a stream, in any order.

State is kept per port (``env``, counter object dn): for every batch the
port was seen in, the winning copy's stamp, attribute text and error count.
When a row arrives, possibly late, the port's growth sequence is
recomputed and only the differences from the alerts already emitted are
written: a new or changed alert as ``alert``, a withdrawn one as
``retract``. The alert table is that event log; the current alerts are each
key's latest event when it is an ``alert``. State and source offsets are
checkpointed, and each micro-batch's events are written under its batch id,
so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fabriclens.functions import dn as D
from fabriclens.functions.values import whole_number
from fabriclens.sources.objects import accepted, table_path
from fabriclens.streaming.runner import (read_batches, read_stream, run_available, stream_root,
                                         write_batch)

# Ship this module's Python functions by value so executors need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_THRESHOLD = 1000

EVENT_SCHEMA = T.StructType([
    T.StructField("env", T.StringType()),
    T.StructField("dn", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("prev_batch", T.StringType()),
    T.StructField("errors_delta", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("seq", T.LongType()),
])
STATE_SCHEMA = T.StructType([T.StructField("history", T.StringType())])
EVENT_DDL = ("env string, dn string, batch string, prev_batch string, errors_delta long, "
             "action string, seq long")


def counter_rows(objects: DataFrame) -> DataFrame:
    """``env, batch, dn, port, stamp, attributes, errors`` of input counter objects."""
    rows = accepted(objects.where(F.col("class_name") == "rmonIfIn"))
    errors = F.from_json("attributes", "errors string").getField("errors")
    return rows.select("env", "batch", "dn", D.strip_suffix("dn", "/dbgIfIn").alias("port"),
                       F.unix_micros(F.col("collected_at").cast("timestamp")).alias("stamp"), "attributes",
                       whole_number(errors).alias("errors"))


def _growth_alerts(rows: dict, threshold: int) -> dict:
    """``batch -> [prev_batch, delta]`` for every step whose error growth reaches ``threshold``."""
    alerts = {}
    batches = sorted(rows)
    for prev, cur in zip(batches, batches[1:]):
        before, now = rows[prev][2], rows[cur][2]
        if before is None or now is None:
            continue
        delta = now - before if now >= before else now
        if delta >= threshold:
            alerts[cur] = [prev, delta]
    return alerts


def _port_events(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState,
                 threshold: int = ALERT_THRESHOLD) -> Iterator[pd.DataFrame]:
    env, port = key
    saved = json.loads(state.get[0]) if state.exists else {"rows": {}, "alerts": {}, "seq": 0}
    rows = saved["rows"]
    for frame in frames:
        for batch, stamp, attrs, errors in zip(frame["batch"], frame["stamp"],
                                               frame["attributes"], frame["errors"]):
            value = None if pd.isna(errors) else int(errors)
            candidate = [int(stamp), attrs, value]
            held = rows.get(batch)
            if held is None or (candidate[0], candidate[1]) > (held[0], held[1]):
                rows[batch] = candidate
    fresh = _growth_alerts(rows, threshold)
    events = []
    seq = saved["seq"]
    for batch, (prev, delta) in fresh.items():
        if saved["alerts"].get(batch) != [prev, delta]:
            seq += 1
            events.append((env, port, batch, prev, delta, "alert", seq))
    for batch, (prev, delta) in saved["alerts"].items():
        if batch not in fresh:
            seq += 1
            events.append((env, port, batch, prev, delta, "retract", seq))
    state.update((json.dumps({"rows": rows, "alerts": fresh, "seq": seq}),))
    yield pd.DataFrame(events, columns=[f.name for f in EVENT_SCHEMA.fields])


def alert_events(counters: DataFrame) -> DataFrame:
    """The stream of alert and retraction events, one group of state per port."""
    return (counters.select("env", "port", "batch", "stamp", "attributes", "errors")
            .groupBy("env", "port")
            .applyInPandasWithState(_port_events, EVENT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def alert_stream(stream: DataFrame, out_dir: str) -> None:
    """Append the alert events of everything available in ``stream`` to the alert table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/alerts", batch_id)

    run_available(alert_events(counter_rows(stream)), handle, f"{out_dir}/_checkpoint")


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts in force: the latest event of each key, when it is an alert."""
    events = read_batches(spark, f"{out_dir}/alerts", EVENT_DDL)
    latest = Window.partitionBy("env", "dn", "batch").orderBy(F.col("batch_id").desc(),
                                                              F.col("seq").desc())
    return (events.withColumn("_rank", F.row_number().over(latest))
            .where((F.col("_rank") == 1) & (F.col("action") == "alert"))
            .select("env", "dn", "batch", "prev_batch", "errors_delta"))


def stream_counter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot objects under ``root`` and return the alerts in force."""
    out_dir = stream_root(spark, "counter-alerts")
    alert_stream(read_stream(spark, table_path(root, "fabric_objects")), out_dir)
    return current_alerts(spark, out_dir)
