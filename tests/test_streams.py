"""Streaming jobs: the final tables equal the batch answers despite disorder and restarts.

Each test lands a table in shuffled chunks, with some rows delivered twice,
runs the stream over the first half of the files, lands the rest and runs
it again from the same checkpoint.
"""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from support import assert_same_rows, data_dir, duckdb_for
from fabriclens.sources.objects import table_path
from fabriclens.streaming import alerts, health, ingest
from fabriclens.streaming import streaming_sql as S
from fabriclens.streaming.runner import read_stream


def _chunks(source: str, parts: int, seed: int) -> list[pa.Table]:
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(order)
    shuffled = table.take(order)
    redelivered = shuffled.slice(0, max(1, table.num_rows // 20))
    size = -(-table.num_rows // parts)
    chunks = [shuffled.slice(i * size, size) for i in range(parts)]
    chunks.append(redelivered)
    return chunks


def _run_in_two_landings(spark, source, run, parts=6, seed=7):
    landing = tempfile.mkdtemp(prefix="fabriclens-landing-")
    out_dir = tempfile.mkdtemp(prefix="fabriclens-stream-")
    chunks = _chunks(source, parts, seed)
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        pq.write_table(chunk, os.path.join(landing, f"part-{i:03d}.parquet"))
    run(read_stream(spark, landing, max_files_per_trigger=1), out_dir)
    for i, chunk in enumerate(chunks[half:], start=half):
        pq.write_table(chunk, os.path.join(landing, f"part-{i:03d}.parquet"))
    run(read_stream(spark, landing, max_files_per_trigger=1), out_dir)
    return out_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counter_alerts_survive_disorder_and_restart(spark, folder):
    root = data_dir(folder)
    out_dir = _run_in_two_landings(spark, table_path(root, "fabric_objects"), alerts.alert_stream)
    expected = duckdb_for(root).execute(S.STREAM_COUNTER_ALERTS_SQL).fetchall()
    assert_same_rows(alerts.current_alerts(spark, out_dir).collect(), expected)
    events = alerts.read_batches(spark, f"{out_dir}/alerts", alerts.EVENT_DDL)
    repeated = (events.groupBy("env", "dn", "batch", "prev_batch", "errors_delta", "action", "seq")
                .count().where("count > 1").count())
    assert repeated == 0


def test_counter_alert_withdrawn_by_late_batch(spark):
    # Made-up counters for the test: batch 3 arrives first after batch 1, so
    # its growth looks large; batch 2 arrives late and takes the alert over.
    import datetime
    t0 = datetime.datetime(2026, 1, 1)
    schema = pa.schema([("snapshot", pa.string()), ("class_name", pa.string()), ("dn", pa.string()),
                        ("attributes", pa.string()), ("collected_at", pa.timestamp("us", tz="UTC"))])

    def land(folder, name, batches):
        rows = [{"snapshot": "ciscoapic_lab_" + b, "class_name": "rmonIfIn",
                 "dn": "topology/node-1/sys/phys-[eth1/1]/dbgIfIn",
                 "attributes": '{"errors":"%d"}' % e, "collected_at": t0} for b, e in batches]
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, name))

    landing = tempfile.mkdtemp(prefix="fabriclens-landing-")
    out_dir = tempfile.mkdtemp(prefix="fabriclens-stream-")
    land(landing, "a.parquet", [("20260101_0000", 0), ("20260103_0000", 5000)])
    alerts.alert_stream(read_stream(spark, landing, max_files_per_trigger=1), out_dir)
    got = {(r.batch, r.errors_delta) for r in alerts.current_alerts(spark, out_dir).collect()}
    assert got == {("20260103_0000", 5000)}
    land(landing, "b.parquet", [("20260102_0000", 4500)])
    alerts.alert_stream(read_stream(spark, landing, max_files_per_trigger=1), out_dir)
    got = {(r.batch, r.prev_batch, r.errors_delta)
           for r in alerts.current_alerts(spark, out_dir).collect()}
    assert got == {("20260102_0000", "20260101_0000", 4500)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collection_health_survives_restart(spark, folder):
    root = data_dir(folder)
    out_dir = _run_in_two_landings(spark, table_path(root, "api_responses"), health.health_stream)
    expected = duckdb_for(root).execute(S.STREAM_COLLECTION_HEALTH_SQL).fetchall()
    assert_same_rows(health.health_table(spark, out_dir).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_exactly_once(spark, folder):
    root = data_dir(folder)
    out_dir = _run_in_two_landings(spark, table_path(root, "api_responses"), ingest.ingest_stream)
    expected = duckdb_for(root).execute(S.STREAM_INGEST_RESPONSES_SQL).fetchall()
    assert_same_rows(ingest.ingested_objects(spark, out_dir).collect(), expected)
    reasons = {r.reason for r in ingest.quarantined(spark, out_dir).collect()}
    assert "ok" not in reasons
