"""Whole jobs: what they store, what a rerun replaces, and how they survive a failing part."""

from __future__ import annotations

from pyspark.errors import AnalysisException

from fabriclens.functions.names import orchestrator_table
from fabriclens.plans import analysis, history, interfaces
from fabriclens.sources.objects import read_objects
from support import data_dir

SNAPSHOTS = [("a", "20260101_0100"), ("", "20260101_0100")]


def test_state_merged_step_by_step_equals_one_merge(spark, scratch_dir):
    objects = read_objects(spark, data_dir("odd"))
    batches = [r[0] for r in history.accepted(objects).select("batch").distinct().orderBy("batch").collect()]
    state = None
    for batch in [*batches, batches[-1]]:
        one = history.accepted(objects).where(history.F.col("batch") == batch)
        state = history.upsert_snapshots(one, f"{scratch_dir}/steps", state)
    once = history.upsert_snapshots(objects, f"{scratch_dir}/once")
    steps, once = ({str(r) for r in history.state_view(s).collect()} for s in (state, once))
    assert steps == once


def test_failing_analysis_leaves_the_other_standing(spark, monkeypatch):
    def fail(*_):
        raise AnalysisException("made up for the test")
    monkeypatch.setitem(analysis.ANALYSES, "cisco_apic", [fail, analysis.run_contract_analysis])
    rows = analysis.collect_and_analyse(spark, data_dir("sf0.01")).collect()
    assert {r.reports for r in rows if r.collected and r.device_type == "cisco_apic"} <= {4}
    assert {r.reports for r in rows if not r.collected or r.device_type != "cisco_apic"} == {0}


def test_reports_come_in_order(spark):
    rows = interfaces.path_vlans(spark, data_dir("sf0.001")).collect()
    assert [r.tDn for r in rows] == sorted(r.tDn for r in rows)


def test_merged_set_is_named_and_tagged_by_its_sources(spark, scratch_dir):
    nodes = lambda name: {"nodes": spark.createDataFrame([(name,)], "name string")}
    sets = {"ciscoapic_dc1_interface_20260101_0100": nodes("x"), "ciscoapic_dc2_interface_20260101_0103": nodes("y"),
            "ciscoapic_dc2_interface_20260201_0103": nodes("z"), "byhand": nodes("w")}
    folder = analysis.write_merged_sets(sets, "20260301_0100", scratch_dir)
    assert folder == f"{scratch_dir}/ciscoapic_merged_interface_20260301_0100"
    rows = {tuple(r) for r in spark.read.parquet(f"{folder}/nodes").collect()}
    assert rows == {("dc1", "x"), ("dc2", "y"), ("dc2", "z"), ("", "w")}


def test_orchestrator_tables_are_named_after_their_path(spark):
    rows = spark.createDataFrame([("schemas/list", None), ("policy-states", "t-a1")], "uri string, tenant string")
    names = rows.select(orchestrator_table(rows.uri, rows.tenant)).collect()
    assert [r[0] for r in names] == ["schemas_list", "policy-states_t-a1"]
