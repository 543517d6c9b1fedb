"""How often the objects are read, sorted and shuffled, as their number grows with every snapshot."""

from __future__ import annotations

import json
import os
import re

import pytest

from fabriclens.plans import analysis, archive, history, models, quality
from fabriclens.sources.objects import OBJECTS_SCHEMA, snapshot_objects


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def objects(spark, scratch_dir):
    """Three snapshots in which one port stays, one changes and one comes and goes."""
    rows = [(f"ciscoapic_a_2026010{day}_0100", "l1PhysIf", dn, json.dumps({"adminSt": state}), None)
            for day, dn, state in [(1, "p1", "up"), (2, "p1", "up"), (3, "p1", "up"), (1, "p2", "up"), (2, "p2", "down"),
                                   (3, "p2", "down"), (1, "p3", "up"), (3, "p3", "up")]]
    spark.createDataFrame(rows, OBJECTS_SCHEMA).write.parquet(f"{scratch_dir}/fabric_objects.parquet")
    return spark.read.parquet(f"{scratch_dir}/fabric_objects.parquet")


def test_copies_are_ranked_after_the_shuffle_only(objects):
    before_shuffle = plan(snapshot_objects(objects)).split("Exchange hashpartitioning")[1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle


def test_copies_are_counted_after_the_shuffle_only(objects):
    assert "Aggregate" not in plan(quality.build_duplicate_objects(objects)).split("Exchange hashpartitioning")[1]


def test_changes_come_from_one_shuffle_of_the_objects(objects):
    changes = history.build_snapshot_object_changes(objects)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*dn#", plan(changes))) == 1
    assert "SortMergeJoin" not in plan(changes)
    assert {(r.batch[:8], r.dn, r.change) for r in changes.collect()} == {
        ("20260102", "p2", "changed"), ("20260102", "p3", "removed"), ("20260103", "p3", "added")}


def test_state_is_merged_in_one_shuffle_of_the_objects(objects):
    rows = snapshot_objects(objects, together=history.OBJECT)
    merged = plan(history.merge_snapshot(None, rows, history.snapshot_keys(objects)))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*dn#", merged)) == 1 and "SortMergeJoin" not in merged


def test_new_archive_is_written_without_an_intermediate_copy(objects, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "cut_lineage", lambda _: pytest.fail("stored in between"))
    versions = archive.add_snapshots(objects, f"{scratch_dir}/archive")
    assert sorted((r.dn, r.first_batch[:8], r.last_batch[:8]) for r in versions.collect()) == [
        ("p1", "20260101", "20260103"), ("p2", "20260101", "20260101"), ("p2", "20260102", "20260103"),
        ("p3", "20260101", "20260101"), ("p3", "20260103", "20260103")]


def test_model_trains_on_stored_features(spark, objects, monkeypatch):
    seen = []
    monkeypatch.setattr(models.Pipeline, "fit", lambda _, train: seen.append(train))
    with pytest.raises(AttributeError):
        models.build_port_fault_model(objects)
    assert "Join" not in plan(seen[0]) and "Window" not in plan(seen[0])


@pytest.mark.parametrize("build", [snapshot_objects, quality.build_duplicate_objects, quality.build_class_attributes])
def test_partitions_grow_with_the_input(objects, monkeypatch, build):
    monkeypatch.setattr("fabriclens.sources.objects.PARTITION_BYTES", 100)
    found = re.findall(r"Exchange hashpartitioning\([^)]*dn#\d+, (\d+)\)", plan(build(objects)))
    assert len(found) == 1 and int(found[0]) > 8


@pytest.mark.parametrize("usual", ["8", "300"])
@pytest.mark.parametrize("build", [snapshot_objects, quality.build_duplicate_objects, quality.build_class_attributes])
def test_tasks_write_objects_without_holding_them(spark, objects, monkeypatch, build, usual):
    monkeypatch.setattr("fabriclens.sources.objects.PARTITION_BYTES", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", usual)
    try:
        found = re.findall(r"Exchange hashpartitioning\([^)]*dn#\d+, (\d+)\)", plan(build(objects)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == ["200"]


def test_attributes_of_a_snapshot_are_counted_in_few_tasks(objects):
    assert re.search(r"Exchange hashpartitioning\(env#\d+, batch#\d+, class_name#\d+, share_of_dn#",
                     plan(quality.build_class_attributes(objects)))
    assert [tuple(r) for r in quality.build_class_attributes(objects).collect()] == [("l1PhysIf", "adminSt", 8, 0, 3)]


@pytest.mark.parametrize("name", ["interface", "contract"])
def test_snapshots_are_listed_once_for_all_reports(spark, objects, scratch_dir, monkeypatch, name):
    monkeypatch.setattr(analysis, f"run_{name}_analysis", lambda _, snapshots, folder: snapshots)
    listed = getattr(analysis, f"{name}_analysis")(spark, scratch_dir)
    assert "FileScan" not in plan(listed) and listed.count() == 3


def test_diagnostic_tables_list_the_snapshots_once(spark, objects, scratch_dir, monkeypatch):
    listed = []
    monkeypatch.setattr(analysis, "intermediate_tables", lambda rows: {"ports": rows.selectExpr("'a' env", "'b' batch", "dn")})
    monkeypatch.setattr(analysis, "write_snapshots", lambda rows, snapshots, table: listed.append(snapshots))
    monkeypatch.setattr(analysis, "snapshot_sizes", lambda *_: listed[0].selectExpr("env", "batch", "0L rows"))
    assert analysis.diagnostic_tables(spark, scratch_dir).count() == 3
    assert "FileScan" not in plan(listed[0])


def test_merged_environments_find_their_newest_snapshots_once(spark, objects, scratch_dir):
    assert "max(batch" not in plan(analysis.merge_environments(spark, scratch_dir))
