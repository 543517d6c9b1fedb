"""Archive, access rules, drift and placement on small snapshots written out by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from fabriclens.plans import archive, drift, placement, rules
from fabriclens.sources.objects import OBJECTS_SCHEMA, accepted, read_objects
from support import data_dir

B1, B2, B3 = "20260101_0100", "20260201_0100", "20260301_0100"


def objects_of(spark, rows):
    """``(env, batch, class, dn, attributes)`` as stored objects."""
    return spark.createDataFrame([(f"ciscoapic_{env}_{batch}", name, dn, json.dumps(attributes), datetime(2026, 1, 1))
                                  for env, batch, name, dn, attributes in rows], OBJECTS_SCHEMA)


def text(df):
    return sorted(str(r.asDict(recursive=True)) for r in df.collect())


def test_versions_end_and_start_anew(spark, scratch_dir):
    objects = objects_of(spark, [
        ("a", B1, "fvBD", "x", {"m": "1", "n": ""}), ("a", B2, "fvBD", "x", {"n": "", "m": "1"}), ("a", B3, "fvBD", "x", {"m": "1"}),
        ("a", B1, "fvBD", "y", {}), ("a", B2, "fvBD", "z", {}), ("a", B3, "fvBD", "y", {}), ("b", B1, "fvBD", "x", {})])
    versions = archive.add_snapshots(objects, f"{scratch_dir}/t")
    assert {(r.env, r.dn, r.first_batch, r.last_batch) for r in versions.collect()} == {
        ("a", "x", B1, B2), ("a", "x", B3, B3), ("a", "y", B1, B1), ("a", "y", B3, B3), ("a", "z", B2, B2), ("b", "x", B1, B1)}


def test_snapshots_added_singly_equal_all_at_once(spark, scratch_dir):
    objects = accepted(read_objects(spark, data_dir("odd"))).where("class_name in ('fvCEp', 'ethpmPhysIf', 'faultInst')")
    once = archive.add_snapshots(objects, f"{scratch_dir}/once")
    batches = sorted(r.batch for r in objects.select("batch").distinct().collect())
    versions = None
    for batch in [batches[0], *batches, batches[2]]:
        versions = archive.add_snapshots(objects.where(objects.batch == batch), f"{scratch_dir}/singly", versions)
    assert text(versions.drop("ended")) == text(once.drop("ended")) != []
    env, batch = objects.select("env", "batch").orderBy("batch", ascending=False).first()
    held = archive.rebuild_snapshot(versions, env, batch).select("class_name", "dn")
    wanted = objects.where((objects.env == env) & (objects.batch == batch)).select("class_name", "dn").distinct()
    assert text(held) == text(wanted)


@pytest.fixture()
def policy(spark):
    epg = lambda name: f"uni/tn-t/ap-a/epg-{name}"
    rows = []
    for env, batch, served, names in [("a", B1, ["web"], ["http"]), ("a", B2, [], ["http"]), ("a", B3, ["web", "app"], ["http", "ssh"])]:
        for k, name in enumerate(["web", "app", "db"]):
            rows += [(env, batch, "fvRsBd", f"{epg(name)}/rsbd", {"tDn": ""}),
                     (env, batch, "fvSubnet", f"{epg(name)}/subnet-[10.0.{k // 2}.1/24]", {"ip": f"10.0.{k // 2}.{k + 1}/24"})]
        rows += [(env, batch, "fvRsCons", f"{epg(name)}/rscons-c", {"tDn": "uni/tn-t/brc-c"}) for name in served]
        rows += [(env, batch, "fvRsProv", f"{epg('db')}/rsprov-c", {"tDn": "uni/tn-t/brc-c"})]
        rows += [(env, batch, "vzRsSubjFiltAtt", f"uni/tn-t/brc-c/subj-s/rssubjFiltAtt-{f}", {"tnVzFilterName": f}) for f in names]
    endpoint = lambda name, mac, path: ("a", B3, "fvCEp", f"{epg(name)}/cep-{mac}", {"mac": mac, "fabricPathDn": path, "encap": "vlan-7"})
    rows += [endpoint("db", "M1", "topology/pod-1/paths-101/pathep-[eth1/3]"), endpoint("web", "M4", ""),
             endpoint("db", "M2", "topology/pod-1/protpaths-101-102/pathep-[vpc]"),
             endpoint("web", "M3", "topology/pod-1/paths-0101/pathep-[eth1/3]"),
             ("a", B3, "l1PhysIf", "topology/pod-1/node-101/sys/phys-[eth1/3]", {"id": "eth1/3", "descr": " to db "})]
    return objects_of(spark, rows)


def test_rules_appear_and_vanish_with_their_last_contract(policy):
    changes = {tuple(r)[1:] for r in rules.build_access_rule_changes(policy).collect()}
    pair = ("10.0.0.0/24", "10.0.1.0/24")
    assert changes == {(B2, B1, *pair, "http", None, "removed"), (B3, B2, *pair, "http", None, "added"),
                       (B3, B2, *pair, "ssh", None, "added")}
    impact = {r.batch: (r.rules, r.only_here) for r in rules.build_contract_removal_impact(policy).collect()}
    assert impact == {B1: (1, 1), B2: (0, 0), B3: (2, 2)}


def test_endpoints_on_two_switches_survive(policy):
    found = {tuple(r)[2:] for r in placement.build_switch_outage_impact(policy).collect()}
    assert found == {(101, "uni/tn-t/ap-a/epg-db", 2, 1, False, 2), (101, "uni/tn-t/ap-a/epg-web", 2, 1, False, 0)}
    places = {r.mac: (r.node, r.port, r.vlan, r.descr) for r in placement.build_endpoint_locations(policy).collect()}
    assert places == {"M1": ("101", "eth1/3", "7", " to db "), "M2": ("101-102", "vpc", "7", None),
                      "M3": ("0101", "eth1/3", "7", None), "M4": (None, None, "7", None)}


def test_bindings_are_compared_with_deployed_vlans(spark):
    epg = "uni/tn-t/ap-a/epg-web"
    binding = lambda path, vlan, **more: ("a", B1, "fvRsPathAtt", f"{epg}/rspathAtt-[topology/pod-1/{path}]", {
        "tDn": f"topology/pod-1/{path}", "encap": f"vlan-{vlan}", **more})
    deployed = lambda node, vlan: ("a", B1, "vlanCktEp", f"topology/pod-1/node-{node}/sys/ctx-[1]/bd-[2]/vlan-[vlan-{vlan}]",
                                   {"epgDn": epg, "encap": f"vlan-{vlan}"})
    found = placement.build_vlan_deployment_check(objects_of(spark, [
        binding("protpaths-101-102/pathep-[v]", 5, instrImedcy="immediate"), binding("paths-101/pathep-[eth1/1]", 6),
        deployed(101, 5), deployed(103, 9)]))
    assert {(r.node, r.vlan, r.status, r.immediate) for r in found.collect()} == {
        (101, "5", "ok", True), (102, "5", "missing", True), (101, "6", "missing", False), (103, "9", "unexpected", False)}


def test_drift_is_judged_by_most_environments(spark):
    catalog = spark.createDataFrame([("fabric_classes.json", 1, "fvBD", ["modTs"])],
                                    "catalog string, remove_properties_flag int, key string, remove_properties array<string>")
    rows = [(env, B2, "fvBD", "uni/x", {"name": "n", "arp": arp, "modTs": env}) for env, arp in zip("abcd", ["no", "yes", "yes", "no"])]
    rows += [(env, B2, "fvBD", "uni/y", {}) for env in "abc"] + [(env, B2, "fvBD", "uni/half", {}) for env in "ab"]
    rows += [("a", B1, "fvBD", "uni/x", {"name": "old"}), ("d", B2, "fvBD", "topology/z", {})]
    found = drift.build_environment_drift(objects_of(spark, rows), catalog)
    assert {tuple(r) for r in found.collect()} == {
        ("b", B2, "fvBD", "uni/x", "different", "arp"), ("c", B2, "fvBD", "uni/x", "different", "arp"),
        ("d", B2, "fvBD", "uni/y", "missing", None)}
    assert drift.build_environment_drift(objects_of(spark, [r for r in rows if r[0] == "a"]), catalog).isEmpty()
