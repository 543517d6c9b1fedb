"""Single bad rows, made up for these tests, do not stop a report."""

from __future__ import annotations

from datetime import datetime

from fabriclens.operators import ranges
from fabriclens.plans import quality
from fabriclens.sources.objects import OBJECTS_SCHEMA


def test_impossible_stamps_are_never_late(spark):
    rows = [(name, "fvBD", "uni/x", "{}", datetime(2026, 1, 1, 12))
            for name in ("ciscoapic_a_20261399_9999", "ciscoapic_a_20260101_0100", "ciscoapic_a_20260101_0100\n")]
    late = quality.build_late_collected_objects(spark.createDataFrame(rows, OBJECTS_SCHEMA)).collect()
    assert [(r.env, r.batch) for r in late] == [("a", "20260101_0100")]


def test_port_ranges_of_any_length_expand(spark):
    names = ["101-102/hports-p07-p08", "101/hports-p09", "7-5/hports-p1", "1/hports-P1-30000000",
             "1/hports-p1-x", f"1-{10**30}/hports-p1", "9"]
    rows = spark.createDataFrame([(f"uni/infra/accportprof-lif-{n}-typ-range",) for n in names], "dn string")
    expanded = ranges.expand_selectors(rows)
    short = expanded.where("dn not like '%30000000%'").select("_nodeid", "_intf_p", "_intf_n").collect()
    assert sorted(map(tuple, short)) == [("101", "p09", "09"), *(("101", f"p{k}", str(k)) for k in (7, 8)),
                                         *(("102", f"p{k}", str(k)) for k in (7, 8))]
    long = expanded.where("dn like '%30000000%'").selectExpr("count(*)", "sum(_intf_n)", "max(_intf_p)").first()
    assert tuple(long) == (30_000_000, 30_000_000 * 30_000_001 // 2, "P9999999")
    assert sorted(r.reason for r in ranges.selector_rejects(rows).collect()) == ["node_range", "port_range", "selector_name"]
