"""Names of report sets and of the tables within them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class SourceName(NamedTuple):
    """What a report set's name says: the family of devices, the environment and the kind of data."""

    family: str
    env: str
    kind: str


def source_name_parts(name: str) -> SourceName:
    """``ciscoapic_dc1_contract_20260101_0100`` is of family ``ciscoapic``, environment ``dc1`` and kind ``contract``.

    A name with fewer than four parts tells nothing.
    """
    parts = name.split("_")
    return SourceName(*parts[:3]) if len(parts) >= 4 else SourceName("merged", "", "data")


def merged_name(sources: list[str], stamp: str) -> str:
    """Name of the set that stacks ``sources``; the first one gives family and kind."""
    first = source_name_parts(sources[0])
    return f"{first.family}_merged_{first.kind}_{stamp}"


def orchestrator_table(uri: Column, tenant: Column) -> Column:
    """Name of the table that holds an orchestrator's answer: its path, with the tenant if there is one."""
    return F.translate(F.concat_ws("_", uri, tenant), "/", "_")
