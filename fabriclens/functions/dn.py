"""Distinguished-name helpers.

Controller objects are keyed by a path-shaped ``dn``. A child's ``dn`` is its
parent's plus a suffix, so parents and relation owners are found by cutting
suffixes with regular expressions. Every helper is a native Spark column
expression: ``regexp_replace`` replaces every match, passes null through and
returns its input unchanged when nothing matches, which is the behaviour the
reports rely on. Spark's replacement syntax for a group is ``$1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_suffix(c: ColumnOrName, suffix: str) -> Column:
    """Remove a literal suffix at the end (``/phys``, ``/rsbd``, ...)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in suffix)
    return F.regexp_replace(_col(c), escaped + "$", "")


def path_binding_owner(c: ColumnOrName) -> Column:
    """Static binding dn -> owning EPG; the bracketed path itself nests brackets."""
    return F.regexp_replace(_col(c), r"/rspathAtt-\[topology/.*\]\]$", "")


def subnet_owner(c: ColumnOrName) -> Column:
    """Subnet dn -> owning EPG or bridge domain: cut at the first ``/subnet-``."""
    return F.regexp_replace(_col(c), r"/subnet-.*$", "")


def consumer_epg(c: ColumnOrName) -> Column:
    """Consumer relation dn -> EPG: drop a final ``/rscons-NAME``."""
    return F.regexp_replace(_col(c), r"/rscons-[^/]+$", "")


def provider_epg(c: ColumnOrName) -> Column:
    """Provider relation dn -> EPG: drop a final ``/rsprov-NAME``."""
    return F.regexp_replace(_col(c), r"/rsprov-[^/]+$", "")


def filter_contract(c: ColumnOrName) -> Column:
    """Filter attachment dn -> contract, two levels up (subject and attachment)."""
    return F.regexp_replace(_col(c), r"/subj-.*/rssubjFiltAtt-.*$", "")


def endpoint_epg(c: ColumnOrName) -> Column:
    """Endpoint dn -> EPG: drop a final ``/cep-MAC``."""
    return F.regexp_replace(_col(c), r"/cep-[^/]+$", "")


def fault_target(c: ColumnOrName) -> Column:
    """Fault dn -> the object it is raised on: drop a final ``/fault-CODE``."""
    return F.regexp_replace(_col(c), r"/fault-[^/]+$", "")


def vlan_number(c: ColumnOrName) -> Column:
    """``vlan-120`` -> ``120``, kept as text."""
    return F.regexp_replace(_col(c), r"^vlan-", "")


def node_id(c: ColumnOrName) -> Column:
    """Digits after the last ``node-`` in a dn; the dn itself when absent."""
    return F.regexp_replace(_col(c), r".*node-(\d+).*", "$1")


def node_id_or_null(c: ColumnOrName) -> Column:
    """Digits after the last ``node-`` in a dn; null when absent."""
    value = F.regexp_extract(_col(c), r".*node-(\d+)", 1)
    return F.when(value != "", value)


def port_label(c: ColumnOrName) -> Column:
    """``...phys-[eth1/7]`` -> ``p7``. Only module 1 ports match; others keep the dn."""
    return F.regexp_replace(_col(c), r".*\[eth1/(\d+)\].*", "p$1")


def port_number(c: ColumnOrName) -> Column:
    """``...phys-[eth1/7]`` -> ``7``. Only module 1 ports match; others keep the dn."""
    return F.regexp_replace(_col(c), r".*\[eth1/(\d+)\].*", "$1")


def policy_group_name(c: ColumnOrName) -> Column:
    """Access policy group name from the group's dn (port or bundle group)."""
    return F.regexp_replace(
        _col(c), r"uni/infra/funcprof/(?:accportgrp-|accbundle-)(.*)$", "$1")


def path_nodes(c: ColumnOrName) -> Column:
    """Switch numbers named by a path: ``paths-N`` names N, ``protpaths-N-M`` names N and M."""
    single = F.regexp_extract(_col(c), r"/paths-(\d+)/", 1)
    first = F.regexp_extract(_col(c), r"/protpaths-(\d+)-(\d+)/", 1)
    second = F.regexp_extract(_col(c), r"/protpaths-(\d+)-(\d+)/", 2)
    return F.array_compact(F.array(
        F.when(single != "", single),
        F.when(first != "", first),
        F.when(second != "", second)))
