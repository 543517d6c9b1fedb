"""Access port selector expansion.

An access port selector assigns a policy group to a range of ports on a
range of switches, encoded in its dn::

    uni/infra/accportprof-lif-<NODES>/hports-<PORTS>-typ-range

``NODES`` is ``N`` or ``N-M``; ``PORTS`` is a label such as ``p7`` or a
range ``p8-p11`` / ``p16-17``. Expansion yields one row per node x port.
Ranges are inclusive and a reversed range yields nothing. A single label is
kept as written (``p09`` stays ``p09``); range labels are rebuilt from the
first two digit groups (``p07-p08`` gives ``p7, p8``; ``P1-2`` gives
``P1, P2``) with the first letter of the label.

A range is first cut into blocks, which are spread over all tasks and there cut into
numbers. So neither an array nor a task's memory grows with the range. A selector outside the naming convention is not expanded and is
returned by :func:`selector_rejects` with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1000

SELECTOR_PATTERN = r"accportprof-lif-(\d+(?:-\d+)?)/hports-([pP]\d+(?:-\w+)?)-typ-range"


def _parsed(df: DataFrame, dn_col: str) -> DataFrame:
    dn = F.col(dn_col)
    nodes = F.regexp_extract(dn, SELECTOR_PATTERN, 1)
    ports = F.regexp_extract(dn, SELECTOR_PATTERN, 2)
    return (df.withColumn("_nodes", F.when(nodes != "", nodes))
              .withColumn("_ports", F.when(ports != "", ports)))


def _bounds(label: Column) -> tuple[Column, Column]:
    """First and second number of a range label; null when missing or beyond a long."""
    digits = F.regexp_extract_all(label, F.lit(r"(\d+)"), 1)
    return F.get(digits, 0).try_cast("bigint"), F.get(digits, 1).try_cast("bigint")


def _reason() -> Column:
    nodes, ports = F.col("_nodes"), F.col("_ports")

    def unbounded(label: Column) -> Column:
        low, high = _bounds(label)
        return label.contains("-") & (low.isNull() | high.isNull())
    return (F.when(nodes.isNull() | ports.isNull(), F.lit("selector_name"))
            .when(unbounded(ports), F.lit("port_range")).when(unbounded(nodes), F.lit("node_range")))


def _with_blocks(df: DataFrame, label: str, start: str, rest: str) -> DataFrame:
    """One row per block of a range label: its first number and how many follow. Other labels give one row with 0."""
    low, high = (F.when(F.col(label).contains("-"), bound).otherwise(0) for bound in _bounds(F.col(label)))
    blocks = F.when(F.col("_low") <= F.col("_high"), F.sequence("_low", "_high", F.lit(BLOCK)))
    return (df.withColumns({"_low": low, "_high": high}).withColumn(start, F.explode(blocks))
            .withColumn(rest, F.least(F.col("_high") - F.col(start), F.lit(BLOCK - 1))).drop("_low", "_high"))


def _with_number(df: DataFrame, label: str, start: str, rest: str, number: str) -> DataFrame:
    """One row per number of a block, as text; null for a label that is no range."""
    numbers = df.withColumn(number, F.explode(F.sequence(F.col(start), F.col(start) + F.col(rest))))
    return numbers.withColumn(number, F.when(F.col(label).contains("-"), F.col(number).cast("string"))).drop(start, rest)


def expand_selectors(df: DataFrame, dn_col: str = "dn") -> DataFrame:
    """Add ``_nodeid, _intf_p, _intf_n`` by expanding each selector dn.

    Rows whose dn does not follow the convention are dropped here (see
    :func:`selector_rejects`). Other columns repeat on every output row.
    """
    node, port = ("_nodes", "_node_start", "_node_rest"), ("_ports", "_port_start", "_port_rest")
    blocks = _with_blocks(_with_blocks(_parsed(df, dn_col).where(_reason().isNull()), *node), *port)
    # Spark holds all rows that one row generates within a stage, so the numbers get a stage of their own.
    spread = blocks.repartition(dn_col, "_node_start", "_port_start")
    number = F.coalesce("_port", F.substr("_ports", F.lit(2)))
    return (_with_number(_with_number(spread, *node, "_node"), *port, "_port")
            .withColumns({"_nodeid": F.coalesce("_node", "_nodes"),
                          "_intf_p": F.concat(F.substring("_ports", 1, 1), number), "_intf_n": number})
            .drop("_nodes", "_ports", "_node", "_port"))


def selector_rejects(df: DataFrame, dn_col: str = "dn") -> DataFrame:
    """Selectors that cannot be expanded, with ``reason``.

    ``selector_name``: the dn lacks ``accportprof-lif-NODES/hports-PORTS-typ-range``;
    ``port_range``: a port range without a second number; ``node_range`` or
    ``port_range``: a number in a range that is beyond a 64-bit integer.
    """
    parsed = _parsed(df, dn_col)
    return (parsed.withColumn("reason", _reason())
            .where(F.col("reason").isNotNull())
            .drop("_nodes", "_ports"))
