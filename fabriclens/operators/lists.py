"""Ordered text lists per group.

Reports show several values of a group as one comma-joined, text-sorted cell
(``100,20,3``). ``listagg ... WITHIN GROUP (ORDER BY ...)`` is a collecting
aggregate with map-side partial aggregation; it returns null for a group
whose values are all null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_list(value: str, delimiter: str = ",") -> Column:
    """Non-null values of ``value`` sorted as text and joined; null when none."""
    return F.expr(f"listagg(`{value}`, '{delimiter}') WITHIN GROUP (ORDER BY `{value}`)")


def distinct_sorted_list(df: DataFrame, keys: list[str], value: str,
                         alias: str | None = None, delimiter: str = ",") -> DataFrame:
    """One row per ``keys`` with the distinct values of ``value`` as a sorted list.

    Duplicates are removed by a first aggregation on ``keys + [value]`` (with
    map-side combine) before the list is built, so a hot group only ever
    carries its distinct values into the final task. Groups with only null
    values get a null list.
    """
    return (df.select(*keys, value).distinct()
            .groupBy(*keys).agg(sorted_list(value, delimiter).alias(alias or value)))


def in_order(report: DataFrame, columns: list[str]) -> DataFrame:
    """``report`` sorted by ``columns``, nulls last, then by snapshot."""
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in [*columns, "env", "batch"]])
