"""Value parsing helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Controllers send ``''`` for unset attributes; reports show null."""
    return F.nullif(_col(c), F.lit(""))


def whole_number(c: ColumnOrName) -> Column:
    """Whole number from all-digit text; null for ``''``, signs, spaces or overflow."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def any_positive(*cols: ColumnOrName) -> Column:
    """True when any value is above zero; null counts as not above zero."""
    result = F.lit(False)
    for c in cols:
        result = result | F.coalesce(_col(c) > 0, F.lit(False))
    return result
