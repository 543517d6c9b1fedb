"""Test data folders, the same tables in DuckDB, and comparing rows.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy of the tables with nulls and repeats).
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["fabric_objects", "api_responses", "fabric_devices", "class_catalog"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    out.sort(key=_sort_key)
    return out


def assert_same_rows(spark_rows, sql_rows):
    left, right = rows_of(spark_rows), rows_of(sql_rows)
    if left != right:
        only_left = [r for r in set(left) - set(right)][:5]
        only_right = [r for r in set(right) - set(left)][:5]
        raise AssertionError(
            f"{len(left)} vs {len(right)} rows; only in Spark: {only_left}; "
            f"only in SQL: {only_right}")
