"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from quarry.sources.tables import DOMAIN_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table that the jobs read in ``folder``."""
    con = duckdb.connect()
    for name in [*DOMAIN_TABLES, "listing_quotes"]:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: {len(a)} vs {len(b)} columns"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y, rel), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{b}"


def check_against_sql(spark_df, sql: str, folder: str, rel: float = 1e-9) -> None:
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in spark_df.collect()], expected, rel)
