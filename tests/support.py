"""Comparison of a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (np.floating,)):
        v = float(value)
        return None if math.isnan(v) else v
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (dt.datetime, np.datetime64)):
        return str(value)
    if hasattr(value, "to_pydatetime"):
        return str(value.to_pydatetime())
    return value


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(records: Sequence[Sequence], key_width: int):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r[:key_width]) + tuple(str(v) for v in r))


def assert_same(spark_df, con, sql: str, columns: Sequence[str], key: Sequence[str], tol: float = 1e-9) -> int:
    """Assert that the Spark rows equal the SQL rows on ``columns``; returns the row count."""
    cols = list(key) + [c for c in columns if c not in key]
    got = rows_of([tuple(r) for r in spark_df.select(*cols).collect()], len(key))
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = rows_of(con.execute(f"SELECT {quoted} FROM ({sql})").fetchall(), len(key))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"Spark {g}\n   SQL {w}"
    return len(got)
