"""Comparing a Spark result with an expected table, row for row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_datetime64()
    if hasattr(v, "tzinfo") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        return _norm(ts)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same multiset of rows over ``expected``'s columns, matched by ``key``."""
    columns = list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"columns missing from result: {missing}"
    got = sorted(rows_of(actual, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in key]))
    want = sorted(rows_of(expected, columns), key=lambda r: _sort_key([r[columns.index(k)] for k in key]))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r} in row {g} (expected {w})"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
