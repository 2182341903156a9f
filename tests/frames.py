"""Helpers to compare a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        # A date read back through pandas becomes a midnight timestamp; compare both as dates.
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def frame_diff(got: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (as multisets) under the same column names."""
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    if len(got) != len(expected):
        return f"row counts differ: {len(got)} vs {len(expected)}"
    cols = list(got.columns)
    g, e = normalized_rows(got, cols), normalized_rows(expected, cols)
    for i, (a, b) in enumerate(zip(g, e)):
        if a != b:
            same = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= float_tol * max(1.0, abs(y)))
                for x, y in zip(a, b)
            )
            if not same:
                return f"row {i} differs:\n got {a}\n exp {b}"
    return None
