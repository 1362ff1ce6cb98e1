"""Comparing query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 10) -> list[tuple]:
    """Rows as tuples of normalised values, sorted, for order-free comparison."""
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str], digits: int = 10):
    """(rows only in left, rows only in right), compared as multisets."""
    from collections import Counter
    a = Counter(rows_of(left, columns, digits))
    b = Counter(rows_of(right, columns, digits))
    return list((a - b).elements()), list((b - a).elements())


def assert_close(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], values: list[str],
                 tolerance: float = 1e-8) -> None:
    """The same keys, each with values that differ by the tolerance at most, relative to their size."""
    left, right = (f.sort_values(keys).reset_index(drop=True) for f in (left, right))
    pd.testing.assert_frame_equal(left[keys], right[keys], check_dtype=False)
    pd.testing.assert_frame_equal(left[values], right[values], check_dtype=False, rtol=tolerance, atol=1e-12)
