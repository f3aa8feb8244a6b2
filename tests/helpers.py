"""Comparison helpers for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalized_frame(df: pd.DataFrame, columns=None) -> pd.DataFrame:
    """Rows sorted on every column, timestamps as naive UTC microseconds, for order-free comparison."""
    df = df.copy() if columns is None else df[list(columns)].copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    keys = [c for c in df.columns if df[c].dtype.kind not in "f"] or list(df.columns)
    return df.sort_values(keys + [c for c in df.columns if c not in keys], na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12):
    expected = expected[list(actual.columns)]
    a, b = normalized_frame(actual), normalized_frame(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xx = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yy = pd.to_numeric(y, errors="coerce").to_numpy(float)
            assert np.allclose(xx, yy, rtol=rtol, atol=atol, equal_nan=True), f"column {c} differs"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            # Dates come as such or as their midnight.
            plain = [[str(v).removesuffix(" 00:00:00") for v in side] for side in (xs, ys)]
            assert plain[0] == plain[1], f"column {c} differs"
