"""Features of the past week as seen at every hour, from statistics of each candle time.

A detector that looks back a week sees another week every hour.  Instead of reading each week anew, the candles are
reduced once to statistics of each series and candle time.  A week's features follow from the statistics of its times.

Within a week, nothing may be carried over from before it.  So each return remembers the oldest candle it rests on
(``since``), and counts only in weeks that hold that candle too.  Volume returns may rest on the week's mean volume; they
are kept in parts that don't (see ``plans.backtest``), and put together once a week's mean is known.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.operators.series import place
from pumpsentry.plans.backtest import PARTS, row_parts
from pumpsentry.sources.schemas import FEATURE_COLUMNS, FEATURE_MEASURES, SERIES_KEY

HOUR = 3600


def return_statistics() -> list[Column]:
    """Number, mean, spread (sum of squares about the mean) and extremes of each kind of return in ``row_parts``."""
    aggs = [F.count("is_vC").alias("n_vC")]
    for p in PARTS:
        v = F.col(f"v_{p}")
        aggs += [F.count(v).alias(f"n_{p}"), F.avg(v).alias(f"mean_{p}"), (F.var_pop(v) * F.count(v)).alias(f"spread_{p}"),
                 F.min(v).alias(f"min_{p}"), F.max(v).alias(f"max_{p}")]
    return aggs


def time_statistics(candles: DataFrame) -> DataFrame:
    """For each series, candle time and ``since``: counts, volumes, and the statistics of the returns."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("raw_volume").alias("volume"), F.sum("nz_volume").alias("nz_volume"),
            F.count("nz_volume").alias("nz_rows"), *return_statistics()]
    return row_parts(candles, sources=True).groupBy(*place(), *SERIES_KEY, "ts", "since").agg(*aggs).drop(*place())


class _Slices:
    """Sums and extremes over many slices ``first`` to ``last`` (not included) of one column."""

    def __init__(self, first: np.ndarray, last: np.ndarray):
        self.some = first < last
        self.at = np.column_stack([first, np.maximum(first, last)]).ravel()

    def __call__(self, how: np.ufunc, values: np.ndarray, nothing: float) -> np.ndarray:
        out = how.reduceat(np.append(values, nothing), self.at)[::2]
        return np.where(self.some, out, nothing)


def _pooled(groups: list[tuple]) -> tuple:
    """(n, mean, spread, min, max) of several groups together; ``spread`` is the sum of squares about the mean."""
    n = sum(g[0] for g in groups)
    mean = sum(np.where(g[0] > 0, g[0] * g[1], 0) for g in groups) / n
    spread = sum(np.where(g[0] > 0, g[2] + g[0] * (g[1] - mean) ** 2, 0) for g in groups)
    return n, mean, spread, np.minimum.reduce([g[3] for g in groups]), np.maximum.reduce([g[4] for g in groups])


def combined_features(total: dict, parts: dict, same: np.ndarray, min_candles: int) -> tuple[dict, np.ndarray]:
    """The twenty features from totals and the (n, mean, spread, min, max) of each part, and where a series has them.

    ``same`` counts the returns between two imputed volumes.  All are arrays with one entry for each series or hour.
    """
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        m = total["nz_volume"] / total["nz_rows"]

        def scaled(p: str, by: np.ndarray) -> tuple:
            n, mean, spread, low, high = parts[p]
            low, high = np.where(n > 0, low * by - 1, np.inf), np.where(n > 0, high * by - 1, -np.inf)
            swap = (by < 0) & (n > 0)
            return n, mean * by - 1, spread * by ** 2, np.where(swap, high, low), np.where(swap, low, high)

        zero = np.zeros(len(same))
        flat = same, zero, zero, np.where(same > 0, 0, np.inf), np.where(same > 0, 0, -np.inf)
        parts = parts | {"volume": _pooled([parts["vF"], scaled("vA", m), scaled("vB", 1 / m), flat])}
        out = {}
        for f in FEATURE_MEASURES:
            n, mean, spread, low, high = parts[f]
            out |= {f"mean_{f}": mean, f"std_{f}": np.sqrt(spread / (n - 1)), f"min_{f}": low, f"max_{f}": high}
    return out, (total["n_rows"] >= min_candles) & (total["volume"] != 0) & (parts["close"][0] >= 2)


def _week_features(s: pd.DataFrame, hours: np.ndarray, span: int, min_candles: int) -> pd.DataFrame:
    """Features at each of ``hours`` (epoch seconds) of one series, from its statistics in order of time."""
    ts = s["ts"].to_numpy()
    week = _Slices(np.searchsorted(ts, hours - span), np.searchsorted(ts, hours, "right"))
    total = {c: week(np.add, s[c].fillna(0).to_numpy(float), 0) for c in ("n_rows", "volume", "nz_volume", "nz_rows")}
    rows = s[s["since"].notna()]
    whole = _Slices(np.searchsorted(rows["since"].to_numpy(), hours - span), np.searchsorted(rows["ts"].to_numpy(), hours, "right"))

    def part(p: str) -> tuple:
        n, mean = rows[f"n_{p}"].to_numpy(float), rows[f"mean_{p}"].to_numpy(float)
        known = n > 0
        centre = np.median(mean[known]) if known.any() else 0.0  # keeps the squares small
        off = np.where(known, mean - centre, 0)
        low, high = (np.where(n == 1, mean, rows[f"{c}_{p}"]) for c in ("min", "max"))
        count, shift = whole(np.add, n, 0), whole(np.add, n * off, 0)
        spread = whole(np.add, np.where(known, rows[f"spread_{p}"], 0) + n * off ** 2, 0) - shift ** 2 / count
        return (count, centre + shift / count, np.maximum(spread, 0), whole(np.minimum, np.where(known, low, np.inf), np.inf),
                whole(np.maximum, np.where(known, high, -np.inf), -np.inf))

    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        parts = {p: part(p) for p in PARTS}
    out, alive = combined_features(total, parts, whole(np.add, rows["n_vC"].to_numpy(float), 0), min_candles)
    return pd.DataFrame({"hour": hours} | out)[alive]


def features_by_hour(statistics: DataFrame, hours: int, min_candles: int) -> DataFrame:
    """``exchange, symbol, hour`` and the twenty features of the ``hours`` before each hour, where a series has them.

    ``statistics`` are those of ``time_statistics``, with the hours asked for as ``from_hour`` and ``to_hour``, the same on
    all rows of a series.  A series has one row for each candle time and ``since``, however many candles it has.
    """
    keys = list(SERIES_KEY)
    # A single return is its own mean and extremes.  Without the latter, and with like columns side by side, rows move small.
    extremes = [F.when(F.col(f"n_{p}") > 1, F.col(f"{c}_{p}")).alias(f"{c}_{p}") for p in PARTS for c in ("min", "max")]
    alike = [f"{c}_{p}" for c in ("mean", "n", "spread") for p in PARTS]
    rest = [c for c in statistics.columns if c not in alike and not c.startswith(("min_", "max_"))]
    seconds = statistics.select(*rest, *alike, *extremes, *[F.unix_seconds(c).alias(f"_{c}") for c in ("ts", "since", "from_hour", "to_hour")])
    seconds = seconds.drop("ts", "since", "from_hour", "to_hour").withColumnsRenamed({"_ts": "ts", "_since": "since"})
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField("hour", T.LongType())]
                          + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS])

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ts", "since"], na_position="first")
        asked = np.arange(rows["_from_hour"].iloc[0], rows["_to_hour"].iloc[0] + 1, HOUR)
        out = _week_features(rows, asked, hours * HOUR, min_candles)
        for name, value in zip(keys, key, strict=True):
            out[name] = value
        return out[schema.names]

    found = seconds.groupBy(*keys).applyInPandas(run, schema)
    return found.select(*keys, F.timestamp_seconds("hour").alias("hour"), *FEATURE_COLUMNS)


def hours_within(first, last, start: _dt.datetime | None, end: _dt.datetime | None):
    """The full hours from ``first`` to ``last`` that lie between ``start`` and ``end``, as (first, last) columns."""
    up = F.timestamp_seconds((F.ceil(F.unix_micros(first) / (HOUR * 1_000_000)) * HOUR))
    down = F.date_trunc("hour", last)
    return (F.greatest(up, F.lit(start).cast("timestamp")) if start else up, F.least(down, F.lit(end).cast("timestamp")) if end else down)
