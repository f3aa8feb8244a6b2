"""Summaries of series that grow with new candles: all that the twenty features need, in one row for each series.

A summary holds counts, volumes, and number, mean, spread and extremes of each kind of return (see ``plans.windows``), so
two summaries of one series add up.  It also holds the series' last known measures, from which the next return starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.plans.backtest import PARTS, row_parts
from pumpsentry.plans.windows import combined_features, return_statistics
from pumpsentry.sources.schemas import CANDLES, FEATURES, MEASURES, SERIES_KEY

TOTALS = {"n_rows": T.LongType(), "volume": T.DoubleType(), "nz_volume": T.DoubleType(), "nz_rows": T.LongType()}
_LAST = T.StructType([f for f in CANDLES.fields if f.name not in SERIES_KEY])
SUMMARY = T.StructType(
    [T.StructField(k, T.StringType()) for k in SERIES_KEY] + [T.StructField(c, t) for c, t in TOTALS.items()]
    + [T.StructField("n_vC", T.LongType())]
    + [T.StructField(f"{c}_{p}", T.LongType() if c == "n" else T.DoubleType()) for p in PARTS for c in ("n", "mean", "spread", "min", "max")]
    + [T.StructField("last", _LAST), T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])


def _latest(candles: DataFrame) -> DataFrame:
    """The last known value of each measure, with the place of the last candle."""
    order = F.struct("ts", "doc_id")
    known = [F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in MEASURES]
    return (candles.groupBy(*SERIES_KEY).agg(F.max(order).alias("at"), *known)
            .select(*SERIES_KEY, F.struct("at.doc_id", "at.ts", *MEASURES).alias("last")))


def _both(a: Column, b: Column, how) -> Column:
    """``how`` of two columns, or the one that is not null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(how(a, b))


def extended(known: DataFrame, candles: DataFrame) -> DataFrame:
    """The summaries of all series in ``candles``: those ``known`` so far with the candles added, which must be newer."""
    keys = list(SERIES_KEY)
    before = known.select(*keys, "last.*")
    returns = row_parts(candles.select(*CANDLES.names).unionByName(before.select(*CANDLES.names))).groupBy(*keys).agg(*return_statistics())
    volume = F.col("volume")
    totals = candles.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(volume).alias("volume"),
                                        F.sum(F.when(volume != 0, volume)).alias("nz_volume"), F.count(F.when(volume != 0, 1)).alias("nz_rows"))
    last = _latest(candles.select(*CANDLES.names).unionByName(before.select(*CANDLES.names)))
    new = totals.join(returns, keys).join(last, keys)
    old = known.select(*keys, *[F.col(c).alias(f"_{c}") for c in known.columns if c not in (*keys, "last", "batch", "bucket")])

    def plus(c: str) -> Column:
        return _both(F.col(c), F.col(f"_{c}"), lambda a, b: a + b).alias(c)

    out = [plus(c) for c in (*TOTALS, "n_vC")]
    for p in PARTS:
        n, m, a, b = F.col(f"n_{p}"), F.coalesce(f"_n_{p}", F.lit(0)), F.col(f"mean_{p}"), F.col(f"_mean_{p}")
        between = F.when((n > 0) & (m > 0), n * m / (n + m) * (a - b) * (a - b)).otherwise(0)
        out += [(n + m).alias(f"n_{p}"), _both(a, b, lambda a, b, n=n, m=m: (n * a + m * b) / F.nullif(n + m, F.lit(0))).alias(f"mean_{p}"),
                (F.coalesce(f"spread_{p}", F.lit(0.0)) + F.coalesce(f"_spread_{p}", F.lit(0.0)) + between).alias(f"spread_{p}"),
                F.least(f"min_{p}", f"_min_{p}").alias(f"min_{p}"), F.greatest(f"max_{p}", f"_max_{p}").alias(f"max_{p}")]
    return new.join(old, keys, "left").select(*keys, *out, "last")


def features(summaries: DataFrame, min_candles: int) -> DataFrame:
    """The twenty features of each series that has them, many series at a time."""
    def part(s: pd.DataFrame, p: str) -> tuple:
        n = s[f"n_{p}"].to_numpy(float)
        return (n, *[np.where(n > 0, s[f"{c}_{p}"], none) for c, none in (("mean", np.nan), ("spread", np.nan), ("min", np.inf), ("max", -np.inf))])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for s in batches:
            total = {c: s[c].fillna(0).to_numpy(float) for c in TOTALS}
            out, alive = combined_features(total, {p: part(s, p) for p in PARTS}, s["n_vC"].to_numpy(float), min_candles)
            yield pd.DataFrame({k: s[k].to_numpy() for k in SERIES_KEY} | out)[alive][FEATURES.names]

    return summaries.drop("last", "batch", "bucket").mapInPandas(run, FEATURES)
