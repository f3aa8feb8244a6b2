"""Stored candle documents to analysis form, and version collapsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.config import DEFAULT_EXCHANGES, DEFAULT_QUOTE_SUFFIX, hour_floor
from pumpsentry.functions.columns import nan_to_null
from pumpsentry.sources.schemas import MEASURES


def normalize_candles(stored: DataFrame, exchanges=DEFAULT_EXCHANGES,
                      quote_suffix: str = DEFAULT_QUOTE_SUFFIX) -> DataFrame:
    """Keep the scored exchanges and quote, rename to analysis names, NaN to null.

    The exchange test is an exact ``IN`` (pushed to the Parquet scan); the
    quote test is a case-sensitive suffix match without trimming.  Repeated
    candles all stay.
    """
    return (stored
            .where(F.col("exchange").isin(*exchanges) & F.col("coinName").endswith(quote_suffix))
            .select(F.col("_id").alias("doc_id"),
                    F.col("timestamp").alias("ts"),
                    "exchange",
                    F.col("coinName").alias("symbol"),
                    *[nan_to_null(m).alias(m) for m in MEASURES]))


def stored_as_candles(stored: DataFrame) -> DataFrame:
    """All stored rows (every exchange and quote) in analysis column names, NaN as null."""
    return stored.select(F.col("_id").alias("doc_id"), F.col("timestamp").alias("ts"), "exchange",
                         F.col("coinName").alias("symbol"), *[nan_to_null(m).alias(m) for m in MEASURES])


def within_lookback(candles: DataFrame, as_of: _dt.datetime, hours: int) -> DataFrame:
    """Rows with ``hour(as_of) - hours <= ts <= as_of``."""
    start = hour_floor(as_of) - _dt.timedelta(hours=hours)
    return candles.where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(as_of)))


def latest_versions(candles: DataFrame, keys=("exchange", "symbol", "ts"), version_col: str = "doc_id") -> DataFrame:
    """One row per candle key: the row with the greatest ``version_col``.

    An aggregate (``max_by`` over a struct) rather than a ranking window, so
    a candle with very many versions is reduced map-side before the shuffle.
    """
    others = [c for c in candles.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.col(version_col)).alias("_v")
    return (candles.groupBy(*keys).agg(picked)
            .select(*[F.col(c) for c in candles.columns if c in keys], *[F.col(f"_v.{c}").alias(c) for c in others])
            .select(*candles.columns))
