"""The cheap pump screen: each symbol's busiest candle must double in range on real money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpsentry.sources.schemas import MEASURES, SERIES_KEY

PEAK_COLUMNS = ("symbol", "exchange", "ts", "doc_id", *MEASURES)


def peak_candle(candles: DataFrame) -> DataFrame:
    """Per symbol (all exchanges together) the candle with the greatest volume.

    Ties go to the smallest ``(ts, doc_id)``; null volumes are ignored.  The
    greatest volume of each symbol comes from a hash aggregate over one number.
    Only the few candles that reach it are compared in full.
    """
    # 0.0 - volume turns -0.0 into 0.0, so signed zeros tie as equal.
    order = F.struct((F.lit(0.0) - F.col("volume")).alias("nv"), F.col("ts"), F.col("doc_id"))
    row = F.struct(*[F.col(c) for c in PEAK_COLUMNS if c != "symbol"])
    traded = candles.where(F.col("volume").isNotNull())
    top = traded.groupBy(F.col("symbol").alias("_symbol")).agg(F.max("volume").alias("_top"))
    return (traded.join(top, (F.col("symbol") == F.col("_symbol")) & (F.col("volume") == F.col("_top")))
            .groupBy("symbol").agg(F.min_by(row, order).alias("_p"))
            .select("symbol", *[F.col(f"_p.{c}").alias(c) for c in PEAK_COLUMNS if c != "symbol"]))


def peak_metrics(peaks: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Mid price, notional value and the inclusive doubling test of each peak."""
    mid = (F.col("high") + F.col("low")) / F.lit(2.0)
    return peaks.select("symbol", "exchange", "ts", "high", "low", "volume",
                        mid.alias("mid"),
                        (F.col("volume") * mid).alias("notional"),
                        (F.col("high") >= F.lit(float(ratio)) * F.col("low")).alias("wide"))


def is_pump(ratio: float = 2.0, min_notional: float = 10000.0) -> Column:
    """Whether a candle at least doubled in range on more than ``min_notional``; null measures fail."""
    notional = F.col("volume") * (F.col("high") + F.col("low")) / 2
    return F.coalesce((F.col("high") >= ratio * F.col("low")) & (notional > min_notional), F.lit(False))


def pump_candidates(metrics: DataFrame, min_notional: float = 10000.0) -> DataFrame:
    """Series whose peak is wide and whose notional is strictly above the floor."""
    return (metrics.where(F.col("wide") & (F.col("notional") > F.lit(float(min_notional))))
            .select("exchange", "symbol"))


def screen(candles: DataFrame, ratio: float = 2.0, min_notional: float = 10000.0) -> DataFrame:
    return pump_candidates(peak_metrics(peak_candle(candles), ratio), min_notional)


def candidate_history(candles: DataFrame, candidates: DataFrame) -> DataFrame:
    """All candles of the candidate series (a semi join on the series key).

    The candidate list has at most one row per symbol; adaptive execution
    broadcasts it when its measured size is small and falls back to a
    shuffled (skew-split) join otherwise.
    """
    return candles.join(candidates.select(*SERIES_KEY), list(SERIES_KEY), "left_semi").select(*candles.columns)
