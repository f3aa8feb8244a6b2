"""Series eligibility, zero-volume handling and candle-to-candle returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.functions.columns import finite_or_null, relative_change, relative_change_float32, zero_to_null
from pumpsentry.operators.series import previous_values
from pumpsentry.sources.schemas import MEASURES, SERIES_KEY

RETURN_COLUMNS = tuple(f"r_{m}" for m in MEASURES)


def series_health(candles: DataFrame, min_candles: int = 160) -> DataFrame:
    """One row per series: row count, total volume (nulls as 0), mean non-zero volume, dead and short flags.

    A single partial aggregate over the series key, so a very large series is
    combined map-side before the shuffle.
    """
    v = F.col("volume")
    return (candles.groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(v), F.lit(0.0)).alias("total_volume"),
                 F.avg(F.when(v != 0, v)).alias("mean_nonzero_volume"))
            .withColumn("dead", F.col("total_volume") == 0)
            .withColumn("short", F.col("n_rows") < F.lit(int(min_candles))))


def dead_series(candles: DataFrame) -> DataFrame:
    return series_health(candles).where("dead").select(*SERIES_KEY, "n_rows")


def short_series(candles: DataFrame, min_candles: int = 160) -> DataFrame:
    return series_health(candles, min_candles).where("short").select(*SERIES_KEY, "n_rows")


def excluded_series(candles: DataFrame, min_candles: int = 160) -> DataFrame:
    return (series_health(candles, min_candles).where(F.col("dead") | F.col("short"))
            .select(*SERIES_KEY, "dead", "short"))


def eligible_with_health(candles: DataFrame, min_candles: int = 160) -> DataFrame:
    """Candles of series neither dead nor short, with ``mean_nonzero_volume`` attached.

    The per-series table has one row per series; the join both filters and
    attaches the series mean in one pass.  That table is dealt out anew before
    the join: adaptive execution splits a hot market only if neither side of
    the join still is the output of an aggregate.
    """
    health = (series_health(candles, min_candles)
              .where(~F.col("dead") & ~F.col("short"))
              .select(*SERIES_KEY, "mean_nonzero_volume").hint("rebalance"))
    return candles.join(health, list(SERIES_KEY), "inner").select(*candles.columns, "mean_nonzero_volume")


def eligible_candles(candles: DataFrame, min_candles: int = 160) -> DataFrame:
    return eligible_with_health(candles, min_candles).select(*candles.columns)


def impute_volume_mean(eligible_h: DataFrame) -> DataFrame:
    """Zero volume becomes the series' mean non-zero volume; needs ``mean_nonzero_volume``."""
    v = F.col("volume")
    cols = [c for c in eligible_h.columns if c != "mean_nonzero_volume"]
    return eligible_h.select(*[F.when(v == 0, F.col("mean_nonzero_volume")).otherwise(v).alias("volume")
                               if c == "volume" else F.col(c) for c in cols])


def mask_zero_volume(candles: DataFrame) -> DataFrame:
    """Zero volume becomes null; nothing else changes."""
    return candles.select(*[zero_to_null(F.col("volume")).alias("volume") if c == "volume" else F.col(c)
                            for c in candles.columns])


def narrow_to_float32(candles: DataFrame) -> DataFrame:
    """Round the five measures to the nearest single-precision value."""
    return candles.select(*[F.col(c).cast("float").alias(c) if c in MEASURES else F.col(c)
                            for c in candles.columns])


def returns(candles: DataFrame, fill: bool = False, precision: str = "double") -> DataFrame:
    """``r_<m> = m / previous m - 1`` for the five measures, per series in ``(ts, doc_id)`` order.

    ``fill=True`` forward-fills each measure first.  The first row of a
    series, nulls and a zero previous value give null.
    """
    scanned = previous_values(candles, list(MEASURES), fill=fill)
    change = relative_change_float32 if precision == "float32" else relative_change
    rets = [change(F.col(m), F.col(f"_p_{m}")).cast("double").alias(f"r_{m}") for m in MEASURES]
    return scanned.select("doc_id", "ts", "exchange", "symbol", *rets)


def complete_returns(rets: DataFrame) -> DataFrame:
    """Rows where all five returns are present and finite."""
    cond = None
    for r in RETURN_COLUMNS:
        c = finite_or_null(F.col(r)).isNotNull()
        cond = c if cond is None else cond & c
    return rets.where(cond)
