"""Data-quality and coverage reports over the stored candle collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.sources.schemas import MEASURES

# Quantiles reported for return calibration.
RETURN_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def series_quality_report(stored: DataFrame) -> DataFrame:
    """Per stored series (exchange, coinName as stored): repeats, gaps, nulls, NaN, zeros, bad ranges.

    ``n_gaps`` counts hour starts between the first and last timestamp with
    no candle in that hour: the hour starts in range minus the distinct
    candle hours that fall in range.  Rows are first counted per series and
    timestamp, which takes repeats out before the distinct hours are counted.
    """
    ts = F.col("timestamp")
    hour = F.date_trunc("hour", ts)
    any_null = None
    any_nan = None
    for m in MEASURES:
        n = F.col(m).isNull()
        a = F.isnan(F.col(m))
        any_null = n if any_null is None else any_null | n
        any_nan = a if any_nan is None else any_nan | a
    bad_range = (F.col("high") < F.col("low")) & ~F.isnan("high") & ~F.isnan("low")
    counts = {"n_rows": F.lit(True), "n_null": any_null, "n_nan": any_nan, "n_zero_volume": F.col("volume") == 0,
              "n_bad_range": bad_range}
    agg = (stored.groupBy("exchange", "coinName", "timestamp")
           .agg(*[F.count_if(found).alias(c) for c, found in counts.items()])
           .groupBy("exchange", "coinName")
           .agg(F.count(ts).alias("n_hours"),
                F.min(ts).alias("first_ts"),
                F.max(ts).alias("last_ts"),
                F.count_distinct(hour).alias("_hours_present"),
                *[F.sum(c).alias(c) for c in counts]))
    first_floor = F.date_trunc("hour", F.col("first_ts"))
    first_ceil = F.when(first_floor == F.col("first_ts"), first_floor) \
        .otherwise(first_floor + F.expr("INTERVAL 1 HOUR"))
    last_floor = F.date_trunc("hour", F.col("last_ts"))
    starts = F.greatest(F.lit(0), ((F.unix_seconds(last_floor) - F.unix_seconds(first_ceil)) / 3600).cast("long") + 1)
    present_in_range = F.col("_hours_present") - F.when(first_floor < F.col("first_ts"), 1).otherwise(0)
    return agg.select("exchange", "coinName", "n_rows", "n_hours",
                      (F.col("n_rows") - F.col("n_hours")).alias("n_repeats"),
                      "first_ts", "last_ts",
                      (starts - present_in_range).cast("long").alias("n_gaps"),
                      *[F.col(c).cast("long").alias(c) for c in ("n_null", "n_nan", "n_zero_volume", "n_bad_range")])


def daily_markets_approx(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exchange and UTC day: exact row count and approximate distinct markets (HyperLogLog++)."""
    return (stored.groupBy("exchange", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("coinName", rsd).alias("n_markets")))


def return_quantiles_approx(clean: DataFrame, quantiles=RETURN_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate close-return percentiles per exchange (one row per quantile), with the exact count.

    ``percentile_approx`` keeps a bounded sketch per exchange and merges the
    sketches across tasks, so no exchange's values are gathered in one place.
    """
    qs = [float(q) for q in quantiles]
    agg = (clean.where(F.col("r_close").isNotNull())
           .groupBy("exchange")
           .agg(F.percentile_approx("r_close", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return (agg.select("exchange", "n", F.explode(pairs).alias("_p"))
            .select("exchange", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n"))
