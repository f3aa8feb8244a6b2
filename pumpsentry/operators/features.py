"""The twenty series features: mean, sample std, min and max of each return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.sources.schemas import FEATURE_COLUMNS, FEATURE_MEASURES, SERIES_KEY

_STAT = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}


def _stat_columns():
    return [(f"{s}_{m}", _STAT[s](F.col(f"r_{m}"))) for m in FEATURE_MEASURES for s in ("mean", "std", "min", "max")]


def series_features(clean: DataFrame) -> DataFrame:
    """One row per series with all twenty statistics; series with any null statistic are dropped.

    A single grouped aggregate: partial aggregation runs before the shuffle,
    so the cost per series is one buffer per map task whatever its length.
    """
    feats = clean.groupBy(*SERIES_KEY).agg(*[e.alias(n) for n, e in _stat_columns()])
    cond = None
    for c in FEATURE_COLUMNS:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return feats.where(cond).select(*SERIES_KEY, *FEATURE_COLUMNS)


def series_stats_rows(clean: DataFrame) -> DataFrame:
    """Every cleaned row with the twenty statistics of its whole series.

    Computed as the grouped aggregate joined back on the series key (no
    whole-series window), so nothing sorts a series in one task.  The
    statistics are dealt out anew first, which lets adaptive execution split
    the rows of a hot market.
    """
    stats = clean.groupBy(*SERIES_KEY).agg(*[e.alias(n) for n, e in _stat_columns()]).hint("rebalance")
    return clean.select("doc_id", *SERIES_KEY).join(stats, list(SERIES_KEY), "inner") \
        .select("doc_id", *SERIES_KEY, *FEATURE_COLUMNS)
