"""Replay of the unscreened detector hour by hour over the stored history.

At every hour ``h`` of the replay the detector would see the candles with
``ts <= h``.  Re-running the whole detector once per hour would read the
history once per hour; instead every per-series statistic the detector needs
is written as a *prefix aggregate* over the series in time order, so one pass
gives the detector's view at every hour:

* eligibility: row count, total volume and the mean non-zero volume of the
  prefix (the value zero volumes are imputed with);
* for each return column: count, sum, sum of squares, minimum and maximum of
  the complete rows of the prefix, from which mean, sample deviation, minimum
  and maximum follow.

Returns of open/high/low/close never change once a row is known (forward fill
and the previous row only look backwards).  A volume return may involve an
imputed volume, whose value ``M`` (mean non-zero volume of the prefix) grows
with the prefix.  Such returns are kept as the parts that do not depend on
``M``: ``M / p - 1`` through sums of ``1 / p``, ``v / M - 1`` through sums of
``v``, and ``M / M - 1 = 0``; the statistics are assembled once ``M`` is known.

The work is a grouped aggregate per ``(series, ts)`` followed by a running
window over those per-hour rows, so no task ever sorts raw candles of a whole
series, and a series costs one row per candle hour in the window step.  The
aggregate runs where the returns were taken, by day; only its rows move on.
The state after each candle hour is scored once; the hours at which it is
visible come from the next candle hour of the same series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsentry.config import FULL, SCREENED, DetectorConfig
from pumpsentry.functions.columns import finite_change
from pumpsentry.operators.clean import mask_zero_volume
from pumpsentry.operators.scoring import TreeModel, score
from pumpsentry.operators.screen import is_pump
from pumpsentry.operators.series import place, previous_values
from pumpsentry.sources.schemas import FEATURE_COLUMNS, MEASURES, SERIES_KEY

_FIXED = ("close", "open", "high", "low")


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _div(a, b):
    """Division that gives null for a zero divisor (the filters that rule those rows out may run later)."""
    return F.try_divide(a, b)


def _ceil_hour(c):
    floor = F.date_trunc("hour", c)
    return F.when(floor == c, c).otherwise(floor + _hour())


def row_parts(candles: DataFrame, sources: bool = False) -> DataFrame:
    """Per candle: raw volume, fixed returns, and the volume return split by imputation case.

    With ``sources``, ``since`` is the time of the oldest candle that a complete row's returns rest on.

    Two projections: the returns and the completeness test are computed once
    as columns, then only referenced, so the generated code stays small.
    """
    at = {m: F.when(F.col(m).isNotNull(), F.col("ts")).alias(f"at_{m}") for m in MEASURES} if sources else {}
    base = candles.select("doc_id", "ts", *SERIES_KEY, *MEASURES, *at.values())
    scanned = previous_values(base, [*MEASURES, *(f"at_{m}" for m in at)], fill=True)
    since = [F.least(*[F.col(f"_p_at_{m}") for m in at]).alias("since")] if sources else []
    fv, pv = F.col("volume"), F.col("_p_volume")
    step = scanned.select(
        *place(), *SERIES_KEY, "ts", F.col("_raw_volume").alias("raw_volume"), fv.alias("fv"), pv.alias("pv"),
        *[finite_change(F.col(m), F.col(f"_p_{m}")).alias(f"r_{m}") for m in _FIXED],
        finite_change(fv, pv).alias("r_volume"), *since)
    fv, pv = F.col("fv"), F.col("pv")
    both = fv.isNotNull() & pv.isNotNull()
    real_v = both & (fv != 0) & (pv != 0)
    complete = both & (~real_v | F.col("r_volume").isNotNull())
    for m in _FIXED:
        complete = complete & F.col(f"r_{m}").isNotNull()
    step = step.withColumn("complete", complete).withColumn("real_v", real_v)
    c, raw = F.col("complete"), F.col("raw_volume")
    return step.select(
        *place(), *SERIES_KEY, "ts", "raw_volume",
        F.when(raw != 0, raw).alias("nz_volume"),
        F.when(c, F.lit(1)).alias("is_complete"),
        *[F.when(c, F.col(f"r_{m}")).alias(f"v_{m}") for m in _FIXED],
        F.when(c & F.col("real_v"), F.col("r_volume")).alias("v_vF"),
        F.when(c & (fv == 0) & (pv != 0), _div(F.lit(1.0), pv)).alias("v_vA"),
        F.when(c & (fv != 0) & (pv == 0), fv).alias("v_vB"),
        F.when(c & (fv == 0) & (pv == 0), F.lit(1)).alias("is_vC"),
        *([F.when(c, F.col("since")).alias("since")] if sources else []),
    )


PARTS = (*_FIXED, "vF", "vA", "vB")
# Parts whose own row count is needed (the others are counted by ``n_c``).
_COUNTED = ("vA", "vB")


def _hour_aggregates(parts: DataFrame) -> DataFrame:
    """One row per series and candle time: the increments of every prefix statistic.

    The row step has already reduced every value to a plain column, so the
    aggregate is a list of simple sums, counts and extremes.  Most candle
    times have one row, whose squares and extremes follow from its value; they
    stay null until the rows have moved to their series, which keeps them small.
    """
    several = F.count(F.lit(1)) > 1
    sums, derived = [], {}
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.sum("raw_volume").alias("vol_sum"),
            F.sum("nz_volume").alias("nz_sum"), F.count("nz_volume").alias("nz_n"),
            F.count("is_complete").alias("n_c"), F.count("is_vC").alias("n_vC")]
    for p in PARTS:
        v = F.col(f"v_{p}")
        if p in _COUNTED:
            aggs.append(F.count(v).alias(f"n_{p}"))
        sums.append(F.sum(v).alias(f"s_{p}"))
        aggs += [F.when(several, how).alias(f"{name}_{p}") for name, how in (("q", F.sum(v * v)), ("lo", F.min(v)), ("hi", F.max(v)))]
        s = F.col(f"s_{p}")
        derived |= {f"q_{p}": F.coalesce(f"q_{p}", s * s), f"lo_{p}": F.coalesce(f"lo_{p}", s), f"hi_{p}": F.coalesce(f"hi_{p}", s)}
    hours = parts.groupBy(*place(), *SERIES_KEY, "ts").agg(*sums, *aggs).drop(*place())
    return hours.repartition(*SERIES_KEY).withColumns(derived)


def _running(hours: DataFrame) -> DataFrame:
    """Prefix statistics after each candle time, with the next candle time of the series."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [*SERIES_KEY, "ts", F.lead("ts").over(w).alias("next_ts")]
    for c in ("n_rows", "vol_sum", "nz_sum", "nz_n", "n_c", "n_vC"):
        cols.append(F.sum(c).over(upto).alias(c))
    for p in _COUNTED:
        cols.append(F.sum(f"n_{p}").over(upto).alias(f"n_{p}"))
    for p in PARTS:
        cols += [F.sum(f"s_{p}").over(upto).alias(f"s_{p}"),
                 F.sum(f"q_{p}").over(upto).alias(f"q_{p}"), F.min(f"lo_{p}").over(upto).alias(f"lo_{p}"),
                 F.max(f"hi_{p}").over(upto).alias(f"hi_{p}")]
    return hours.select(*cols)


def _std(n, s, q):
    var = _div(q - _div(s * s, n), n - F.lit(1.0))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def _features(state: DataFrame, min_candles: int) -> DataFrame:
    """The twenty features of each prefix state that the detector would featurize."""
    n_c = F.col("n_c").cast("double")
    feats = {}
    for m in _FIXED:
        s, q = F.col(f"s_{m}"), F.col(f"q_{m}")
        feats[f"mean_{m}"] = _div(s, n_c)
        feats[f"std_{m}"] = _std(n_c, s, q)
        feats[f"min_{m}"] = F.col(f"lo_{m}")
        feats[f"max_{m}"] = F.col(f"hi_{m}")

    mean_nz = _div(F.col("nz_sum"), F.col("nz_n").cast("double"))
    n_a, n_b = F.col("n_vA").cast("double"), F.col("n_vB").cast("double")
    s_a, q_a = F.coalesce(F.col("s_vA"), F.lit(0.0)), F.coalesce(F.col("q_vA"), F.lit(0.0))
    s_b, q_b = F.coalesce(F.col("s_vB"), F.lit(0.0)), F.coalesce(F.col("q_vB"), F.lit(0.0))
    s_f, q_f = F.coalesce(F.col("s_vF"), F.lit(0.0)), F.coalesce(F.col("q_vF"), F.lit(0.0))
    s_vol = s_f + (mean_nz * s_a - n_a) + (_div(s_b, mean_nz) - n_b)
    q_vol = (q_f + (mean_nz * mean_nz * q_a - F.lit(2.0) * mean_nz * s_a + n_a)
             + (_div(q_b, mean_nz * mean_nz) - F.lit(2.0) * _div(s_b, mean_nz) + n_b))
    pos = mean_nz > 0
    a_lo = F.when(F.col("n_vA") > 0, F.when(pos, mean_nz * F.col("lo_vA")).otherwise(mean_nz * F.col("hi_vA")) - 1)
    a_hi = F.when(F.col("n_vA") > 0, F.when(pos, mean_nz * F.col("hi_vA")).otherwise(mean_nz * F.col("lo_vA")) - 1)
    b_lo = F.when(F.col("n_vB") > 0, F.when(pos, _div(F.col("lo_vB"), mean_nz)).otherwise(_div(F.col("hi_vB"), mean_nz)) - 1)
    b_hi = F.when(F.col("n_vB") > 0, F.when(pos, _div(F.col("hi_vB"), mean_nz)).otherwise(_div(F.col("lo_vB"), mean_nz)) - 1)
    c_zero = F.when(F.col("n_vC") > 0, F.lit(0.0))
    feats["mean_volume"] = _div(s_vol, n_c)
    feats["std_volume"] = _std(n_c, s_vol, q_vol)
    feats["min_volume"] = F.least(F.col("lo_vF"), a_lo, b_lo, c_zero)
    feats["max_volume"] = F.greatest(F.col("hi_vF"), a_hi, b_hi, c_zero)

    alive = ((F.col("n_rows") >= F.lit(int(min_candles)))
             & (F.coalesce(F.col("vol_sum"), F.lit(0.0)) != 0) & (F.col("n_c") >= 2))
    return state.where(alive).select(*SERIES_KEY, "from_hour", "to_hour",
                                     *[feats[c].alias(c) for c in FEATURE_COLUMNS])


def feature_timeline(candles: DataFrame, start: _dt.datetime, end: _dt.datetime,
                     cfg: DetectorConfig = FULL) -> DataFrame:
    """Unscreened features of each series as seen at every replay hour.

    One row per series state: the features hold for every hour ``h`` with
    ``from_hour <= h <= to_hour`` (``start <= h <= end``).  Hours at which a
    series is not featurized (too short, dead, fewer than two clean rows) have
    no row.
    """
    if cfg.screen or cfg.zero_volume != "mean" or cfg.fill != "forward" or cfg.precision != "double":
        raise ValueError("the replay covers the unscreened profile (mean imputation, forward fill, double)")
    start_l, end_l = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    relevant = candles.where(F.col("ts") <= end_l)
    state = _running(_hour_aggregates(row_parts(relevant)))
    last_seen = F.when(F.col("next_ts").isNull(), end_l).otherwise(
        F.least(end_l, _ceil_hour(F.col("next_ts")) - _hour()))
    state = (state.withColumn("from_hour", F.greatest(_ceil_hour(F.col("ts")), start_l))
             .withColumn("to_hour", last_seen)
             .where(F.col("from_hour") <= F.col("to_hour")))
    return _features(state, cfg.min_candles)


def backtest_alerts(candles: DataFrame, model: TreeModel, start: _dt.datetime, end: _dt.datetime,
                    cfg: DetectorConfig = FULL) -> DataFrame:
    """First alert per symbol when the detector runs every hour from ``start`` to ``end``.

    Output ``detected_at, exchange, symbol``: the first hour at which the
    symbol is flagged on any scored exchange, on the first exchange in
    priority order flagged at that hour.  Nothing alerted before the replay
    counts; each symbol alerts at most once.
    """
    # The features here are arithmetic over window output; fusing them with a
    # compiled tree ensemble overflows the generated method, so the states are
    # scored by the vectorized tree walk instead.
    scored = score(feature_timeline(candles, start, end, cfg), model, keep=("from_hour",))
    first = (scored.where(F.col("pumped") == 1)
             .groupBy(*SERIES_KEY).agg(F.min("from_hour").alias("first_hour")))
    priority = list(cfg.exchanges)
    rank = F.array_position(F.array(*[F.lit(e) for e in priority]), F.col("exchange"))
    rank = F.when(rank == 0, F.lit(len(priority) + 1)).otherwise(rank)
    pick = F.min_by(F.struct(F.col("first_hour"), F.col("exchange")), F.struct(F.col("first_hour"), rank,
                                                                            F.col("exchange")))
    return (first.groupBy("symbol").agg(pick.alias("_a"))
            .select(F.col("_a.first_hour").alias("detected_at"), F.col("_a.exchange").alias("exchange"),
                    "symbol"))


# --- the screened detector -------------------------------------------------------------------------------------------

def _visible(state: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Rows that hold from ``ts`` until before ``next_ts``, with the replay hours at which they are the latest."""
    start_l, end_l = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    until = F.coalesce(F.least(end_l, _ceil_hour(F.col("next_ts")) - _hour()), end_l)
    return (state.withColumn("from_hour", F.greatest(_ceil_hour(F.col("ts")), start_l)).withColumn("to_hour", until)
            .where(F.col("from_hour") <= F.col("to_hour")))


def screened_timeline(candles: DataFrame, start: _dt.datetime, end: _dt.datetime, cfg: DetectorConfig = SCREENED) -> DataFrame:
    """``symbol, exchange, from_hour, to_hour``: when each symbol's busiest candle so far passes the pump screen.

    The busiest candle changes only when a greater volume turns up, so a symbol has few such spans.
    """
    traded = candles.where(F.col("volume").isNotNull())
    history = Window.partitionBy("symbol").orderBy("ts")
    best = F.max("volume").over(history.rowsBetween(Window.unboundedPreceding, -1))
    records = (traded.groupBy("symbol", "ts").agg(F.max("volume").alias("volume")).withColumn("best", best)
               .where("best IS NULL OR volume > best").withColumn("next_ts", F.lead("ts").over(history)).drop("best"))
    peaks = (_visible(records, start, end).join(traded.select("symbol", "ts", "volume", "exchange", "high", "low", "doc_id"),
                                                ["symbol", "ts", "volume"])
             .groupBy("symbol", "from_hour", "to_hour")
             .agg(F.min_by(F.struct("exchange", "high", "low", "volume"), "doc_id").alias("peak")))
    return (peaks.select("symbol", "from_hour", "to_hour", "peak.*").where(is_pump(cfg.ratio, cfg.min_notional))
            .select("symbol", "exchange", "from_hour", "to_hour"))


def _strict_states(candles: DataFrame, start: _dt.datetime, end: _dt.datetime, min_candles: int) -> DataFrame:
    """Features of the screened profile after each candle time, where a series has them.

    Nothing is imputed or carried forward there, so a return never changes and all statistics are plain running sums.
    """
    rows = previous_values(mask_zero_volume(candles), list(MEASURES), fill=False)
    rows = rows.select(*place(), *SERIES_KEY, "ts", "volume", *[finite_change(F.col(m), F.col(f"_p_{m}")).alias(f"r_{m}") for m in MEASURES])
    whole = F.forall(F.array(*[F.col(f"r_{m}") for m in MEASURES]), lambda r: r.isNotNull())
    rows = rows.withColumn("whole", whole)
    sums = {"n_rows": F.lit(1), "vol_sum": F.col("volume"), "n": F.when(F.col("whole"), 1)}
    extremes = {}
    for m in MEASURES:
        r = F.when(F.col("whole"), F.col(f"r_{m}"))
        sums |= {f"s_{m}": r, f"q_{m}": r * r}
        extremes |= {f"lo_{m}": (F.min, r), f"hi_{m}": (F.max, r)}
    hours = rows.groupBy(*place(), *SERIES_KEY, "ts").agg(*[F.sum(v).alias(k) for k, v in sums.items()],
                                                *[f(v).alias(k) for k, (f, v) in extremes.items()])
    order = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = hours.select(*SERIES_KEY, "ts", F.lead("ts").over(order).alias("next_ts"), *[F.sum(k).over(upto).alias(k) for k in sums],
                         *[f(k).over(upto).alias(k) for k, (f, _) in extremes.items()])
    n = F.col("n").cast("double")
    features = {}
    for m in MEASURES:
        s, q = F.col(f"s_{m}"), F.col(f"q_{m}")
        features |= {f"mean_{m}": _div(s, n), f"std_{m}": _std(n, s, q), f"min_{m}": F.col(f"lo_{m}"), f"max_{m}": F.col(f"hi_{m}")}
    alive = (F.col("n_rows") >= min_candles) & (F.col("vol_sum") != 0) & (F.col("n") >= 2)
    return _visible(state, start, end).where(alive).select(*SERIES_KEY, "from_hour", "to_hour", *[features[c].alias(c) for c in FEATURE_COLUMNS])


def backtest_screened(candles: DataFrame, model: TreeModel, start: _dt.datetime, end: _dt.datetime,
                      cfg: DetectorConfig = SCREENED) -> DataFrame:
    """First alert per symbol when the screened detector runs every hour from ``start`` to ``end``.

    A symbol alerts at the first hour at which the series of its busiest candle passes the screen and is flagged.
    Series that never pass the screen are left out before any return is taken.
    """
    candles = candles.where(F.col("ts") <= F.lit(end).cast("timestamp"))
    spans = screened_timeline(candles, start, end, cfg)
    watched = candles.join(spans.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi").select(*candles.columns)
    scored = score(_strict_states(watched, start, end, cfg.min_candles), model, keep=("from_hour", "to_hour"))
    flags = scored.where("pumped = 1").select(*SERIES_KEY, F.col("from_hour").alias("flag_from"), F.col("to_hour").alias("flag_to"))
    both = spans.join(flags, list(SERIES_KEY)).where("flag_from <= to_hour AND from_hour <= flag_to")
    return (both.withColumn("at", F.greatest("from_hour", "flag_from")).groupBy("symbol")
            .agg(F.min("at").alias("detected_at"), F.min_by("exchange", "at").alias("exchange")).select("detected_at", "exchange", "symbol"))
