"""Detection pipelines: screen (optional), clean, returns, features, score, alert.

``detection_stages`` returns every intermediate DataFrame of one profile so
jobs and monitoring can reuse the same lazy plan.  Nothing is collected except
the (size-checked) tree model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.config import DetectorConfig
from pumpsentry.operators import clean as C
from pumpsentry.operators import screen as S
from pumpsentry.operators.alerts import new_alerts
from pumpsentry.operators.features import series_features
from pumpsentry.operators.normalize import within_lookback
from pumpsentry.operators.scoring import TreeModel, flagged, score
from pumpsentry.plans.store import materialize
from pumpsentry.sources.schemas import ALERTS

MAX_LOOKUP = 1000


@dataclass
class Stages:
    config: DetectorConfig
    candles: DataFrame
    eligible: DataFrame
    clean: DataFrame
    features: DataFrame
    peaks: DataFrame | None = None
    metrics: DataFrame | None = None
    candidates: DataFrame | None = None
    candidate_rows: DataFrame | None = None


def detection_stages(candles: DataFrame, cfg: DetectorConfig) -> Stages:
    """All lazy stages of one profile over normalized candles."""
    if cfg.lookback_hours:
        if cfg.as_of is None:
            raise ValueError("a lookback needs as_of")
        candles = within_lookback(candles, cfg.as_of, cfg.lookback_hours)
    peaks = metrics = candidates = history = None
    base = candles
    if cfg.screen:
        peaks = S.peak_candle(candles)
        metrics = S.peak_metrics(peaks, cfg.ratio)
        candidates = S.pump_candidates(metrics, cfg.min_notional)
        history = S.candidate_history(candles, candidates)
        base = history
    if cfg.precision == "float32":
        base = C.narrow_to_float32(base)
    eligible_h = C.eligible_with_health(base, cfg.min_candles)
    eligible = eligible_h.select(*base.columns)
    if cfg.zero_volume == "mean":
        prepared = C.impute_volume_mean(eligible_h)
    else:
        prepared = C.mask_zero_volume(eligible)
    rets = C.returns(prepared, fill=cfg.fill == "forward", precision=cfg.precision)
    clean = C.complete_returns(rets)
    feats = series_features(clean)
    return Stages(config=cfg, candles=candles, eligible=eligible, clean=clean, features=feats,
                  peaks=peaks, metrics=metrics, candidates=candidates, candidate_rows=history)


def scored(stages: Stages, model: TreeModel) -> DataFrame:
    return score(stages.features, model)


def flagged_series(stages: Stages, model: TreeModel) -> DataFrame:
    return flagged(scored(stages, model))


def detect(candles: DataFrame, model: TreeModel, prior_alerts: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """New alerts of one profile: ``detected_at, exchange, symbol``."""
    if cfg.as_of is None:
        raise ValueError("detection needs as_of")
    st = detection_stages(candles, cfg)
    return new_alerts(flagged_series(st, model), prior_alerts, cfg.as_of, cfg.exchanges)


def detect_candidates(candles: DataFrame, candidates: DataFrame, model: TreeModel, prior_alerts: DataFrame, cfg: DetectorConfig,
                      scratch: str) -> DataFrame:
    """New alerts of the screened profile, given the series that passed the screen.

    Only candles of these series are read: up to MAX_LOOKUP symbols are named to the scan, which skips the parts of the
    table without them.  The rows found are written under ``scratch``, so that the later steps don't search again.
    """
    names = [r.symbol for r in candidates.select("symbol").limit(MAX_LOOKUP + 1).collect()]
    if not names:
        return candles.sparkSession.createDataFrame([], ALERTS)
    if len(names) <= MAX_LOOKUP:
        candles = candles.where(F.col("symbol").isin(names))
    rows = materialize(candles.sparkSession, S.candidate_history(candles, candidates), scratch)
    return detect(rows, model, prior_alerts, cfg.with_(screen=False))


def funnel(stages: Stages, model: TreeModel, prior_alerts: DataFrame) -> DataFrame:
    """Row counts per stage of one profile, as ``profile, stage, n`` rows.

    Every count is a separate aggregate over the same lazy plan; they are
    combined with a union of one-row frames, so nothing iterates on the driver.
    """
    cfg = stages.config
    profile = "screened" if cfg.screen else "full"
    parts = [("candles", stages.candles)]
    if cfg.screen:
        parts += [("peaks", stages.peaks), ("wide_peaks", stages.metrics.where("wide")),
                  ("candidates", stages.candidates), ("candidate_rows", stages.candidate_rows)]
    sc = scored(stages, model)
    pos = sc.where(F.col("pumped") == 1).select("exchange", "symbol", "margin")
    parts += [("eligible_rows", stages.eligible), ("clean_rows", stages.clean), ("features", stages.features),
              ("positives", pos)]
    if cfg.screen:
        known = prior_alerts.select(F.col("coinName").alias("symbol"))
        fresh = pos.join(known, "symbol", "left_anti").select("symbol").distinct()
        parts.append(("new_alerts", fresh))
    else:
        parts.append(("new_alerts", new_alerts(pos, prior_alerts, cfg.as_of, cfg.exchanges)))
    out = None
    for stage, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(profile).alias("profile"),
                                                           F.lit(stage).alias("stage"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def missed_pumps(candles: DataFrame, labels: DataFrame, model: TreeModel, cfg: DetectorConfig) -> DataFrame:
    """The step of the screened detector at which each series labelled as a pump is lost, with its score if it has one.

    ``labels`` has ``exchange, symbol, label``.  Every step looks at one symbol at a time, so only the labelled symbols'
    candles are read into it.
    """
    pumps = labels.where("label = 1").select("exchange", "symbol")
    st = detection_stages(candles.join(pumps.select("symbol").distinct(), "symbol", "left_semi").select(*candles.columns), cfg)
    peaks = st.metrics.select("symbol", F.col("exchange").alias("peak_exchange"), "wide", "notional")
    health = C.series_health(st.candles, cfg.min_candles).select("exchange", "symbol", "dead", "short")
    rows = (pumps.join(peaks, "symbol", "left").join(health, ["exchange", "symbol"], "left")
            .join(scored(st, model), ["exchange", "symbol"], "left"))
    stage = (F.when(F.col("peak_exchange").isNull(), "no_peak").when(F.col("peak_exchange") != F.col("exchange"), "other_exchange")
             .when(~F.coalesce("wide", F.lit(False)), "not_wide")
             .when(~F.coalesce(F.col("notional") > cfg.min_notional, F.lit(False)), "small")
             .when(F.col("dead"), "dead").when(F.col("short"), "short").when(F.col("pumped").isNull(), "no_features")
             .when(F.col("pumped") == 0, "not_flagged").otherwise("flagged"))
    return rows.select("exchange", "symbol", stage.alias("stage"), "margin")
