"""The hourly replay against brute force: the detector re-run on the history cut at chosen hours."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsentry import jobs
from pumpsentry.config import FULL, SCREENED
from pumpsentry.operators.scoring import Node, build_model, flagged, score
from pumpsentry.plans import backtest as BT
from pumpsentry.plans import detect as D
from pumpsentry.sources.schemas import FEATURE_COLUMNS

UTC = dt.timezone.utc


def _features_at(candles, hour):
    return D.detection_stages(candles.where(F.col("ts") <= F.lit(hour)), FULL).features


def _timeline_at(timeline, hour):
    h = F.lit(hour)
    return timeline.where((F.col("from_hour") <= h) & (F.col("to_hour") >= h)).drop("from_hour", "to_hour")


def _as_matrix(df):
    pdf = df.toPandas().sort_values(["exchange", "symbol"]).reset_index(drop=True)
    return list(zip(pdf.exchange, pdf.symbol)), pdf[list(FEATURE_COLUMNS)].to_numpy(float)


@pytest.fixture(scope="module")
def replay(spark, medium):
    candles = jobs._candles(spark, medium).cache()
    start, end = jobs.replay_window(spark, medium)
    yield candles, start, end
    candles.unpersist()


def test_window_defaults_to_last_twelve_days(replay):
    _, start, end = replay
    assert start == dt.datetime(2026, 12, 1, tzinfo=UTC)
    assert end == dt.datetime(2026, 12, 12, 23, tzinfo=UTC)


def test_timeline_equals_detector_on_cut_history(replay):
    candles, start, end = replay
    timeline = BT.feature_timeline(candles, start, end, FULL).cache()
    try:
        for offset in (0, 159, 160, 171, 230, 287):
            hour = start + dt.timedelta(hours=offset)
            keys_a, a = _as_matrix(_timeline_at(timeline, hour))
            keys_b, b = _as_matrix(_features_at(candles, hour))
            assert keys_a == keys_b, hour
            assert np.allclose(a, b, rtol=1e-9, atol=1e-12), hour
    finally:
        timeline.unpersist()


def _median_model(spark, candles, hour):
    """A one-split model on max_volume at the median of the series at ``hour`` (made up for the test)."""
    vals = sorted(r[0] for r in _features_at(candles, hour).select("max_volume").collect())
    cut = vals[len(vals) // 2]
    return build_model([Node(0, 0, "max_volume", cut, 1, 2, 1, None),
                        Node(0, 1, None, None, None, None, None, -1.0),
                        Node(0, 2, None, None, None, None, None, 1.0)])


def test_alerts_are_first_flagged_hours(spark, replay):
    candles, start, end = replay
    model = _median_model(spark, candles, start + dt.timedelta(hours=200))
    got = BT.backtest_alerts(candles, model, start, end, FULL).toPandas()
    assert len(got) > 0 and got.symbol.is_unique
    for row in got.itertuples():
        h = row.detected_at.to_pydatetime().replace(tzinfo=UTC)
        now = {(r.exchange, r.symbol) for r in flagged(score(_features_at(candles, h), model)).collect()}
        assert (row.exchange, row.symbol) in now
        if row.exchange == "kucoin":
            assert ("mexc", row.symbol) not in now
        if h > start:
            before = {r.symbol for r in flagged(score(_features_at(candles, h - dt.timedelta(hours=1)), model))
                      .collect()}
            assert row.symbol not in before
    at_end = {r.symbol for r in flagged(score(_features_at(candles, end), model)).collect()}
    assert at_end <= set(got.symbol)


def test_screened_replay_matches_reruns(spark, medium):
    """Reruns of the screened detector on the history as it was at some hours flag what the replay has alerted by then."""
    candles = jobs._candles(spark, medium).cache()
    model = jobs._pump_model(spark, medium)
    start, end = jobs.replay_window(spark, medium)
    alerts = {r.symbol: (r.detected_at.replace(tzinfo=UTC), r.exchange)
              for r in BT.backtest_screened(candles, model, start, end).collect()}
    assert alerts
    for hour in sorted({at for at, _ in alerts.values()})[:2] + [end]:
        for h in (hour - dt.timedelta(hours=1), hour):
            stages = D.detection_stages(candles.where(F.col("ts") <= F.lit(h)), SCREENED)
            flagged_now = {(r.symbol, r.exchange) for r in flagged(score(stages.features, model)).collect()}
            assert all(s in alerts and alerts[s][0] <= h for s, _ in flagged_now)
            assert {(s, e) for s, (at, e) in alerts.items() if at == h} <= flagged_now
    candles.unpersist()
