"""Every named job runs over the smallest tables and returns its declared columns."""

from __future__ import annotations

import pytest

from pumpsentry import jobs
from pumpsentry.sources.schemas import FEATURE_COLUMNS

EXPECTED_COLUMNS = {
    "pump_candidates": ["exchange", "symbol"],
    "features_full": ["exchange", "symbol", *FEATURE_COLUMNS],
    "features_screened": ["exchange", "symbol", *FEATURE_COLUMNS],
    "score_series": ["exchange", "symbol", "margin", "pumped"],
    "flagged_series": ["exchange", "symbol", "margin"],
    "new_alerts": ["detected_at", "exchange", "symbol"],
    "detect_screened": ["detected_at", "exchange", "symbol"],
    "detect_full": ["detected_at", "exchange", "symbol"],
    "backtest_alerts": ["detected_at", "exchange", "symbol"],
    "alert_dedupe": ["symbol", "alert_id", "first_at", "exchange", "n_alerts"],
    "candle_row_count": ["n_rows"],
}

JOBS = ["candle_normalize", "candle_row_count", "latest_candle_versions", "peak_candle", "peak_metrics",
        "pump_candidates", "candidate_history", "lookback_candidates", "dead_series", "short_series",
        "excluded_series", "eligible_candles", "impute_volume_mean", "mask_zero_volume", "returns_strict",
        "returns_ffill", "clean_returns", "clean_returns_full", "series_stats_rows_full", "features_full",
        "features_screened", "features_screened_float32", "features_lookback", "score_series", "flagged_series",
        "new_alerts", "detect_screened", "detect_screened_float32", "detect_full", "detect_lookback",
        "detection_funnel", "backtest_alerts", "alert_dedupe", "alert_feed", "alert_feed_json", "alert_candles",
        "quote_markets", "backfill_targets", "accepted_responses", "missing_markets", "candle_decode",
        "candle_rejects", "fetch_plan", "ingest_completeness", "series_quality_report", "daily_markets_approx",
        "return_quantiles_approx", "evaluate_model", "train_pump_classifier", "ingest_responses", "candle_store",
        "candle_upsert", "hourly_run"]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    n = df.count()
    assert n >= 0
    if name in EXPECTED_COLUMNS:
        assert df.columns == EXPECTED_COLUMNS[name]


def test_detect_is_idempotent_per_hour(spark, small):
    """Running the hourly detector twice for the same hour appends nothing new the second time."""
    first = jobs.detect_screened(spark, small).collect()
    second = jobs.detect_screened(spark, small).collect()
    assert sorted(first) == sorted(second)
