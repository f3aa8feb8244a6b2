"""Jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from pumpsentry import jobs
from pumpsentry import reference_sql as R
from tests.helpers import assert_same_rows

TABLES = ("candles", "markets", "responses", "alerts", "series_labels", "trees", "pump_trees", "candle_export", "later_responses")
SQL_BY_JOB = {
    "candle_normalize": R.NORMALIZED_CANDLES,
    "candle_row_count": R.CANDLE_ROW_COUNT,
    "latest_candle_versions": R.LATEST_CANDLE_VERSIONS,
    "peak_candle": R.PEAK_CANDLE,
    "pump_candidates": R.PUMP_CANDIDATES,
    "excluded_series": R.EXCLUDED_SERIES,
    "returns_strict": R.RETURNS_STRICT,
    "returns_ffill": R.RETURNS_FFILL,
    "clean_returns": R.CLEAN_RETURNS,
    "clean_returns_full": R.CLEAN_RETURNS_FULL,
    "features_full": R.FEATURES_FULL,
    "features_screened": R.FEATURES_SCREENED,
    "quote_markets": R.QUOTE_MARKETS,
    "accepted_responses": R.ACCEPTED_RESPONSES,
    "missing_markets": R.MISSING_MARKETS,
    "candle_decode": R.CANDLE_DECODE,
    "alert_dedupe": R.ALERT_DEDUPE,
    "peak_metrics": R.PEAK_METRICS,
    "candidate_history": R.CANDIDATE_HISTORY,
    "lookback_candidates": R.LOOKBACK_CANDIDATES,
    "dead_series": R.DEAD_SERIES,
    "short_series": R.SHORT_SERIES,
    "eligible_candles": R.ELIGIBLE_CANDLES,
    "mask_zero_volume": R.MASK_ZERO_VOLUME,
    "impute_volume_mean": R.IMPUTE_VOLUME_MEAN,
    "series_stats_rows": R.SERIES_STATS_ROWS,
    "features_lookback": R.FEATURES_LOOKBACK,
    "score_series": R.SCORE_SERIES,
    "flagged_series": R.FLAGGED_SERIES,
    "alert_feed": R.ALERT_FEED,
    "candle_rejects": R.CANDLE_REJECTS,
    "backfill_targets": R.BACKFILL_TARGETS,
    "alert_candles": R.ALERT_CANDLES,
    "fetch_plan": R.FETCH_PLAN,
    "ingest_completeness": R.INGEST_COMPLETENESS,
    "series_quality_report": R.SERIES_QUALITY_REPORT,
    "features_screened_float32": R.FEATURES_SCREENED_FLOAT32,
    "new_alerts": R.NEW_ALERTS,
    "detect_full": R.DETECT_FULL,
    "detect_screened": R.DETECT_SCREENED,
    "detect_lookback": R.DETECT_LOOKBACK,
    "evaluate_model": R.EVALUATE_MODEL,
    "candle_upsert": R.CANDLE_UPSERT,
    "detection_funnel": R.DETECTION_FUNNEL,
    "hourly_run": R.HOURLY_RUN,
    "detect_screened_float32": R.DETECT_SCREENED_FLOAT32,
    "candle_store": R.CANDLE_STORE,
    "ingest_responses": R.CANDLE_DECODE,
    "stream_ingest": R.CANDLE_DECODE,
    "stream_missing_markets": R.MISSING_MARKETS,
    "stream_pump_candidates": R.PUMP_CANDIDATES,
    "stream_features": R.FEATURES_FULL,
    "stream_detect": R.FLAGGED_SERIES,
    "restore_export": R.RESTORED_CANDLES,
    "missed_pumps": R.MISSED_PUMPS,
    "pump_episodes": R.PUMP_EPISODES,
    "alert_outcomes": R.ALERT_OUTCOMES,
    "shared_history": R.SHARED_HISTORY,
    "daily_candles": R.DAILY_CANDLES,
    "refetch_gaps": R.REFETCH_GAPS,
    "stream_run_status": R.RUN_STATUS,
}
# Jobs whose function name differs from the query name.
JOB_FUNCTIONS = {"series_stats_rows": "series_stats_rows_full"}


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, data_root, name):
    job = getattr(jobs, JOB_FUNCTIONS.get(name, name))
    for folder in _folders(data_root):
        actual = job(spark, folder).toPandas()
        expected = _duck(folder).execute(SQL_BY_JOB[name]).df()
        assert_same_rows(actual, expected)
