"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the stored tables as ``<name>.parquet``
(candles, markets, responses, alerts, series_labels, trees).  Jobs that write
(stores, alert appends, exports) write under the session's shared store
folder (see ``pumpsentry.session.store_dir``), in a namespace per job and
input folder, and return what they wrote, read back.

Jobs that depend on the time of the run take it as the argument ``now``, in
UTC.  Without it, the clock is the ``pumpsentry.as_of`` setting
(``yyyy-MM-dd HH:mm:ss``, UTC) when present, else the hour after the newest
stored candle, i.e. the hourly run that follows the history.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.config import FULL, SCREENED, SCREENED_FLOAT32, DetectorConfig
from pumpsentry.operators import alerts as A
from pumpsentry.operators import clean as C
from pumpsentry.operators import ingest as I
from pumpsentry.operators import outcomes as O
from pumpsentry.operators import quality as Q
from pumpsentry.operators import screen as S
from pumpsentry.operators import training as TR
from pumpsentry.operators.features import series_stats_rows
from pumpsentry.operators.normalize import latest_versions, normalize_candles, within_lookback
from pumpsentry.operators.scoring import flagged, load_model, score
from pumpsentry.plans import backtest as BT
from pumpsentry.plans import detect as D
from pumpsentry.plans import ingest as PI
from pumpsentry.plans import store as ST
from pumpsentry.plans.history import CandleHistory, missing_requests
from pumpsentry.plans.snapshots import SnapshotTable
from pumpsentry.session import ensure_utc, store_dir
from pumpsentry.sources import schemas
from pumpsentry.sources import tables as TB
from pumpsentry.streaming import jobs as SJ
from pumpsentry.streaming import runner as SJ_runner

AS_OF_CONF = "pumpsentry.as_of"
LOOKBACK_HOURS = 168
# Replay window settings (``yyyy-MM-dd HH:mm:ss``, UTC); by default the last
# REPLAY_DAYS calendar days of the history, up to its newest candle hour.
BACKTEST_START_CONF = "pumpsentry.backtest.start"
BACKTEST_END_CONF = "pumpsentry.backtest.end"
REPLAY_DAYS = 12


# ---------------------------------------------------------------- helpers

def _candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return normalize_candles(TB.read_stored_candles(spark, tables_dir))


def as_of(spark: SparkSession, tables_dir: str) -> _dt.datetime:
    """Detection clock: the ``pumpsentry.as_of`` setting, else the hour after the newest candle."""
    ensure_utc(spark)
    text = spark.conf.get(AS_OF_CONF, None)
    if text:
        return _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    newest = TB.read_stored_candles(spark, tables_dir).agg(F.unix_seconds(F.max("timestamp"))).first()[0]
    if newest is None:
        return _dt.datetime.now(_dt.timezone.utc)
    return _dt.datetime.fromtimestamp(newest // 3600 * 3600 + 3600, _dt.timezone.utc)


def _cfg(spark, tables_dir, base: DetectorConfig, now: _dt.datetime | None, **kw) -> DetectorConfig:
    return base.with_(as_of=now or as_of(spark, tables_dir), **kw)


def _model(spark, tables_dir):
    return load_model(TB.read_trees(spark, tables_dir))


def _pump_model(spark, tables_dir):
    return load_model(spark.read.parquet(f"{tables_dir}/pump_trees.parquet"))


def _namespace(spark: SparkSession, job: str, tables_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return store_dir(spark, "jobs", job, tag)


def _scratch(spark, job, tables_dir, name):
    return os.path.join(_namespace(spark, job, tables_dir), "scratch", f"{name}-{uuid.uuid4().hex[:10]}")


def _stages(spark, tables_dir, cfg: DetectorConfig) -> D.Stages:
    return D.detection_stages(_candles(spark, tables_dir), cfg)


# ---------------------------------------------------------------- candles

def candle_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles in analysis form: mexc/kucoin, '/USDT' pairs, NaN as null."""
    return _candles(spark, tables_dir)


def candle_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored candle documents, every exchange, quote and repeat."""
    return TB.read_stored_candles(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def latest_candle_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candle hour: the last inserted version."""
    return latest_versions(_candles(spark, tables_dir))


# ---------------------------------------------------------------- screen

def peak_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.peak_candle(_candles(spark, tables_dir))


def peak_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.peak_metrics(S.peak_candle(_candles(spark, tables_dir)))


def pump_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.screen(_candles(spark, tables_dir))


def candidate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _candles(spark, tables_dir)
    return S.candidate_history(c, S.screen(c))


def lookback_candidates(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """The pump screen over the past week only."""
    c = within_lookback(_candles(spark, tables_dir), now or as_of(spark, tables_dir), LOOKBACK_HOURS)
    return S.screen(c)


# ---------------------------------------------------------------- cleaning

def dead_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dead_series(_candles(spark, tables_dir))


def short_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.short_series(_candles(spark, tables_dir))


def excluded_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.excluded_series(_candles(spark, tables_dir))


def eligible_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.eligible_candles(_candles(spark, tables_dir))


def impute_volume_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.impute_volume_mean(C.eligible_with_health(_candles(spark, tables_dir)))


def mask_zero_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mask_zero_volume(C.eligible_candles(_candles(spark, tables_dir)))


def returns_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.returns(_candles(spark, tables_dir), fill=False)


def returns_ffill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.returns(_candles(spark, tables_dir), fill=True)


def clean_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir, SCREENED).clean


def clean_returns_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir, FULL).clean


# ---------------------------------------------------------------- features

def series_stats_rows_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned return row (unscreened profile) with its series' twenty statistics."""
    return series_stats_rows(_stages(spark, tables_dir, FULL).clean)


def features_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir, FULL).features


def features_screened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir, SCREENED).features


def features_screened_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stages(spark, tables_dir, SCREENED_FLOAT32).features


def features_lookback(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return _stages(spark, tables_dir, _cfg(spark, tables_dir, FULL, now, lookback_hours=LOOKBACK_HOURS)).features


# ---------------------------------------------------------------- scoring and alerts

def score_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin and pump flag of every unscreened feature row under the stored tree model."""
    return score(features_full(spark, tables_dir), _model(spark, tables_dir))


def flagged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged(score_series(spark, tables_dir))


def new_alerts(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Flagged symbols never alerted before (no write)."""
    cfg = _cfg(spark, tables_dir, FULL, now)
    prior = TB.read_stored_alerts(spark, tables_dir)
    return A.new_alerts(flagged_series(spark, tables_dir), prior, cfg.as_of, cfg.exchanges)


def _detect_and_publish(spark, tables_dir, job: str, cfg: DetectorConfig) -> DataFrame:
    store = ST.AlertStore(spark, TB.read_stored_alerts(spark, tables_dir),
                          os.path.join(_namespace(spark, job, tables_dir), "alerts"))
    fresh = D.detect(_candles(spark, tables_dir), _model(spark, tables_dir), store.prior(cfg.as_of), cfg)
    return store.publish(fresh, cfg.as_of, _scratch(spark, job, tables_dir, "new-alerts"))


def detect_screened(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Hourly detector: screen, clean, featurize, score, append new alerts."""
    return _detect_and_publish(spark, tables_dir, "detect_screened", _cfg(spark, tables_dir, SCREENED, now))


def detect_screened_float32(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    return _detect_and_publish(spark, tables_dir, "detect_screened_float32",
                               _cfg(spark, tables_dir, SCREENED_FLOAT32, now))


def detect_full(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Unscreened detector on both exchanges, mexc preferred, appending new alerts."""
    return _detect_and_publish(spark, tables_dir, "detect_full", _cfg(spark, tables_dir, FULL, now))


def detect_lookback(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Unscreened detector over the past week only, appending new alerts."""
    return _detect_and_publish(spark, tables_dir, "detect_lookback",
                               _cfg(spark, tables_dir, FULL, now, lookback_hours=LOOKBACK_HOURS))


def detection_funnel(spark: SparkSession, tables_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Row counts per stage of both profiles."""
    model = _model(spark, tables_dir)
    prior = TB.read_stored_alerts(spark, tables_dir)
    c = _candles(spark, tables_dir)
    a = now or as_of(spark, tables_dir)
    scr = D.funnel(D.detection_stages(c, SCREENED.with_(as_of=a)), model, prior)
    full = D.funnel(D.detection_stages(c, FULL.with_(as_of=a)), model, prior)
    return scr.unionByName(full)


def alert_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_dedupe(TB.read_stored_alerts(spark, tables_dir))


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return A.alert_feed(TB.read_stored_alerts(spark, tables_dir))


def alert_feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed triples as JSON lines, written as text files in rank order, and returned."""
    lines = A.feed_json_lines(alert_feed(spark, tables_dir))
    out = os.path.join(_namespace(spark, "alert_feed_json", tables_dir), "feed")
    (lines.repartitionByRange(F.col("rank")).sortWithinPartitions("rank")
     .select("line").write.mode("overwrite").text(out))
    return lines


def alert_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_candles(TB.read_stored_alerts(spark, tables_dir), _candles(spark, tables_dir))


def replay_window(spark: SparkSession, tables_dir: str) -> tuple[_dt.datetime, _dt.datetime]:
    """Hours replayed by the backtest: the settings when given, else the last REPLAY_DAYS days of history."""
    utc = _dt.timezone.utc
    start_text = spark.conf.get(BACKTEST_START_CONF, None)
    end_text = spark.conf.get(BACKTEST_END_CONF, None)
    if end_text:
        end = _dt.datetime.fromisoformat(end_text).replace(tzinfo=utc)
    else:
        end = as_of(spark, tables_dir) - _dt.timedelta(hours=1)
    if start_text:
        start = _dt.datetime.fromisoformat(start_text).replace(tzinfo=utc)
    else:
        start = end.replace(hour=0, minute=0, second=0, microsecond=0) - _dt.timedelta(days=REPLAY_DAYS - 1)
    return start, end


def backtest_alerts(spark: SparkSession, tables_dir: str,
                    window: tuple[_dt.datetime, _dt.datetime] | None = None) -> DataFrame:
    """Replay the unscreened detector every hour of the window (UTC): when would each symbol first alert?"""
    start, end = window or replay_window(spark, tables_dir)
    return BT.backtest_alerts(_candles(spark, tables_dir), _model(spark, tables_dir), start, end, FULL)


def backtest_screened(spark: SparkSession, tables_dir: str,
                      window: tuple[_dt.datetime, _dt.datetime] | None = None) -> DataFrame:
    """Replay the screened, hourly detector every hour of the window (UTC): when would each symbol first alert?"""
    start, end = window or replay_window(spark, tables_dir)
    return BT.backtest_screened(_candles(spark, tables_dir), _pump_model(spark, tables_dir), start, end, SCREENED)


def missed_pumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every series labelled as a pump, the step of the hourly detector at which it is lost."""
    labels = TR.series_labels(TB.read_series_labels(spark, tables_dir))
    return D.missed_pumps(_candles(spark, tables_dir), labels, _pump_model(spark, tables_dir), SCREENED)


def pump_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pump in the candle history with its start, end, rise and fall."""
    return O.pump_episodes(latest_candle_versions(spark, tables_dir))


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored alert with the rise in the week before it and the change in the day after."""
    return O.alert_outcomes(TB.read_stored_alerts(spark, tables_dir), _candles(spark, tables_dir))


# ---------------------------------------------------------------- ingest

def quote_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.quote_markets(TB.read_markets(spark, tables_dir))


def backfill_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = TB.read_markets(spark, tables_dir)
    return I.backfill_targets(I.quote_markets(m), m, TB.read_stored_candles(spark, tables_dir))


def _outcomes(spark, tables_dir):
    return I.request_outcomes(TB.read_responses(spark, tables_dir))


def accepted_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.accepted_responses(_outcomes(spark, tables_dir))


def missing_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.missing_markets(_outcomes(spark, tables_dir))


def _elements(spark, tables_dir):
    r = TB.read_responses(spark, tables_dir)
    return I.accepted_elements(r, I.accepted_responses(I.request_outcomes(r)))


def candle_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return I.decode_elements(_elements(spark, tables_dir))


def candle_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.reject_elements(_elements(spark, tables_dir))


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return I.fetch_plan(TB.read_responses(spark, tables_dir))


def ingest_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = TB.read_responses(spark, tables_dir)
    outcomes = I.request_outcomes(r)
    return I.ingest_completeness(r, outcomes, I.accepted_elements(r, I.accepted_responses(outcomes)))


# ---------------------------------------------------------------- quality and monitoring

def series_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series: repeats, gaps, nulls, NaN, zero volumes and bad ranges."""
    return Q.series_quality_report(TB.read_stored_candles(spark, tables_dir))


def daily_markets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and day: rows and approximate distinct markets."""
    ensure_utc(spark)
    return Q.daily_markets_approx(TB.read_stored_candles(spark, tables_dir))


def return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate close-return percentiles per exchange (unscreened cleaned returns)."""
    return Q.return_quantiles_approx(_stages(spark, tables_dir, FULL).clean)


# ---------------------------------------------------------------- model quality

def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the stored model against hand labels."""
    labels = TR.series_labels(TB.read_series_labels(spark, tables_dir))
    return TR.evaluate(score_series(spark, tables_dir), labels)


def train_pump_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train boosted trees on labelled series; save the tree table and held-out AUC; return predictions."""
    labels = TR.series_labels(TB.read_series_labels(spark, tables_dir))
    root = _namespace(spark, "train_pump_classifier", tables_dir)
    # Training, evaluation and prediction all read the features, so they are computed once.
    features = ST.materialize(spark, features_full(spark, tables_dir), os.path.join(root, "features"))
    result = TR.train_classifier(features, labels)
    result.trees.write.mode("overwrite").parquet(os.path.join(root, "trees.parquet"))
    result.metrics.write.mode("overwrite").parquet(os.path.join(root, "metrics.parquet"))
    return ST.materialize(spark, result.predictions, os.path.join(root, "predictions"))


# ---------------------------------------------------------------- stores and ingest

def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed response: decoded candles appended per run, rejects and missing markets kept."""
    ensure_utc(spark)
    root = _namespace(spark, "ingest_responses", tables_dir)
    return PI.ingest_responses(spark, TB.read_responses(spark, tables_dir), root).decoded


def candle_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored candles into the partitioned store, append all decoded candles, read it all back."""
    ensure_utc(spark)
    root = _namespace(spark, "candle_store", tables_dir)
    store_path = os.path.join(root, "ingest", "candles")
    PI.load_into_store(TB.read_stored_candles(spark, tables_dir), store_path, "loaded")
    PI.ingest_responses(spark, TB.read_responses(spark, tables_dir), os.path.join(root, "ingest"))
    return ST.read_candle_store(spark, store_path).select("ts", "exchange", "symbol", "open", "high", "low",
                                                          "close", "volume")


def candle_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge decoded candles into the history, one version per candle hour, replacing the table atomically."""
    ensure_utc(spark)
    history = CandleHistory(spark, _namespace(spark, "candle_upsert", tables_dir))
    history.add_documents(TB.read_stored_candles(spark, tables_dir))
    history.ingest(TB.read_responses(spark, tables_dir))
    return history.rows()


def _shared_history(spark: SparkSession, tables_dir: str) -> CandleHistory:
    """The history after the dump is restored and all landed responses are in; every step may run again."""
    ensure_utc(spark)
    history = CandleHistory(spark, _namespace(spark, "history", tables_dir))
    stored = TB.read_stored_candles(spark, tables_dir)
    # The order doesn't matter to the rows.  Dump and backfills add few candles, but to all days: after the stored documents,
    # each would have every day written again.
    history.restore(stored, spark.read.parquet(TB.table_path(tables_dir, "candle_export")))
    history.ingest(TB.read_responses(spark, tables_dir))
    history.add_documents(stored)
    history.ingest(_later_responses(spark, tables_dir), feed=1)
    return history


def shared_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version of every candle hour ever stored, restored or fetched, with its source."""
    return _shared_history(spark, tables_dir).rows()


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles of every market in the shared history, with the busiest hour of each day."""
    return _shared_history(spark, tables_dir).daily.read()


def refetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch requests that would close every hole in the shared history of the markets still listed."""
    return missing_requests(quote_markets(spark, tables_dir), _shared_history(spark, tables_dir).rows())


def history_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table after screened detection on the shared history, run at the hour of its newest candle."""
    history = _shared_history(spark, tables_dir)
    newest = history.rows().agg(F.unix_seconds(F.max("ts"))).first()[0]
    alerts = ST.AlertStore(spark, TB.read_stored_alerts(spark, tables_dir), os.path.join(history.root, "alerts"))
    if newest is not None:
        history.detect(_pump_model(spark, tables_dir), alerts, _dt.datetime.fromtimestamp(newest, _dt.timezone.utc))
    return alerts.whole()


def restore_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the candle history from a partly damaged dump, adding the documents that it lacks."""
    ensure_utc(spark)
    lines = spark.read.parquet(TB.table_path(tables_dir, "candle_export"))
    return PI.restore_dump(spark, TB.read_stored_candles(spark, tables_dir), lines, _namespace(spark, "restore_export", tables_dir))


def hourly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole hourly job for the latest hourly fetch run: ingest, append, screened detection, alerts."""
    ensure_utc(spark)
    root = _namespace(spark, "hourly_run", tables_dir)
    store = ST.AlertStore(spark, TB.read_stored_alerts(spark, tables_dir), os.path.join(root, "alerts"))
    return PI.hourly_run(spark, TB.read_stored_candles(spark, tables_dir), TB.read_responses(spark, tables_dir),
                         _model(spark, tables_dir), store, os.path.join(root, "ingest"))


def _later_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, "later_responses", schemas.RESPONSES)


def alert_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table after every later hourly run, each on the candles and alerts that the runs before it appended."""
    ensure_utc(spark)
    root = _namespace(spark, "alert_store", tables_dir)
    return _hourly_runs(spark, tables_dir, _run_alerts(spark, tables_dir, root), root)


def _run_alerts(spark: SparkSession, tables_dir: str, root: str) -> ST.AlertStore:
    return ST.AlertStore(spark, TB.read_stored_alerts(spark, tables_dir), os.path.join(root, "alerts"))


def _hourly_runs(spark, tables_dir, alerts: ST.AlertStore, root: str, after=None) -> DataFrame:
    return PI.hourly_runs(spark, TB.read_stored_candles(spark, tables_dir), _later_responses(spark, tables_dir), _pump_model(spark, tables_dir),
                          alerts, os.path.join(root, "ingest"), after=after)


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert feed after each later hourly run, read from the alert table that the run has just appended to."""
    ensure_utc(spark)
    root = _namespace(spark, "live_feed", tables_dir)
    alerts = _run_alerts(spark, tables_dir, root)
    feeds = SnapshotTable(spark, os.path.join(root, "feeds"), schemas.LIVE_FEED, ["run_id"])
    _hourly_runs(spark, tables_dir, alerts, root, lambda run: feeds.replace(A.live_feed(alerts.whole(), run)))
    return feeds.read()


# ---------------------------------------------------------------- streaming

def _stream(spark, tables_dir, name, schema):
    return SJ_runner.table_stream(spark, tables_dir, name, schema)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode landed responses as a stream into the candle table (restartable from its checkpoint)."""
    ensure_utc(spark)
    root = _namespace(spark, "stream_ingest", tables_dir)
    decoded, _ = SJ.stream_ingest(spark, _stream(spark, tables_dir, "responses", schemas.RESPONSES), root)
    return decoded


def stream_missing_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets each fetch run failed to obtain, maintained from the response stream."""
    root = _namespace(spark, "stream_missing_markets", tables_dir)
    return SJ.stream_missing_markets(spark, _stream(spark, tables_dir, "responses", schemas.RESPONSES), root)


def stream_dedup_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle stream with repeated versions of a candle hour dropped (first seen kept)."""
    root = _namespace(spark, "stream_dedup_candles", tables_dir)
    return SJ.stream_dedup_candles(spark, _stream(spark, tables_dir, "candles", schemas.STORED_CANDLES), root)


def stream_pump_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump-screen candidates maintained as candles stream in."""
    root = _namespace(spark, "stream_pump_candidates", tables_dir)
    return SJ.stream_pump_candidates(spark, _stream(spark, tables_dir, "candles", schemas.STORED_CANDLES), root)


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscreened feature table kept current as candles stream in."""
    ensure_utc(spark)
    root = _namespace(spark, "stream_features", tables_dir)
    return SJ.stream_features(spark, _stream(spark, tables_dir, "candles", schemas.STORED_CANDLES), root)


def stream_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscreened positives recomputed as candles stream in."""
    ensure_utc(spark)
    root = _namespace(spark, "stream_detect", tables_dir)
    return SJ.stream_detect(spark, _stream(spark, tables_dir, "candles", schemas.STORED_CANDLES), root,
                            _model(spark, tables_dir))


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fetch request, whether its candles came in time, late or never."""
    ensure_utc(spark)
    root = _namespace(spark, "stream_run_status", tables_dir)
    return SJ.stream_run_status(spark, _stream(spark, tables_dir, "responses", schemas.RESPONSES), root)


def stream_watchlist(spark: SparkSession, tables_dir: str, window: tuple[_dt.datetime, _dt.datetime] | None = None) -> DataFrame:
    """When each series entered and left the list of those that the past week shows as pumped, within the window (UTC)."""
    start, end = window or replay_window(spark, tables_dir)
    root = _namespace(spark, "stream_watchlist", tables_dir)
    return SJ.stream_watchlist(spark, _stream(spark, tables_dir, "candles", schemas.STORED_CANDLES), root, _pump_model(spark, tables_dir),
                               start, end, LOOKBACK_HOURS)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per symbol, ever, from the stream of classifier positives."""
    ensure_utc(spark)
    root = _namespace(spark, "stream_alerts", tables_dir)
    return SJ.stream_alerts(spark, _stream(spark, tables_dir, "positives", schemas.POSITIVES),
                            TB.read_stored_alerts(spark, tables_dir), root)
