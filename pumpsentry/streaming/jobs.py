"""Streaming jobs: incremental ingest, de-duplication, screen, features and detection.

Each function wires a file stream to ``foreachBatch`` handlers built from the
batch operators, so the streaming and batch answers come from the same code.
After the stream has consumed everything, the returned DataFrame is the
job's current result, read from its written state.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.config import DEFAULT_EXCHANGES, FULL, DetectorConfig
from pumpsentry.operators import ingest as I
from pumpsentry.operators import screen as S
from pumpsentry.operators.normalize import normalize_candles
from pumpsentry.operators.scoring import TreeModel, flagged, score
from pumpsentry.plans import ingest as PI
from pumpsentry.plans import store as ST
from pumpsentry.plans import summaries as U
from pumpsentry.plans import windows as W
from pumpsentry.plans.snapshots import SnapshotTable, bucket, read_text, replace_text
from pumpsentry.sources import schemas
from pumpsentry.sources.schemas import MEASURES, SERIES_KEY
from pumpsentry.streaming.runner import BatchTable, KeyedState, run_until_caught_up

_ATTEMPTS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("ok", T.BooleanType()),
    T.StructField("n_rows", T.IntegerType()), T.StructField("error", T.StringType()),
])
_ALERTS = T.StructType([T.StructField("detected_at", T.TimestampType()), T.StructField("exchange", T.StringType()),
                        T.StructField("symbol", T.StringType())])


# ---------------------------------------------------------------- ingest

def stream_ingest(spark: SparkSession, source: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode landed responses as they arrive; returns (decoded candles, rejects).

    The arrays of acceptable attempts are kept by batch.  After each batch,
    the runs it touched are decided anew from all attempts so far, and their
    candles and rejects replace what the runs had in the tables before.  So
    the tables hold each request's accepted attempt only, also when an earlier
    attempt lands late.
    """
    attempts = BatchTable(spark, os.path.join(root, "attempts"), _ATTEMPTS)
    landed = BatchTable(spark, os.path.join(root, "elements"), PI.ELEMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts.write(batch_id, I.attempt_rows(batch))
        arrays = batch.where(I.acceptable()).dropDuplicates(["request_id"])
        landed.write(batch_id, arrays.select("request_id", "run_id", "exchange", "symbol",
                                             F.posexplode("ohlcv").alias("pos", "elem")))
        runs = PI.run_ids(batch)
        history = attempts.read(upto=batch_id).where(F.col("run_id").isin(runs))
        accepted = I.accepted_responses(I.outcomes_from_attempts(history)).select("request_id")
        elements = (landed.read(upto=batch_id).where(F.col("run_id").isin(runs)).join(accepted, "request_id", "left_semi")
                    .dropDuplicates(["request_id", "pos"]))  # an attempt may land again in a later batch
        PI.store_elements(spark, elements, runs, root)

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return PI.stored_elements(spark, root)


def stream_missing_markets(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Markets each run failed to obtain, kept current as attempts (possibly late) land."""
    attempts = BatchTable(spark, os.path.join(root, "attempts"), _ATTEMPTS)
    missing_schema = T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()), T.StructField("n_attempts", T.LongType()),
        T.StructField("last_error", T.StringType())])
    state = KeyedState(spark, os.path.join(root, "missing"), I.REQUEST_KEY, missing_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempts.write(batch_id, I.attempt_rows(batch))
        touched = batch.select(*I.REQUEST_KEY).distinct()
        history = attempts.read(upto=batch_id).join(touched, list(I.REQUEST_KEY), "left_semi")
        now_missing = I.missing_markets(I.outcomes_from_attempts(history))
        state.upsert(batch_id, now_missing, touched)

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return state.current()


RUN_SECONDS = 3600  # a run closes when the next hour's run is due


def stream_run_status(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Whether each request's candles came before its run closed (``in_time``), after (``late``) or not yet (``missing``).

    All that counts of a request's attempts is when the first acceptable one landed, so no attempts are kept.  Requests
    wait under ``open`` until an attempt has landed that is newer than the end of their run.  Then the run moves to
    ``closed``, by day, where its requests without candles are the report of missing markets.  A success that turns up
    afterwards corrects its day there.  So ``open`` holds the runs of the last hours only, however many there were.
    """
    opened = SnapshotTable(spark, os.path.join(root, "open"), schemas.OPEN_REQUESTS, ["run_id"])
    closed = SnapshotTable(spark, os.path.join(root, "closed"), schemas.CLOSED_REQUESTS, ["day"], I.REQUEST_KEY)
    clock = os.path.join(root, "clock")

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy([c for c in rows.columns if c != "obtained_at"]).agg(F.min("obtained_at").alias("obtained_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = max(batch.agg(F.unix_seconds(F.max("landed_at"))).first()[0] or 0, int(read_text(spark, clock) or 0))
        opened.merge(batch.select(*I.REQUEST_KEY, F.when(I.acceptable(), F.col("landed_at")).alias("obtained_at")), earliest)
        due = [run for run in opened.held() if int(run[0]) + RUN_SECONDS <= newest]
        if due:  # every step gives the same again if a failure repeats it
            closed.merge(opened.read(due).withColumn("day", F.to_date(F.timestamp_seconds("run_id"))), earliest)
            opened.replace(spark.createDataFrame([], schemas.OPEN_REQUESTS), due)
        replace_text(spark, clock, str(newest))

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    rows = closed.read().drop("day").unionByName(opened.read())
    in_time = F.col("obtained_at") < F.timestamp_seconds(F.col("run_id") + RUN_SECONDS)
    status = F.when(F.col("obtained_at").isNull(), "missing").when(in_time, "in_time").otherwise("late")
    # A late landing may have opened a closed run again.
    return earliest(rows).select(*schemas.OPEN_REQUESTS.names, status.alias("status"))


def stream_alerts(spark: SparkSession, source: DataFrame, prior: DataFrame, root: str,
                  exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """Alert each flagged symbol once, ever, as positives (``run_at, exchange, coinName``) arrive.

    The alert table itself is the memory of alerted symbols, so nothing
    expires.  A symbol alerts for its earliest run; if both exchanges flag it
    in that run, the first of ``exchanges`` is named.
    """
    alerts = BatchTable(spark, os.path.join(root, "alerts"), _ALERTS)
    rank = F.array_position(F.array(*[F.lit(x) for x in exchanges]), F.col("exchange"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("run_at", rank.alias("rank"), "exchange")).alias("first")
        found = batch.where(F.col("exchange").isin(*exchanges)).groupBy(F.col("coinName").alias("symbol")).agg(first)
        known = prior.select(F.col("coinName").alias("symbol")).union(alerts.read(before=batch_id).select("symbol"))
        alerts.write(batch_id, found.join(known, "symbol", "left_anti").select(
            F.date_trunc("hour", "first.run_at").alias("detected_at"), "first.exchange", "symbol"))

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return alerts.read().select(*_ALERTS.names)


# ---------------------------------------------------------------- candles

def stream_dedup_candles(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """One stored row per (exchange, coinName, timestamp), emitted once, via streaming de-duplication.

    The seen keys live in the query's state store (kept in the checkpoint);
    the Parquet file sink commits each batch exactly once.
    """
    out = os.path.join(root, "out")
    q = (source.dropDuplicates(["exchange", "coinName", "timestamp"])
         .writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(schemas.STORED_CANDLES).parquet(out)


_PEAK = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("exchange", T.StringType()),
                      T.StructField("ts", T.TimestampType()), T.StructField("doc_id", T.StringType()),
                      *[T.StructField(m, T.DoubleType()) for m in MEASURES]])


def stream_pump_candidates(spark: SparkSession, source: DataFrame, root: str,
                           cfg: DetectorConfig = FULL) -> DataFrame:
    """Current peak candle per symbol, merged batch by batch; candidates are screened from it.

    The peak is an associative maximum, so each batch only merges its own
    peaks with the stored peaks of the same symbols.
    """
    peaks = KeyedState(spark, os.path.join(root, "peaks"), ["symbol"], _PEAK)

    def handle(batch: DataFrame, batch_id: int) -> None:
        candles = normalize_candles(batch, cfg.exchanges, cfg.quote_suffix)
        new_peaks = S.peak_candle(candles)
        old = peaks.current(before=batch_id).join(new_peaks.select("symbol"), "symbol", "left_semi")
        merged = S.peak_candle(old.unionByName(new_peaks))
        peaks.upsert(batch_id, merged, new_peaks.select("symbol"))

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return S.pump_candidates(S.peak_metrics(peaks.current(), cfg.ratio), cfg.min_notional)


def _series_summaries(spark: SparkSession, source: DataFrame, root: str, cfg: DetectorConfig) -> DataFrame:
    """One summary for each series, kept current as candles stream in (see ``plans.summaries``).

    New candles are added to the summaries of their series without reading older candles.  Only a series with a candle
    that belongs before its latest one is summarised anew from its history.  Summaries lie in buckets, and a batch
    rewrites those that it touches.
    """
    history = BatchTable(spark, os.path.join(root, "history"), schemas.CANDLES)
    table = SnapshotTable(spark, os.path.join(root, "summaries"), U.SUMMARY, ["bucket"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = normalize_candles(batch, cfg.exchanges, cfg.quote_suffix)
        history.write(batch_id, new)
        new = history.read(upto=batch_id).where(F.col("batch_id") == batch_id).select(*schemas.CANDLES.names)
        touched = table.touched(new.select(bucket(SUMMARY_BUCKETS, *SERIES_KEY).alias("bucket")))
        known = table.read(touched)
        if not touched or not known.where(F.col("batch") >= batch_id).isEmpty():
            return  # the batch was added before a failure
        keys = list(SERIES_KEY)
        first = new.groupBy(*keys).agg(F.min(F.struct("ts", "doc_id")).alias("first"))
        first = first.join(known.select(*keys, "last"), keys, "left")
        first = ST.materialize(spark, first.select(*keys, F.coalesce(F.col("first") <= F.struct("last.ts", "last.doc_id"), F.lit(False)).alias("late")),
                               os.path.join(root, "touched"))
        late, on_time = first.where("late").select(*keys), first.where("NOT late").select(*keys)
        more = U.extended(known.join(on_time, keys, "left_semi"), new.join(on_time, keys, "left_semi"))
        if not late.isEmpty():
            whole = history.read(upto=batch_id).select(*schemas.CANDLES.names).join(late, keys, "left_semi")
            more = more.unionByName(U.extended(known.limit(0), whole))
        more = more.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("bucket", bucket(SUMMARY_BUCKETS, *keys))
        table.replace(known.join(first, keys, "left_anti").select(*U.SUMMARY.names).unionByName(more.select(*U.SUMMARY.names)))

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return table.read()


SUMMARY_BUCKETS = 16


def stream_features(spark: SparkSession, source: DataFrame, root: str, cfg: DetectorConfig = FULL) -> DataFrame:
    """Unscreened-profile features of every series, from its whole history."""
    return U.features(_series_summaries(spark, source, root, cfg), cfg.min_candles)


def stream_detect(spark: SparkSession, source: DataFrame, root: str, model: TreeModel,
                  cfg: DetectorConfig = FULL) -> DataFrame:
    """Positives (exchange, symbol, margin) over each series' whole history."""
    return flagged(score(stream_features(spark, source, root, cfg), model))


def stream_watchlist(spark: SparkSession, source: DataFrame, root: str, model: TreeModel, start: _dt.datetime | None = None,
                     end: _dt.datetime | None = None, hours: int = 168, cfg: DetectorConfig = FULL) -> DataFrame:
    """Series that the past ``hours`` of candles show as pumped, at every full hour from ``start`` to ``end``.

    A candle matters to the hours whose past week holds it.  So a batch reads, of the series it touches, only the candles
    within a week of its own, be they new or late, and replaces what the list says about these hours.  Candles are kept
    by day, and days that no late candle can reach any more may be deleted.  Returns each unbroken stretch on the list.
    """
    days = SnapshotTable(spark, os.path.join(root, "candles"), schemas.CANDLES_BY_DAY, ["day", "batch"])
    listed = SnapshotTable(spark, os.path.join(root, "listed"), schemas.LISTED_HOURS, ["day"])
    week = F.expr(f"INTERVAL {hours} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = normalize_candles(batch, cfg.exchanges, cfg.quote_suffix)
        days.replace(new.withColumn("day", F.to_date("ts")).withColumn("batch", F.lit(batch_id)), days.held(batch=[batch_id]))
        first, last = W.hours_within(F.min("ts"), F.max("ts") + week, start, end)
        spans = new.groupBy(*SERIES_KEY).agg(first.alias("from_hour"), last.alias("to_hour")).where("from_hour <= to_hour")
        spans = ST.materialize(spark, spans, os.path.join(root, "spans"))
        reach = (F.min("from_hour") - week, F.min("from_hour"), F.max("to_hour"))
        oldest, first_day, last_day = spans.agg(*[F.to_date(c).cast("string") for c in reach]).first()
        if oldest is None:
            return
        near = days.read([p for p in days.held() if oldest <= p[0] <= last_day and int(p[1]) <= batch_id])
        near = near.join(spans, list(SERIES_KEY)).where((F.col("ts") >= F.col("from_hour") - week) & (F.col("ts") <= F.col("to_hour")))
        near = ST.materialize(spark, near.select(*schemas.CANDLES.names), os.path.join(root, "near"))
        # Every series here has its span.  An inner join would filter the candles for one of their two uses, and so shuffle them twice.
        features = W.features_by_hour(W.time_statistics(near).join(spans, list(SERIES_KEY), "left"), hours, cfg.min_candles)
        found = score(features, model, keep=("hour",)).where("pumped = 1").select(*SERIES_KEY, "hour", "margin", F.to_date("hour").alias("day"))
        stale = [d for d in listed.held() if first_day <= d[0] <= last_day]
        old = listed.read(stale).join(spans, list(SERIES_KEY), "left").where("from_hour IS NULL OR hour < from_hour OR hour > to_hour")
        listed.replace(old.select(*schemas.LISTED_HOURS.names).unionByName(found), stale)

    run_until_caught_up(source, handle, os.path.join(root, "checkpoint"))
    return stretches(listed.read())


def stretches(listed: DataFrame) -> DataFrame:
    """``exchange, symbol, entered_at, last_at, top_margin`` of each run of consecutive hours on the list."""
    nth = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    runs = listed.withColumn("run", F.unix_seconds("hour") / 3600 - nth)
    return (runs.groupBy(*SERIES_KEY, "run").agg(F.min("hour").alias("entered_at"), F.max("hour").alias("last_at"), F.max("margin").alias("top_margin"))
            .drop("run"))
