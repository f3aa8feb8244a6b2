"""Ingest and store maintenance: landed fetch responses to the candle table, merges, the hourly job.

Every write is owned by one batch (a fetch run, or a named load) and replaces
only its own partitions, so reruns and restarts after a failure neither
duplicate nor lose rows.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.config import SCREENED, DetectorConfig
from pumpsentry.functions.columns import nan_to_null
from pumpsentry.operators import ingest as I
from pumpsentry.operators import screen as S
from pumpsentry.operators.normalize import normalize_candles, stored_as_candles
from pumpsentry.operators.scoring import TreeModel
from pumpsentry.plans import detect as D
from pumpsentry.plans import store as ST
from pumpsentry.plans.snapshots import SnapshotTable
from pumpsentry.sources import schemas
from pumpsentry.sources.documents import parse_dump
from pumpsentry.sources.schemas import MEASURES


# Written layouts (the partition column ``run_id`` comes last when read back).
ELEMENTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("elem", T.ArrayType(T.DoubleType())),
    T.StructField("run_id", T.LongType()),
])
DECODED = T.StructType([f for f in schemas.DECODED_CANDLES.fields if f.name != "run_id"]
                       + [T.StructField("run_id", T.LongType())])
REJECTS = T.StructType(list(schemas.REJECTS.fields) + [T.StructField("run_id", T.LongType())])
MISSING = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("n_attempts", T.LongType()),
    T.StructField("last_error", T.StringType()),
    T.StructField("run_id", T.LongType()),
])


@dataclass
class IngestOutput:
    decoded: DataFrame
    rejects: DataFrame
    missing: DataFrame


def ingest_responses(spark: SparkSession, responses: DataFrame, root: str) -> IngestOutput:
    """Accept, decode, quarantine and append; returns the written tables, read back.

    Layout under ``root``: ``elements`` (accepted arrays, exploded, per run),
    ``decoded`` and ``rejects`` (per run), ``missing`` (per run) and the
    ``candles`` store (per exchange, date and run).
    """
    outcomes = I.request_outcomes(responses)
    runs = run_ids(responses)
    # Fix the exploded arrays once; decode, rejects and the store all read this.
    elements = _hold(spark, I.accepted_elements(responses, I.accepted_responses(outcomes)), runs, root, "elements", ELEMENTS)
    store_elements(spark, elements.where(F.col("run_id").isin(runs)), runs, root)
    decoded, rejects = stored_elements(spark, root)
    return IngestOutput(decoded=decoded, rejects=rejects,
                        missing=_hold(spark, I.missing_markets(outcomes), runs, root, "missing", MISSING))


def run_ids(responses: DataFrame) -> list[int]:
    """The fetch runs of ``responses``: one for each hour of operation."""
    return sorted(r[0] for r in responses.select("run_id").distinct().collect())


def _table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> SnapshotTable:
    return SnapshotTable(spark, os.path.join(root, name), schema, ["run_id"])


def _hold(spark: SparkSession, df: DataFrame, runs: list[int], root: str, name: str, schema: T.StructType) -> DataFrame:
    """Write what ``runs`` now give in place of what they gave before, and read the whole table back."""
    table = _table(spark, root, name, schema)
    table.replace(df, table.held(run_id=runs))
    return table.read()


def store_elements(spark: SparkSession, elements: DataFrame, runs: list[int], root: str) -> None:
    """Write the candles and rejects of accepted arrays as the whole content of ``runs`` in the tables under ``root``."""
    decoded = _hold(spark, I.decode_elements(elements), runs, root, "decoded", DECODED)
    _hold(spark, I.reject_elements(elements, "run_id"), runs, root, "rejects", REJECTS)
    batch = F.concat(F.lit("run-"), F.col("run_id").cast("string")).alias("batch")
    ST.replace_batches(spark, decoded.where(F.col("run_id").isin(runs)).select("*", batch), os.path.join(root, "candles"),
                       [f"run-{r}" for r in runs])


def stored_elements(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(decoded candles, rejects) of all runs under ``root``."""
    return (_table(spark, root, "decoded", DECODED).read().select(*schemas.DECODED_CANDLES.names),
            _table(spark, root, "rejects", REJECTS).read().select(*schemas.REJECTS.names))


def stored_for_store(stored: DataFrame) -> DataFrame:
    """The stored candle documents in store layout (NaN as null), every exchange and quote."""
    return stored.select(F.col("timestamp").alias("ts"), "exchange", F.col("coinName").alias("symbol"),
                         *[nan_to_null(m).alias(m) for m in MEASURES])


def load_into_store(stored: DataFrame, path: str, batch: str) -> None:
    """Load existing candle documents into the store as one named batch (idempotent)."""
    frame = stored_for_store(stored)
    frame = frame.withColumn("batch", F.lit(batch))
    spark = stored.sparkSession
    ST.replace_batches(spark, frame, path, [batch])


def restore_dump(spark: SparkSession, stored: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Add the documents of a dump that the history lacks; returns the whole history, ``restored`` where added.

    What was added goes to the candle store as one batch and rejected lines to a table of their own.  A second restore
    writes the same batch again, so nothing is added twice.
    """
    documents, rejects = parse_dump(lines)
    ST.materialize(spark, rejects, os.path.join(root, "rejects"))
    added = documents.join(stored.select("_id").distinct(), "_id", "left_anti").select(*schemas.STORED_CANDLES.names)
    added = ST.materialize(spark, added, os.path.join(root, "added"))
    load_into_store(added, os.path.join(root, "candles"), "restored")
    return (stored_as_candles(stored).withColumn("restored", F.lit(False))
            .unionByName(stored_as_candles(added).withColumn("restored", F.lit(True))))


def latest_hourly_run(responses: DataFrame) -> int | None:
    """The newest run that fetched single candles (an hourly run)."""
    return responses.where(F.col("n_candles") == 1).agg(F.max("run_id")).first()[0]


def run_candles_as_history(decoded: DataFrame) -> DataFrame:
    """Decoded rows in analysis form, ordered after every stored row of the same hour.

    Their ``doc_id`` starts with ``~`` (after any hexadecimal id) and then
    orders the rows by ``(request_id, pos)``.
    """
    doc = F.concat(F.lit("~"), F.lpad(F.col("request_id").cast("string"), 20, "0"), F.lit("-"),
                   F.lpad(F.col("pos").cast("string"), 10, "0"))
    return decoded.select(doc.alias("doc_id"), "ts", "exchange", "symbol", *MEASURES)


def hourly_run(spark: SparkSession, stored: DataFrame, responses: DataFrame, model: TreeModel,
               alerts: ST.AlertStore, root: str, cfg: DetectorConfig = SCREENED) -> DataFrame:
    """Ingest the latest hourly fetch run, then run screened detection over the whole history.

    The history is ``stored`` plus the candles of this run and of all earlier runs ingested under ``root``.  Returns the
    new alerts (also appended to the alert store).  The run's candles are appended to the store under the run's own
    batch, so a rerun replaces them; so are its alerts.
    """
    run = latest_hourly_run(responses)
    if run is None:
        return spark.createDataFrame([], schemas.ALERTS)
    fetched = ingest_responses(spark, responses.where(F.col("run_id") == F.lit(run)), root).decoded
    return detect_run(spark, stored, S.peak_candle(normalize_candles(stored)), fetched, run, model, alerts, root, cfg)


def detect_run(spark: SparkSession, stored: DataFrame, peaks: DataFrame, fetched: DataFrame, run: int, model: TreeModel,
               alerts: ST.AlertStore, root: str, cfg: DetectorConfig) -> DataFrame:
    """Screened detection as of ``run``, on ``stored`` and what that run and those before it ``fetched``.

    ``peaks`` are the busiest candles of ``stored``.  With them, the screen only looks at the fetched candles.  Symbols
    that have alerted before are left out from the start, as they never alert again.
    """
    as_of = _dt.datetime.fromtimestamp(int(run), tz=_dt.timezone.utc)
    new_rows = run_candles_as_history(fetched.where(F.col("run_id") <= F.lit(run)))
    new_rows = new_rows.where(F.col("exchange").isin(*cfg.exchanges) & F.col("symbol").endswith(cfg.quote_suffix))
    prior = alerts.prior(as_of)
    candidates = (S.screen(peaks.unionByName(new_rows), cfg.ratio, cfg.min_notional)
                  .join(prior.select(F.col("coinName").alias("symbol")), "symbol", "left_anti").select("exchange", "symbol"))
    scratch = os.path.join(root, "scratch", f"run-{run}-{uuid.uuid4().hex[:8]}")
    candidates = ST.materialize(spark, candidates, os.path.join(scratch, "candidates"))
    found = D.detect_candidates(normalize_candles(stored).unionByName(new_rows), candidates, model, prior, cfg.with_(as_of=as_of),
                                os.path.join(scratch, "candles"))
    return alerts.publish(found, as_of, os.path.join(scratch, "alerts"))


def hourly_runs(spark: SparkSession, stored: DataFrame, responses: DataFrame, model: TreeModel,
                alerts: ST.AlertStore, root: str, cfg: DetectorConfig = SCREENED,
                after: Callable[[int], None] | None = None) -> DataFrame:
    """Catch up on every fetch run of ``responses`` in order of time; returns the whole alert table.

    All runs are ingested at once.  Then each run in turn sees its own candles and those of the runs before it, and the
    alerts that these appended.  The loop has one step per run, that is per hour of operation; ``after`` is called with
    each run once its alerts are in the table.
    """
    peaks = ST.materialize(spark, S.peak_candle(normalize_candles(stored)), os.path.join(root, "scratch", f"peaks-{uuid.uuid4().hex[:8]}"))
    fetched = ingest_responses(spark, responses, root).decoded
    for run in run_ids(responses):
        detect_run(spark, stored, peaks, fetched, run, model, alerts, root, cfg)
        if after:
            after(run)
    return alerts.whole()
