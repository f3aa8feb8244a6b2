"""The shared candle history: one table for restore, ingest, detection and daily summaries.

It holds one version of each candle hour and remembers where that version came from, so the steps that fill it can run
in any order and any number of times.  A fetched candle beats a stored one; among fetched ones the latest run counts,
among stored ones the newest document.  Each step rewrites only the days it has candles for.  Files are sorted by
symbol and searchable for it, so reading a few markets skips most of the table.

The daily table follows the history day by day.  As it holds each day's busiest hour, the pump screen needs no candles.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpsentry.config import SCREENED, DetectorConfig
from pumpsentry.functions.columns import nan_to_null
from pumpsentry.operators import ingest as I
from pumpsentry.operators import screen as S
from pumpsentry.operators.scoring import TreeModel
from pumpsentry.plans import detect as D
from pumpsentry.plans import store as ST
from pumpsentry.plans.snapshots import SnapshotTable, bucket
from pumpsentry.sources import schemas
from pumpsentry.sources.documents import parse_dump
from pumpsentry.sources.schemas import MEASURES, SERIES_KEY

CANDLE_KEY = (*SERIES_KEY, "ts")
PIECES = 4  # tasks, and so files, over which one exchange and day is dealt
MAX_REQUEST = 480  # candles of one fetch request


def newest_versions(candles: DataFrame) -> DataFrame:
    """One version of each candle, dealt out and sorted as the history's files hold them, so rows move and are sorted once."""
    best = F.max_by(F.struct(*MEASURES, "source", "version"), "version").alias("_b")
    dealt = candles.withColumn("_piece", bucket(PIECES, "symbol")).repartition("exchange", "day", "_piece")
    return dealt.groupBy("exchange", "day", "symbol", "ts", "_piece").agg(best).select(*CANDLE_KEY, "_b.*", "day")


def daily_summary(candles: DataFrame) -> DataFrame:
    """One row per market and day: its candle, turnover, and busiest hour (the earliest of equals)."""
    def known(c: str):
        return F.when(F.col(c).isNotNull(), F.col("ts"))

    peak = F.max_by(F.struct("ts", "volume", "high", "low"),
                    F.when(F.col("volume").isNotNull(), F.struct("volume", -F.unix_micros("ts")))).alias("_p")
    return (candles.groupBy(*SERIES_KEY, "day")
            .agg(F.count(F.lit(1)).alias("n_candles"), F.min_by("open", known("open")).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", known("close")).alias("close"), F.sum("volume").alias("volume"),
                 F.sum(F.col("volume") * (F.col("high") + F.col("low")) / 2).alias("notional"), peak)
            .select(*SERIES_KEY, "day", "n_candles", *MEASURES, "notional", F.col("_p.ts").alias("peak_at"),
                    F.col("_p.volume").alias("peak_volume"), F.col("_p.high").alias("peak_high"), F.col("_p.low").alias("peak_low")))


class CandleHistory:
    """The history and its daily summary under ``root``, with the lines and arrays that could not be read beside them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.candles = SnapshotTable(spark, os.path.join(root, "candles"), schemas.HISTORY, ["exchange", "day"], ["symbol", "ts"], "symbol")
        self.daily = SnapshotTable(spark, os.path.join(root, "daily"), schemas.DAILY_CANDLES, ["exchange", "day"], ["symbol"])

    def _add(self, rows: DataFrame) -> None:
        touched = self.candles.merge(rows.withColumn("day", F.to_date("ts")), newest_versions, dealt=True)
        if touched:
            self.daily.replace(daily_summary(self.candles.read(touched)), touched)

    def add_documents(self, documents: DataFrame, source: str = "stored") -> None:
        """Add stored candle documents."""
        version = F.struct(F.lit(False).alias("fetched"), F.lit(0).cast("long").alias("run"), F.lit(0).alias("feed"),
                           F.lit(0).alias("pos"), F.col("_id").alias("id"))
        self._add(documents.select("exchange", F.col("coinName").alias("symbol"), F.col("timestamp").alias("ts"),
                                   *[nan_to_null(m).alias(m) for m in MEASURES], F.lit(source).alias("source"), version.alias("version")))

    def restore(self, stored: DataFrame, lines: DataFrame) -> None:
        """Add the documents of a dump that ``stored`` lacks; lines that hold none are kept as ``rejected_lines``."""
        documents, rejects = parse_dump(lines)
        ST.materialize(self.spark, rejects, os.path.join(self.root, "rejected_lines"))
        lacking = documents.join(stored.select("_id"), "_id", "left_anti")
        self.add_documents(ST.materialize(self.spark, lacking, os.path.join(self.root, "restored")), "restored")

    def ingest(self, responses: DataFrame, feed: int = 0) -> None:
        """Add the candles of accepted responses.  Of equal runs the higher ``feed`` counts.

        Malformed arrays are kept as ``rejected_candles``, a folder for each feed.
        """
        elements = I.accepted_elements(responses, I.accepted_responses(I.request_outcomes(responses)))
        elements = ST.materialize(self.spark, elements, os.path.join(self.root, "elements", f"feed={feed}"))
        ST.materialize(self.spark, I.reject_elements(elements, "run_id"), os.path.join(self.root, "rejected_candles", f"feed={feed}"))
        version = F.struct(F.lit(True).alias("fetched"), F.col("run_id").alias("run"), F.lit(feed).alias("feed"), "pos", F.lit("").alias("id"))
        self._add(I.decode_elements(elements).select(*CANDLE_KEY, *MEASURES, F.lit("fetched").alias("source"), version.alias("version")))

    def rows(self) -> DataFrame:
        return self.candles.read().select(*CANDLE_KEY, *MEASURES, "source")

    def candidates(self, cfg: DetectorConfig = SCREENED) -> DataFrame:
        """Series that pass the pump screen, from the daily table alone."""
        days = self.daily.read().where(F.col("exchange").isin(*cfg.exchanges) & F.col("symbol").endswith(cfg.quote_suffix))
        busiest = days.select(F.col("peak_at").alias("ts"), F.lit("").alias("doc_id"), *SERIES_KEY, F.lit(None).cast("double").alias("open"),
                              F.col("peak_high").alias("high"), F.col("peak_low").alias("low"), F.lit(None).cast("double").alias("close"),
                              F.col("peak_volume").alias("volume"))
        # Exchanges whose peaks tie to the hour rank by name, like documents elsewhere.
        return S.screen(busiest.withColumn("doc_id", F.col("exchange")), cfg.ratio, cfg.min_notional)

    def detect(self, model: TreeModel, alerts: ST.AlertStore, as_of: _dt.datetime, cfg: DetectorConfig = SCREENED) -> DataFrame:
        """New alerts of the screened detector, appended to ``alerts``; reads only the candidates' candles."""
        found = ST.materialize(self.spark, self.candidates(cfg), os.path.join(self.root, "candidates"))
        candles = self.candles.read().select(F.lit("").alias("doc_id"), *CANDLE_KEY, *MEASURES)
        new = D.detect_candidates(candles, found, model, alerts.prior(as_of), cfg.with_(as_of=as_of), os.path.join(self.root, "candidate-rows"))
        return alerts.publish(new, as_of, os.path.join(self.root, "new-alerts"))


def missing_requests(markets: DataFrame, candles: DataFrame, limit: int = MAX_REQUEST) -> DataFrame:
    """Fetch requests (``exchange, symbol, since_ms, n_candles``) for all hours without a candle since each market's first.

    Candles of 1970 are strays and don't count.  Markets without any candle are not asked for.
    """
    hours = candles.where(F.year("ts") != 1970).select(*SERIES_KEY, F.date_trunc("hour", "ts").alias("hour"))
    newest = hours.agg(F.max(F.unix_seconds("hour"))).first()[0]
    held = hours.join(markets.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi").distinct()
    hour = F.unix_seconds("hour") / 3600
    following = F.lead("hour").over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    end = F.coalesce(F.unix_seconds(following), F.lit(newest).cast("long") + 3600) / 3600
    gaps = (held.select(*SERIES_KEY, (hour + 1).cast("long").alias("first"), end.cast("long").alias("end")).where("end > first")
            .select(*SERIES_KEY, "end", F.explode(F.sequence("first", F.col("end") - 1, F.lit(limit).cast("long"))).alias("first")))
    return gaps.select(*SERIES_KEY, (F.col("first") * I.HOUR_MS).alias("since_ms"), F.least(F.lit(limit), F.col("end") - F.col("first")).cast("int").alias("n_candles"))
