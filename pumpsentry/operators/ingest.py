"""Fetch bookkeeping: markets to fetch, accepted attempts, decoding, rejects and missing markets.

A *request* is one ``(run_id, exchange, symbol)``; its attempts are its
distinct ``request_id`` rows.  Rows landed twice are exact copies, so the
acceptance aggregates read a narrow projection and never need the copies
removed; only the decoded arrays are de-duplicated, by ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.config import DEFAULT_QUOTE_SUFFIX
from pumpsentry.functions.columns import nan_to_null

REQUEST_KEY = ("run_id", "exchange", "symbol")
HOUR_MS = 3600 * 1000
# Epoch ms of the first and last moment that a timestamp can show as text.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def quote_markets(markets: DataFrame, quote_suffix: str = DEFAULT_QUOTE_SUFFIX) -> DataFrame:
    """USDT-quoted symbols of each exchange's latest listing (``exchange, symbol, base``)."""
    latest = markets.groupBy("exchange").agg(F.max("loaded_at").alias("loaded_at"))
    return (markets.join(latest, ["exchange", "loaded_at"], "left_semi")
            .where(F.col("symbol").endswith(quote_suffix))
            .groupBy("exchange", "symbol").agg(F.min("base").alias("base")))


def acceptable():
    """An attempt is acceptable without error and, when ``skip`` is set, with at least ``n_candles`` candles."""
    return F.col("error").isNull() & (~F.col("skip") | (F.size("ohlcv") >= F.col("n_candles")))


def attempt_rows(responses: DataFrame) -> DataFrame:
    """The narrow per-attempt facts the request outcome needs (no arrays, no error pages beyond one)."""
    return responses.select(*REQUEST_KEY, "request_id", "attempt", acceptable().alias("ok"),
                            F.size("ohlcv").cast("int").alias("n_rows"), "error")


def outcomes_from_attempts(attempts: DataFrame) -> DataFrame:
    """One row per request from attempt rows: accepted attempt (if any), attempt count and last error.

    Copies of an attempt (same ``request_id``) do not change any of these.
    """
    accepted = F.min_by(F.struct("request_id", "attempt", "n_rows"),
                        F.when(F.col("ok"), F.struct("attempt", "request_id")))
    return (attempts.groupBy(*REQUEST_KEY)
            .agg(accepted.alias("_acc"),
                 F.count_distinct("request_id").alias("n_attempts"),
                 F.max_by(F.col("error"), F.struct("attempt", "request_id")).alias("last_error")))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request: accepted attempt (if any), attempt count and last error."""
    return outcomes_from_attempts(attempt_rows(responses))


def accepted_responses(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("_acc").isNotNull())
            .select(*REQUEST_KEY, F.col("_acc.request_id").alias("request_id"),
                    F.col("_acc.attempt").alias("attempt"), F.col("_acc.n_rows").cast("int").alias("n_rows")))


def missing_markets(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("_acc").isNull()).select(*REQUEST_KEY, "n_attempts", "last_error")


def accepted_elements(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every element of every accepted array, once, with its 0-based position."""
    ids = accepted.select("request_id")
    picked = (responses.join(ids, "request_id", "left_semi")
              .dropDuplicates(["request_id"])
              .select("request_id", "run_id", "exchange", "symbol", "ohlcv"))
    return picked.select("request_id", "run_id", "exchange", "symbol",
                         F.posexplode("ohlcv").alias("pos", "elem"))


def _time_ms():
    """The element's time in epoch ms; null if it is missing, NaN or outside the years 1 to 9999."""
    ms = F.get(F.col("elem"), 0).try_cast("long")
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def _well_formed():
    return (F.size("elem") == 6) & _time_ms().isNotNull()


def decode_elements(elements: DataFrame) -> DataFrame:
    """Six-entry arrays with a time to candle rows; NaN measures become null."""
    e = F.col("elem")
    measures = [nan_to_null(F.get(e, i)).alias(m)
                for i, m in enumerate(("open", "high", "low", "close", "volume"), start=1)]
    return (elements.where(_well_formed())
            .select("request_id", F.col("pos").cast("int").alias("pos"), "run_id", "exchange", "symbol",
                    F.timestamp_millis(_time_ms()).alias("ts"), *measures))


def reject_elements(elements: DataFrame, *keep: str) -> DataFrame:
    """Arrays that are not six entries long, or have no usable time."""
    n = F.coalesce(F.size("elem"), F.lit(-1))
    return (elements.where(~_well_formed() | F.col("elem").isNull())
            .select("request_id", F.col("pos").cast("int").alias("pos"), n.cast("int").alias("n_elements"),
                    F.when(n != 6, F.lit("length")).otherwise(F.lit("no_time")).alias("reason"), *keep))


def fetch_plan(responses: DataFrame) -> DataFrame:
    """Per run: its start, the hour it asks for (the hour in progress) and the time strings."""
    start = F.timestamp_seconds(F.col("run_id"))
    hour = F.date_trunc("hour", start)
    return (responses.select("run_id").distinct()
            .select("run_id", start.alias("run_start"), hour.alias("run_hour"))
            .select("run_id", "run_start", "run_hour",
                    F.unix_millis(F.col("run_hour")).alias("since_ms"),
                    F.date_format("run_hour", "yyyy-MM-dd HH:00:00").alias("hour_text"),
                    F.date_format("run_start", "yyyy-MM-dd HH:mm:ss").alias("stamp_text")))


def ingest_completeness(responses: DataFrame, outcomes: DataFrame, elements: DataFrame) -> DataFrame:
    """Per run and exchange: markets requested, obtained and missed; attempts, copies, candles, rejects.

    ``elements`` is the output of ``accepted_elements``; well-formed elements
    count as candles, the others as rejects.
    """
    key = ["run_id", "exchange"]
    base = (responses.groupBy(*key)
            .agg(F.count_distinct("symbol").alias("n_requests"),
                 F.count_distinct("request_id").alias("n_attempts"),
                 F.count(F.lit(1)).alias("_rows"))
            .withColumn("n_landed_twice", F.col("_rows") - F.col("n_attempts")).drop("_rows"))
    req = (outcomes.groupBy(*key)
           .agg(F.count(F.col("_acc")).alias("n_accepted"),
                F.sum(F.when(F.col("_acc").isNull(), 1).otherwise(0)).alias("n_missing")))
    good = F.coalesce(_well_formed(), F.lit(False))
    elem = (elements.groupBy(*key)
            .agg(F.sum(F.when(good, 1).otherwise(0)).alias("n_candles"),
                 F.sum(F.when(good, 0).otherwise(1)).alias("n_rejects")))
    out = base.join(req, key, "left").join(elem, key, "left")
    counts = ("n_accepted", "n_missing", "n_candles", "n_rejects")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts}
    return out.select(*key, "n_requests", filled["n_accepted"], filled["n_missing"], "n_attempts",
                      "n_landed_twice", filled["n_candles"], filled["n_rejects"])


def backfill_targets(quote: DataFrame, markets: DataFrame, stored: DataFrame, n_candles: int = 480) -> DataFrame:
    """Listed USDT markets with no stored candles, and the backfill request for each."""
    latest = markets.groupBy("exchange").agg(F.max("loaded_at").alias("_latest"))
    have = stored.select("exchange", F.col("coinName").alias("symbol")).distinct()
    since = F.unix_millis(F.date_trunc("hour", F.col("_latest"))) - F.lit(int(n_candles) * HOUR_MS)
    return (quote.select("exchange", "symbol")
            .join(have, ["exchange", "symbol"], "left_anti")
            .join(latest, "exchange", "inner")
            .select("exchange", "symbol", since.alias("since_ms"), F.lit(int(n_candles)).alias("n_candles")))
