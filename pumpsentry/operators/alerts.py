"""Alert selection, de-duplication, the display feed and chart windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpsentry.config import DEFAULT_EXCHANGES, hour_floor
from pumpsentry.functions.columns import display_time


def new_alerts(flagged: DataFrame, prior_alerts: DataFrame, as_of: _dt.datetime,
               priority=DEFAULT_EXCHANGES) -> DataFrame:
    """One alert per flagged symbol that was never alerted before.

    ``prior_alerts`` needs a ``coinName`` column; a symbol counts as alerted
    whatever the exchange or time of the earlier alert.  Among exchanges the
    first in ``priority`` wins.  ``detected_at`` is ``as_of`` truncated to the
    hour.
    """
    rank = F.array_position(F.array(*[F.lit(e) for e in priority]), F.col("exchange"))
    rank = F.when(rank == 0, F.lit(len(priority) + 1)).otherwise(rank)
    known = prior_alerts.select(F.col("coinName").alias("symbol")).where(F.col("symbol").isNotNull())
    fresh = flagged.join(known, "symbol", "left_anti")
    return (fresh.groupBy("symbol")
            .agg(F.min_by(F.col("exchange"), F.struct(rank, F.col("exchange"))).alias("exchange"))
            .select(F.lit(hour_floor(as_of)).cast("timestamp").alias("detected_at"), "exchange", "symbol"))


def alert_dedupe(alerts: DataFrame) -> DataFrame:
    """One row per symbol: its earliest alert by ``(timestamp, _id)`` and the number of alerts."""
    first = F.min_by(F.struct("_id", "timestamp", "exchange"), F.struct("timestamp", "_id"))
    return (alerts.groupBy("coinName")
            .agg(first.alias("_a"), F.count(F.lit(1)).alias("n_alerts"))
            .select(F.col("coinName").alias("symbol"), F.col("_a._id").alias("alert_id"),
                    F.col("_a.timestamp").alias("first_at"), F.col("_a.exchange").alias("exchange"),
                    "n_alerts"))


def newest_first_rank(alerts: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """``rank = 1 + number of alerts with a strictly later time``.

    Counts are taken per distinct alert time first; only that small table
    (one row per run hour) is ordered as a whole, and it is joined back.
    """
    per_time = alerts.groupBy(ts_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(ts_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_time.select(ts_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return alerts.join(ranks, ts_col, "inner")


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Display rows: pair without '/', upper-case exchange, time text, title and chart ticker."""
    ranked = newest_first_rank(alerts)
    pair = F.translate(F.col("coinName"), "/", "")
    exch = F.upper(F.col("exchange"))
    detected = display_time(F.col("timestamp"))
    return (ranked.select(F.col("_id").alias("alert_id"), "rank", pair.alias("pair"), exch.alias("exchange"),
                          detected.alias("detected"))
            .withColumn("title", F.concat_ws(" - ", "pair", "exchange", "detected"))
            .withColumn("ticker", F.concat(F.col("exchange"), F.lit(":"), F.col("pair"))))


def live_feed(alerts: DataFrame, run: int) -> DataFrame:
    """The feed as it stands after ``run``, from an alert table (``run_id, detected_at, exchange, symbol``).

    ``appended_by`` is the run that wrote an alert, null for alerts from before the runs.
    """
    known = alerts.where(F.col("run_id").isNull() | (F.col("run_id") <= run))
    feed = alert_feed(known.select(F.struct("run_id", "symbol").alias("_id"), F.col("detected_at").alias("timestamp"), "exchange",
                                   F.col("symbol").alias("coinName")))
    return feed.select(F.lit(run).cast("long").alias("run_id"), F.col("alert_id.run_id").alias("appended_by"), "rank", "alert_id.symbol",
                       "pair", "exchange", "detected", "title", "ticker")


def _ascii_json(line):
    """Escape every non-ASCII UTF-16 unit as ``\\uxxxx`` (surrogate pairs stay pairs)."""
    units = F.regexp_extract_all(F.hex(F.encode(line, "UTF-16BE")), F.lit("(.{4})"), 1)
    as_text = F.transform(units, lambda u: F.when(
        F.conv(u, 16, 10).cast("int") < 128, F.chr(F.conv(u, 16, 10).cast("long"))
    ).otherwise(F.concat(F.lit("\\u"), F.lower(u))))
    return F.array_join(as_text, "")


def feed_json_lines(feed: DataFrame) -> DataFrame:
    """``rank, line``: the JSON triple ``[pair, exchange, detected]`` as the feed page embeds it.

    No spaces, non-ASCII escaped, and ``< > & '`` written as unicode escapes
    so the text is safe inside an HTML script block.
    """
    line = F.to_json(F.array("pair", "exchange", "detected"))
    line = _ascii_json(line)
    for ch, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), ("'", "\\u0027")):
        line = F.replace(line, F.lit(ch), F.lit(esc))
    return feed.select("rank", line.alias("line"))


def alert_candles(alerts: DataFrame, candles: DataFrame, before_hours: int = 168, after_hours: int = 24) -> DataFrame:
    """Candles of each alerted symbol from ``before_hours`` before to ``after_hours`` after the alert.

    A range join made an equi-join on ``(symbol, UTC day)``: each alert is
    repeated once per day its window touches (at most a handful), so a join
    key holds one symbol-day of candles, not a whole symbol, and a market
    with a huge history is split across many keys.  The exact time range is
    checked on the joined pairs.
    """
    day = F.expr("INTERVAL 1 DAY")
    a = alerts.select(F.col("_id").alias("alert_id"), F.col("timestamp").alias("alert_at"),
                      F.col("coinName").alias("_sym"))
    lo = F.col("alert_at") - F.expr(f"INTERVAL {int(before_hours)} HOURS")
    hi = F.col("alert_at") + F.expr(f"INTERVAL {int(after_hours)} HOURS")
    a = a.withColumn("_day", F.explode(F.sequence(F.date_trunc("day", lo), F.date_trunc("day", hi), day)))
    c = candles.withColumn("_cday", F.date_trunc("day", F.col("ts")))
    cond = ((c["symbol"] == a["_sym"]) & (c["_cday"] == a["_day"])
            & (c["ts"] >= lo) & (c["ts"] < hi))
    return c.join(a, cond, "inner").select("alert_id", "alert_at", "symbol", "exchange", "ts", "doc_id",
                                           "open", "high", "low", "close", "volume")
