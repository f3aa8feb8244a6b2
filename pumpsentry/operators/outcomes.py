"""What prices did around pumps and alerts: pump episodes in the history, and the outcome of every alert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpsentry.operators.normalize import latest_versions
from pumpsentry.operators.screen import is_pump
from pumpsentry.sources.schemas import SERIES_KEY

HOUR = 3_600_000_000  # microseconds


def change(now: Column, before: Column) -> Column:
    """``now / before - 1``; null when either is null or ``before`` is 0."""
    return F.try_divide(now, before) - 1


def pump_episodes(latest: DataFrame, ratio: float = 2.0, min_notional: float = 10000.0, gap_hours: int = 24) -> DataFrame:
    """Runs of pump candles with at most ``gap_hours`` between one and the next, with the price before and after.

    ``latest`` holds one row per candle hour, so a series costs a window one row for each hour of history.
    """
    at = F.unix_micros("ts")
    series = Window.partitionBy(*SERIES_KEY).orderBy("at")
    rows = latest.withColumn("at", at).select(
        *SERIES_KEY, "ts", "at", "high", (F.col("volume") * (F.col("high") + F.col("low")) / 2).alias("notional"),
        is_pump(ratio, min_notional).alias("pump"),
        F.last("close", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("low").over(series.rangeBetween(1, gap_hours * HOUR)).alias("after"))
    pumps = rows.where("pump")
    new = F.coalesce(F.col("at") - F.lag("at").over(series) > gap_hours * HOUR, F.lit(True)).cast("int")
    episodes = (pumps.withColumn("new", new).withColumn("episode", F.sum("new").over(series)).groupBy(*SERIES_KEY, "episode")
                .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_candles"),
                     F.max("high").alias("top"), F.sum("notional").alias("notional"),
                     F.min_by("before", "at").alias("price_before"), F.max_by("after", "at").alias("low_after")))
    return episodes.drop("episode").select("*", change(F.col("top"), F.col("price_before")).alias("rise"),
                                           change(F.col("low_after"), F.col("top")).alias("fall"))


def alert_outcomes(alerts: DataFrame, candles: DataFrame, before_hours: int = 168, after_hours: int = 24) -> DataFrame:
    """How far the alerted pair had risen in the week before each alert, and what it did in the day after.

    Alerts meet candles by series and UTC day, so that no join key holds more than a day of one market.
    """
    asked = alerts.select("exchange", F.col("coinName").alias("symbol"), F.col("timestamp").alias("alert_at")).distinct()
    watched = candles.join(asked.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi").select(*candles.columns)
    first, end = (F.col("alert_at") + F.expr(f"INTERVAL {h} HOURS") for h in (-before_hours, after_hours))
    days = asked.withColumn("day", F.explode(F.sequence(F.to_date(first), F.to_date(end))))
    near = (latest_versions(watched).withColumn("day", F.to_date("ts")).join(days, [*SERIES_KEY, "day"])
            .where((F.col("ts") >= first) & (F.col("ts") < end)))
    week = F.col("ts") < F.col("alert_at")

    def known(part: Column, value: str) -> Column:
        return F.when(part & F.col(value).isNotNull(), F.col("ts"))

    found = near.groupBy(*SERIES_KEY, "alert_at").agg(
        F.count_if(week).alias("n_week"), F.count_if(~week).alias("n_day"),
        F.min_by("close", known(week, "close")).alias("first_close"), F.max_by("close", known(week, "close")).alias("last_close"),
        F.max(F.when(week, F.col("high"))).alias("top"), F.max_by("close", known(~week, "close")).alias("day_close"))
    return (alerts.select(F.col("_id").alias("alert_id"), F.col("timestamp").alias("alert_at"), "exchange", F.col("coinName").alias("symbol"))
            .join(found, [*SERIES_KEY, "alert_at"], "left")
            .select("alert_id", "alert_at", *SERIES_KEY, F.coalesce("n_week", F.lit(0)).alias("n_week"),
                    F.coalesce("n_day", F.lit(0)).alias("n_day"), "first_close", "last_close", "top", "day_close",
                    change(F.col("top"), F.col("first_close")).alias("rise"), change(F.col("last_close"), F.col("top")).alias("fallen"),
                    change(F.col("day_close"), F.col("last_close")).alias("day_change")))
