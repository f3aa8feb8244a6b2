"""Physical plans of the detection pipeline: JVM-only, one read and one shuffle of the full candle rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pumpsentry import jobs
from pumpsentry.operators.clean import eligible_with_health
from pumpsentry.operators.features import series_stats_rows
from pumpsentry.plans import backtest as BT
from pumpsentry.plans import summaries as U
from pumpsentry.plans import windows as W
from pumpsentry.plans.history import newest_versions
from pumpsentry.sources import schemas


def _final_plan(df) -> str:
    df.collect()  # runs on the Dataset's own execution, so the adaptive plan is final
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_features_plan_stays_in_the_jvm_and_reads_candles_once(spark, data_root):
    plan = _final_plan(jobs.features_full(spark, os.path.join(data_root, "sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    full_width_scans = [line for line in plan.splitlines()
                        if "FileScan parquet" in line and "_id" in line and "candles.parquet" in line]
    assert len(full_width_scans) == 1, "the full candle rows must be read once and the shuffle reused"
    assert "ReusedExchange" in plan


def test_no_window_partitions_rows_by_whole_series(spark, data_root):
    plan = _final_plan(jobs.clean_returns_full(spark, os.path.join(data_root, "sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    whole_series = re.compile(r"\], \[exchange#\d+, symbol#\d+\], \[")
    assert not [w for w in windows if whole_series.search(w)]


@pytest.fixture
def low_skew_limits(spark):
    """No broadcasts, and limits at which the few rows of a test count as skewed."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_hot_market_is_split_over_tasks(spark, low_skew_limits):
    row = F.col("id")
    rows = spark.range(0, 60_000, 1, 8).select(
        row.cast("string").alias("doc_id"), F.when(row % 7 != 0, "mexc").otherwise("kucoin").alias("exchange"),
        F.when(row % 10 != 0, "HOT/USDT").otherwise(F.concat(F.lit("S"), row % 30)).alias("symbol"), F.rand(1).alias("volume"),
        *[F.rand(i).alias(f"r_{m}") for i, m in enumerate(("open", "high", "low", "close", "volume"))])
    assert "skew=true" in _final_plan(eligible_with_health(rows.select("doc_id", "exchange", "symbol", "volume")))
    assert "skew=true" in _final_plan(series_stats_rows(rows))


def _shuffles(df) -> int:
    """Shuffles in the plan, each counted once however often it is reused."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return len(set(re.findall(r"(?<!Reused)Exchange (?:hash|range|RoundRobin)[^\n]*?(?=, \[plan_id|\n)", re.sub(r"#\d+L?", "", text))))


@pytest.fixture
def candle_rows(spark, small):
    return jobs.candle_normalize(spark, small)


def test_statistics_of_each_time_stay_where_the_returns_were_taken(candle_rows):
    # One shuffle of the candles by day, one of the day summaries by series, and one back.
    assert _shuffles(W.time_statistics(candle_rows)) <= 3


def test_the_replay_moves_its_hours_once(candle_rows):
    # As above, and one of the hours to their series.
    assert _shuffles(BT._running(BT._hour_aggregates(BT.row_parts(candle_rows)))) <= 4


def test_a_merge_of_candles_moves_and_sorts_them_once(spark):
    merged = newest_versions(spark.createDataFrame([], schemas.HISTORY)).sortWithinPartitions("exchange", "day", "symbol", "ts")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert _shuffles(merged) == 1 and len(re.findall(r"\bSort \[", plan)) == 1


def test_summaries_are_scored_many_series_at_a_time(spark):
    plan = U.features(spark.createDataFrame([], U.SUMMARY), 1)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
