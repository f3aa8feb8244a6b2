"""Features of the past week at every hour, and the watchlist built on them; all candles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pumpsentry.config import FULL
from pumpsentry.operators.scoring import Node, build_model, score
from pumpsentry.plans import detect as D
from pumpsentry.plans import windows as W
from pumpsentry.sources import schemas
from pumpsentry.streaming import jobs as SJ
from pumpsentry.streaming.runner import stream_source
from tests.helpers import assert_same_rows

START = dt.datetime(2026, 12, 1)
HOURS, WEEK, LEAST = 40, 10, 6


def candles(seed=1):
    """Three series with gaps, repeats, nulls and zeros; one starts late, one is dead for most of the time."""
    rng, rows = random.Random(seed), []
    for name, first, zeros in (("A/USDT", 0, 0.2), ("B/USDT", 15, 0.1), ("DEAD/USDT", 0, 0.95)):
        for h in range(first, HOURS):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                price = [None if rng.random() < 0.1 else round(rng.choice([0.0, 1, 1, 1, 5]) * rng.random() + 0.1, 3) for _ in range(4)]
                volume = rng.choices([0.0, None, rng.random() * 100], [zeros, 0.1, 1 - zeros])[0]
                rows.append((f"{len(rows):024x}", START + dt.timedelta(hours=h), "mexc", name, *price, volume))
    return rows


def features_at(rows, hour):
    """The features as the detector finds them in the week before ``hour``."""
    cfg = FULL.with_(as_of=hour, lookback_hours=WEEK, min_candles=LEAST)
    return D.detection_stages(rows, cfg).features.withColumn("hour", F.lit(hour).cast("timestamp"))


@pytest.fixture(scope="module")
def expected(spark):
    rows = spark.createDataFrame(candles(), schemas.CANDLES)
    out = [features_at(rows, START.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)).toPandas() for h in (5, 9, 10, 17, 26, 39)]
    import pandas as pd
    return pd.concat(out)


def test_weekly_features_equal_the_detectors(spark, expected):
    rows = spark.createDataFrame(candles(), schemas.CANDLES)
    first, last = F.lit(START).cast("timestamp"), F.lit(START + dt.timedelta(hours=HOURS)).cast("timestamp")
    got = W.features_by_hour(W.time_statistics(rows).withColumns({"from_hour": first, "to_hour": last}), WEEK, LEAST)
    got = got.where(F.col("hour").isin([h.to_pydatetime() for h in expected["hour"].unique()]))
    assert len(expected) >= 8
    assert_same_rows(got.toPandas(), expected, rtol=1e-7, atol=1e-9)


def test_watchlist_after_late_candles_and_a_restart(spark, tmp_path):
    """The stream in shuffled pieces gives what all candles together give."""
    rows = candles()
    names = schemas.STORED_CANDLES.names
    late = rows[::7]
    pieces = [[r for r in rows if r not in late][:60], [r for r in rows if r not in late][60:], late]
    model = build_model([Node(0, 0, "max_close", 1.0, 1, 2, 1, None), Node(0, 1, None, None, None, None, None, -1.0),
                         Node(0, 2, None, None, None, None, None, 1.0), Node(1, 0, "max_open", 3.0, 1, 2, 1, None),
                         Node(1, 1, None, None, None, None, None, -0.5), Node(1, 2, None, None, None, None, None, 0.5)])
    cfg, end = FULL.with_(min_candles=LEAST), START + dt.timedelta(hours=HOURS + 3)
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    for piece in pieces:
        spark.createDataFrame(piece, schemas.STORED_CANDLES).select(*names).coalesce(1).write.mode("append").parquet(landing)
        source = stream_source(spark, landing, schemas.STORED_CANDLES, max_files_per_trigger=1)
        got = SJ.stream_watchlist(spark, source, root, model, START, end, WEEK, cfg)
    whole = spark.createDataFrame(rows, schemas.CANDLES)
    first, last = F.lit(START).cast("timestamp"), F.lit(end).cast("timestamp")
    features = W.features_by_hour(W.time_statistics(whole).withColumns({"from_hour": first, "to_hour": last}), WEEK, LEAST)
    hours = score(features, build_model([n for t in model.trees.values() for n in t.values()]), keep=("hour",)).where("pumped = 1").collect()
    on = {(r.symbol, r.hour): r.margin for r in hours}
    want, hour = [], dt.timedelta(hours=1)
    for (symbol, at) in sorted(on):
        if (symbol, at - hour) not in on:
            stretch = [at]
            while (symbol, stretch[-1] + hour) in on:
                stretch.append(stretch[-1] + hour)
            want.append((symbol, stretch[0], stretch[-1], max(on[symbol, h] for h in stretch)))
    assert len(want) > 2
    assert sorted((r.symbol, r.entered_at, r.last_at, r.top_margin) for r in got.collect()) == want
