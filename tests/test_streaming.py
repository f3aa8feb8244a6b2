"""Streaming jobs: any micro-batch split, and a restart from the checkpoint, give the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pumpsentry.config import FULL
from pumpsentry.operators.normalize import normalize_candles
from pumpsentry.operators.scoring import Node, build_model, flagged, score
from pumpsentry.plans import detect as D
from pumpsentry.sources import schemas
from pumpsentry.sources.tables import read_stored_candles
from pumpsentry.streaming import jobs as SJ
from pumpsentry.streaming.runner import stream_source
from tests.helpers import assert_same_rows

CUTS = ("2026-12-05 00:00:00", "2026-12-09 00:00:00")


@pytest.fixture(scope="module")
def landing(spark, small, tmp_path_factory):
    """The candle table cut in three time slices, each written as its own file set."""
    root = tmp_path_factory.mktemp("landing")
    stored = read_stored_candles(spark, small)
    ts = F.col("timestamp")
    parts = [ts < F.lit(CUTS[0]).cast("timestamp"),
             (ts >= F.lit(CUTS[0]).cast("timestamp")) & (ts < F.lit(CUTS[1]).cast("timestamp")),
             ts >= F.lit(CUTS[1]).cast("timestamp")]
    slices = []
    for i, cond in enumerate(parts):
        path = os.path.join(str(root), f"slice{i}")
        stored.where(cond).coalesce(1).write.mode("overwrite").parquet(path)
        slices.append(path)
    return stored, slices


def _stream_folder(tmp_path, slices, upto):
    """A folder that holds the first ``upto`` slices, one Parquet file each."""
    folder = tmp_path / "in"
    folder.mkdir(exist_ok=True)
    for i, path in enumerate(slices[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet") and not (folder / f"s{i}-{name}").exists():
                os.link(os.path.join(path, name), folder / f"s{i}-{name}")
    return str(folder)


def _source(spark, folder):
    return stream_source(spark, folder, schemas.STORED_CANDLES, file_glob="*.parquet", max_files_per_trigger=1)


def test_stream_features_survive_restart(spark, landing, tmp_path):
    stored, slices = landing
    root = str(tmp_path / "job")
    folder = _stream_folder(tmp_path, slices, 2)
    SJ.stream_features(spark, _source(spark, folder), root)
    folder = _stream_folder(tmp_path, slices, 3)
    got = SJ.stream_features(spark, _source(spark, folder), root)
    want = D.detection_stages(normalize_candles(stored), FULL).features
    assert_same_rows(got.toPandas(), want.toPandas())


def test_summaries_grow_and_take_late_candles(spark, tmp_path):
    """Pieces in time order extend a summary; a late piece renews it.  Made-up candles with nulls and zeros."""
    from tests.test_windows import candles
    rows = candles(3)
    late, rest = rows[5::11], [r for i, r in enumerate(rows) if i % 11 != 5]
    rest.sort(key=lambda r: (r[1], r[0]))
    cfg, landing, root = FULL.with_(min_candles=6), str(tmp_path / "in"), str(tmp_path / "job")
    seen = []
    for piece in (rest[:25], rest[25:60], rest[60:], late):
        spark.createDataFrame(piece, schemas.STORED_CANDLES).coalesce(1).write.mode("append").parquet(landing)
        seen += piece
        got = SJ.stream_features(spark, stream_source(spark, landing, schemas.STORED_CANDLES, max_files_per_trigger=1), root, cfg)
        if len(seen) in (60, len(rest), len(rows)):
            want = D.detection_stages(spark.createDataFrame(seen, schemas.CANDLES), cfg).features
            assert want.count() > 0
            assert_same_rows(got.toPandas(), want.toPandas())


def test_stream_dedup_emits_each_key_once(spark, landing, tmp_path):
    stored, slices = landing
    root = str(tmp_path / "job")
    SJ.stream_dedup_candles(spark, _source(spark, _stream_folder(tmp_path, slices, 1)), root)
    got = SJ.stream_dedup_candles(spark, _source(spark, _stream_folder(tmp_path, slices, 3)), root)
    key = ["exchange", "coinName", "timestamp"]
    assert got.count() == got.select(*key).distinct().count() == stored.select(*key).distinct().count()
    cols = list(schemas.STORED_CANDLES.names)
    assert got.select(*cols).exceptAll(stored.select(*cols)).count() == 0   # every row is an input row, unchanged


def test_stream_detect_matches_batch(spark, landing, tmp_path):
    stored, slices = landing
    feats = D.detection_stages(normalize_candles(stored), FULL).features
    cut = sorted(r[0] for r in feats.select("mean_volume").collect())[feats.count() // 2]
    # A made-up one-split model so that some series are flagged.
    model = build_model([Node(0, 0, "mean_volume", cut, 1, 2, 1, None),
                         Node(0, 1, None, None, None, None, None, -1.0),
                         Node(0, 2, None, None, None, None, None, 1.0)])
    got = SJ.stream_detect(spark, _source(spark, _stream_folder(tmp_path, slices, 3)), str(tmp_path / "job"), model)
    want = flagged(score(feats, model))
    assert want.count() > 0
    assert_same_rows(got.toPandas(), want.toPandas())


def test_stream_pump_candidates_match_batch(spark, landing, tmp_path):
    from pumpsentry.operators.screen import screen
    stored, slices = landing
    got = SJ.stream_pump_candidates(spark, _source(spark, _stream_folder(tmp_path, slices, 3)), str(tmp_path / "job"))
    want = screen(normalize_candles(stored))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
