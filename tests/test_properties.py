"""Properties of the cleaning and feature pipeline on the stored tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pumpsentry import jobs
from pumpsentry.config import FULL
from pumpsentry.operators import clean as C
from pumpsentry.plans import detect as D
from pumpsentry.sources.schemas import FEATURE_COLUMNS


def _features(candles, as_of):
    pdf = D.detection_stages(candles, FULL.with_(as_of=as_of)).features.toPandas()
    return pdf.sort_values(["exchange", "symbol"]).reset_index(drop=True)


def test_price_returns_do_not_depend_on_the_price_unit(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    candles = jobs._candles(spark, path)
    scaled = candles.select(*[(F.col(c) * F.lit(1000.0)).alias(c) if c in ("open", "high", "low", "close")
                              else F.col(c) for c in candles.columns])
    cols = ["doc_id", "r_open", "r_high", "r_low", "r_close", "r_volume"]
    a = C.returns(candles).select(*cols).toPandas().sort_values("doc_id").reset_index(drop=True)
    b = C.returns(scaled).select(*cols).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert list(a.doc_id) == list(b.doc_id)
    for c in cols[1:]:
        assert np.allclose(a[c].to_numpy(float), b[c].to_numpy(float), rtol=1e-9, atol=1e-12, equal_nan=True), c


def test_features_do_not_depend_on_partitioning_or_order(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    as_of = jobs.as_of(spark, path)
    candles = jobs._candles(spark, path)
    shuffled = candles.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a, b = _features(candles, as_of), _features(shuffled, as_of)
    assert list(zip(a.exchange, a.symbol)) == list(zip(b.exchange, b.symbol))
    assert np.allclose(a[list(FEATURE_COLUMNS)].to_numpy(float), b[list(FEATURE_COLUMNS)].to_numpy(float),
                       rtol=1e-9, atol=1e-12, equal_nan=True)


def test_feature_statistics_are_ordered(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    feats = _features(jobs._candles(spark, path), jobs.as_of(spark, path))
    assert len(feats) > 0
    for m in ("close", "open", "high", "low", "volume"):
        lo, mean, hi, std = (feats[f"{s}_{m}"].to_numpy(float) for s in ("min", "mean", "max", "std"))
        slack = 1e-12 * np.maximum(1.0, np.abs(mean))
        assert (lo <= mean + slack).all() and (mean <= hi + slack).all(), m
        assert (std >= 0).all(), m
