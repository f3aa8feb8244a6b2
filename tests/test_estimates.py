"""Approximate reports against exact answers, and the trained classifier against held-out labels."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from pumpsentry import jobs
from pumpsentry import reference_sql as R


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("candles", "series_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantiles_lie_within_rank_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = jobs.return_quantiles_approx(spark, path).toPandas()
    values = _duck(path).execute(f"SELECT exchange, r_close FROM ({R.CLEAN_RETURNS_FULL})").df()
    assert len(got) == 5 * values.exchange.nunique()
    for row in got.itertuples():
        v = np.sort(values.loc[values.exchange == row.exchange, "r_close"].to_numpy())
        n = len(v)
        assert row.n == n
        lo_rank = np.searchsorted(v, row.value, side="left") + 1
        hi_rank = np.searchsorted(v, row.value, side="right")
        assert hi_rank >= lo_rank, "value must be one of the exchange's returns"
        slack = 0.001 * n + 1
        assert lo_rank <= row.q * n + slack and hi_rank >= row.q * n - slack, (row.exchange, row.q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_markets_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = jobs.daily_markets_approx(spark, path).toPandas()
    exact = _duck(path).execute(
        "SELECT exchange, CAST(\"timestamp\" AS DATE) AS day, count(*) AS n_rows, count(DISTINCT coinName) AS n "
        "FROM candles GROUP BY ALL").df()
    got["day"] = got["day"].astype(str)
    exact["day"] = exact["day"].astype(str)
    m = got.merge(exact, on=["exchange", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["n_rows_x"] == m["n_rows_y"]).all()
    assert (abs(m["n_markets"] - m["n"]) <= 0.05 * m["n"]).all()


def _labels(con):
    return con.execute(
        "SELECT exchange, coinName AS symbol, CASE WHEN sum(CAST(pumped = 1 AS INT)) > sum(CAST(pumped = 0 AS INT)) "
        "THEN 1 WHEN sum(CAST(pumped = 1 AS INT)) < sum(CAST(pumped = 0 AS INT)) THEN 0 END AS label "
        "FROM series_labels WHERE pumped IS NOT NULL GROUP BY ALL").df().dropna()


def test_classifier_rules_hold_out_by_symbol_and_repeat(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    first = jobs.train_pump_classifier(spark, path).toPandas()
    feats = jobs.features_full(spark, path).toPandas()
    assert sorted(zip(first.exchange, first.symbol)) == sorted(zip(feats.exchange, feats.symbol))
    assert first.probability.between(0, 1).all()
    assert ((first.probability >= 0.5).astype(int) == first.pumped).all()
    assert (first.groupby("symbol").held_out.nunique() == 1).all(), "both exchanges of a symbol on one side"
    again = jobs.train_pump_classifier(spark, path).toPandas()
    key = ["exchange", "symbol"]
    a, b = first.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_classifier_ranks_held_out_series(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    out = jobs.train_pump_classifier(spark, path).toPandas()
    m = out.merge(_labels(_duck(path)), on=["exchange", "symbol"])
    held = m[m.held_out]
    pos = held[held.label == 1].probability.to_numpy()
    neg = held[held.label == 0].probability.to_numpy()
    assert len(pos) and len(neg)
    auc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert auc >= 0.75
