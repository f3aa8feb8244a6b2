"""Alerting on real rows with a model that flags about half the series, against the reference SQL."""

from __future__ import annotations


import duckdb
import pandas as pd
import pytest

from pumpsentry import jobs
from pumpsentry import reference_sql as R
from pumpsentry.config import FULL, SCREENED
from pumpsentry.operators.scoring import Node, build_model, flagged, score
from pumpsentry.plans import detect as D
from pumpsentry.sources import tables as TB
from tests.helpers import assert_same_rows


def _split_model(features, column):
    """A one-split model at the median of ``column`` (made up for the test: flags the upper half)."""
    vals = sorted(v for v in features.toPandas()[column] if v is not None)
    cut = vals[len(vals) // 2]
    return [Node(0, 0, column, cut, 1, 2, 1, None),
            Node(0, 1, None, None, None, None, None, -1.0),
            Node(0, 2, None, None, None, None, None, 1.0)]


def _duck(folder, nodes):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("candles", "alerts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    trees = pd.DataFrame([n.__dict__ for n in nodes]).astype(
        {"tree_id": "int32", "node_id": "int32", "threshold": "float64", "leaf": "float64",
         "left_id": "Int32", "right_id": "Int32", "missing_id": "Int32"})
    con.register("trees_frame", trees)
    con.execute("CREATE VIEW trees AS SELECT * FROM trees_frame")
    return con


@pytest.mark.parametrize("profile,sql", [("full", R.NEW_ALERTS), ("screened", R.DETECT_SCREENED)])
def test_new_alerts_with_positives_match_reference_sql(spark, medium, profile, sql):
    base = FULL if profile == "full" else SCREENED
    cfg = base.with_(as_of=jobs.as_of(spark, medium))
    candles = jobs._candles(spark, medium)
    stages = D.detection_stages(candles, cfg)
    nodes = _split_model(stages.features, "max_volume")
    model = build_model(nodes)
    positives = flagged(score(stages.features, model)).toPandas()
    assert len(positives) > 0
    got = D.detect(candles, model, TB.read_stored_alerts(spark, medium), cfg).toPandas()
    want = _duck(medium, nodes).execute(sql).df()
    assert_same_rows(got, want)
    if profile == "full":
        # Both exchanges flagged for some symbol, and some flagged symbols already alerted, or the rules are idle.
        both = positives.groupby("symbol").exchange.nunique()
        known = set(_duck(medium, nodes).execute("SELECT coinName FROM alerts").df().coinName)
        assert (both > 1).any() or set(positives.symbol) & known
        assert not set(got.symbol) & known


def test_hourly_run_with_positives_matches_reference_sql(spark, medium, tmp_path):
    from pumpsentry.plans import ingest as PI
    from pumpsentry.plans import store as ST

    stages = D.detection_stages(jobs._candles(spark, medium), SCREENED.with_(as_of=jobs.as_of(spark, medium)))
    nodes = _split_model(stages.features, "max_volume")
    model = build_model(nodes)
    stored, responses = TB.read_stored_candles(spark, medium), TB.read_responses(spark, medium)
    store = ST.AlertStore(spark, TB.read_stored_alerts(spark, medium), str(tmp_path / "alerts"))
    got = PI.hourly_run(spark, stored, responses, model, store, str(tmp_path / "run")).toPandas()
    con = _duck(medium, nodes)
    con.execute(f"CREATE VIEW responses AS SELECT * FROM read_parquet('{medium}/responses.parquet')")
    want = con.execute(R.HOURLY_RUN).df()
    assert len(want) > 0
    assert_same_rows(got, want)
    # A rerun of the same run finds the same alerts and leaves one copy of them in the store.
    again = PI.hourly_run(spark, stored, responses, model, store, str(tmp_path / "run")).toPandas()
    assert_same_rows(again, want)
    assert store.appended().count() == len(want)
