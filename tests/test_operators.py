"""Operators on small hand-built rows, including the awkward cases (ties, NaN, zeros, nulls, copies)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pumpsentry.config import utc
from pumpsentry.functions.columns import display_time
from pumpsentry.operators import alerts as A
from pumpsentry.operators import clean as C
from pumpsentry.operators import ingest as I
from pumpsentry.operators import screen as S
from pumpsentry.operators.normalize import latest_versions, normalize_candles
from pumpsentry.operators.scoring import ModelError, Node, build_model, score
from pumpsentry.operators.series import previous_values
from pumpsentry.sources import schemas

NAN = float("nan")
T0 = dt.datetime(2026, 12, 1, 0, 0)


def _h(i):
    return T0 + dt.timedelta(hours=i)


def _stored(spark, rows):
    return spark.createDataFrame(rows, schemas.STORED_CANDLES)


def _candles(spark, rows):
    return spark.createDataFrame(rows, schemas.CANDLES)


def test_normalize_filters_renames_and_nulls_nan(spark):
    rows = [
        ("a1", _h(0), "mexc", "AAA/USDT", 1.0, 2.0, 0.5, NAN, 10.0),
        ("a2", _h(0), "kucoin", "AAA/USDT", 1.0, 2.0, 0.5, 1.5, None),
        ("a3", _h(0), "binance", "AAA/USDT", 1.0, 2.0, 0.5, 1.5, 3.0),   # exchange not scored
        ("a4", _h(0), "mexc", "AAA/usdt", 1.0, 2.0, 0.5, 1.5, 3.0),      # suffix is case-sensitive
        ("a5", _h(0), "mexc", "AAA/USDT ", 1.0, 2.0, 0.5, 1.5, 3.0),     # no trimming
    ]
    out = {r.doc_id: r for r in normalize_candles(_stored(spark, rows)).collect()}
    assert set(out) == {"a1", "a2"}
    assert out["a1"].close is None and out["a1"].symbol == "AAA/USDT" and out["a1"].ts == _h(0)
    assert out["a2"].volume is None


def test_peak_candle_ties_and_nulls(spark):
    rows = [
        ("d2", _h(1), "mexc", "X/USDT", 1.0, 4.0, 1.0, 2.0, 50.0),
        ("d1", _h(1), "kucoin", "X/USDT", 1.0, 3.0, 1.0, 2.0, 50.0),    # same volume and ts: smaller doc_id
        ("d0", _h(2), "mexc", "X/USDT", 1.0, 9.0, 1.0, 2.0, 50.0),      # same volume, later
        ("d9", _h(0), "mexc", "X/USDT", 1.0, 9.0, 1.0, 2.0, None),      # null volume ignored
        ("z1", _h(0), "mexc", "Z/USDT", 1.0, 9.0, 1.0, 2.0, -0.0),
        ("z0", _h(0), "mexc", "Z/USDT", 1.0, 9.0, 1.0, 2.0, 0.0),       # signed zeros tie
    ]
    peaks = {r.symbol: r for r in S.peak_candle(_candles(spark, rows)).collect()}
    assert peaks["X/USDT"].doc_id == "d1" and peaks["X/USDT"].exchange == "kucoin"
    assert peaks["Z/USDT"].doc_id == "z0"


def test_screen_thresholds(spark):
    rows = [
        ("p1", _h(0), "mexc", "EDGE/USDT", 1.0, 2.0, 1.0, 1.5, 10000.0 / 1.5 + 1.0),  # high == 2 * low passes
        ("p2", _h(0), "mexc", "FLAT/USDT", 1.0, 1.9, 1.0, 1.5, 1e9),                  # not wide
        ("p3", _h(0), "mexc", "THIN/USDT", 1.0, 2.0, 1.0, 1.5, 10000.0 / 1.5),        # notional not above 10,000
    ]
    got = {r.symbol for r in S.screen(_candles(spark, rows)).collect()}
    assert got == {"EDGE/USDT"}


def _series(spark, values, symbol="S/USDT", exchange="mexc"):
    rows = [(f"{i:08x}{symbol}", _h(i), exchange, symbol, v, v, v, v, v) for i, v in enumerate(values)]
    return _candles(spark, rows)


def test_strict_returns_nulls_and_zero_previous(spark):
    df = _series(spark, [1.0, 2.0, 0.0, 4.0, None, 5.0])
    got = [r.r_close for r in C.returns(df, fill=False).orderBy("ts").collect()]
    assert got[0] is None
    assert got[1] == pytest.approx(1.0)
    assert got[2] == pytest.approx(-1.0)
    assert got[3] is None            # previous is 0
    assert got[4] is None and got[5] is None


def test_forward_filled_returns(spark):
    df = _series(spark, [None, 2.0, None, None, 3.0])
    got = [r.r_close for r in C.returns(df, fill=True).orderBy("ts").collect()]
    assert got[0] is None and got[1] is None     # leading null stays null
    assert got[2] == pytest.approx(0.0) and got[3] == pytest.approx(0.0)
    assert got[4] == pytest.approx(0.5)


def test_previous_values_match_plain_window_across_segments(spark):
    # Many versions of the same candle hour with doc ids spread over several segments.
    rows = []
    for h in range(6):
        for k in range(5):
            doc = f"{(h * 7 + k * 13) % 50:08x}{k:04d}"
            rows.append((doc, _h(h), "mexc", "SEG/USDT", float(h * 10 + k), 1.0, 1.0, None if k == 2 else float(k), 1.0))
    df = _candles(spark, rows)
    got = previous_values(df, ["open", "close"], fill=True).select("doc_id", "close", "_p_open", "_p_close")
    w = Window.partitionBy("exchange", "symbol").orderBy("ts", "doc_id")
    filled = df.select("doc_id", "ts", "exchange", "symbol", "open",
                       F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("close"))
    want = filled.select("doc_id", "close", F.lag("open").over(w).alias("_p_open"),
                         F.lag("close").over(w).alias("_p_close"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("fill", [False, True])
def test_previous_values_match_plain_window_random(spark, fill):
    # Two series; hours with many insertion seconds, whole segments and hours of nulls,
    # and one hour with no rows at all.
    import random
    rnd = random.Random(7)
    rows = []
    for sym in ("HOT/USDT", "COLD/USDT"):
        for h in (0, 1, 2, 4, 5):
            for k in range(rnd.randint(1, 12)):
                sec = rnd.randint(0, 6)
                doc = f"{1000 + h * 10 + sec:08x}{k:04x}{rnd.randint(0, 99):04d}"
                null_hour = sym == "HOT/USDT" and h == 2
                val = None if null_hour or rnd.random() < 0.3 else float(rnd.randint(1, 9))
                rows.append((doc, _h(h), "mexc", sym, val, 1.0, 1.0, val, 1.0))
    df = _candles(spark, rows)
    got = previous_values(df, ["open", "close"], fill=fill).select("doc_id", "open", "close", "_p_open", "_p_close")
    w = Window.partitionBy("exchange", "symbol").orderBy("ts", "doc_id")
    base = df
    if fill:
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        base = df.select("doc_id", "ts", "exchange", "symbol",
                         *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("open", "close")])
    want = base.select("doc_id", "open", "close", F.lag("open").over(w).alias("_p_open"),
                       F.lag("close").over(w).alias("_p_close"))
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_eligibility_and_imputation(spark):
    alive = _series(spark, [0.0, 2.0, 4.0], symbol="LIVE/USDT")
    dead = _series(spark, [0.0, None, 0.0], symbol="DEAD/USDT")
    df = alive.unionByName(dead)
    excl = {(r.symbol, r.dead, r.short) for r in C.excluded_series(df, min_candles=3).collect()}
    assert excl == {("DEAD/USDT", True, False)}
    short = {r.symbol for r in C.short_series(df, min_candles=4).collect()}
    assert short == {"LIVE/USDT", "DEAD/USDT"}
    imputed = C.impute_volume_mean(C.eligible_with_health(df, min_candles=3)).orderBy("ts").collect()
    assert [r.volume for r in imputed] == [3.0, 2.0, 4.0]
    masked = C.mask_zero_volume(alive).orderBy("ts").collect()
    assert masked[0].volume is None and masked[1].volume == 2.0


def test_latest_versions_keeps_greatest_doc_id(spark):
    rows = [("0001", _h(0), "mexc", "V/USDT", 1.0, 1.0, 1.0, 1.0, 1.0),
            ("0003", _h(0), "mexc", "V/USDT", 3.0, 3.0, 3.0, 3.0, 3.0),
            ("0002", _h(0), "mexc", "V/USDT", 2.0, 2.0, 2.0, 2.0, 2.0),
            ("0004", _h(1), "mexc", "V/USDT", 4.0, 4.0, 4.0, 4.0, 4.0)]
    got = sorted((r.doc_id, r.open) for r in latest_versions(_candles(spark, rows)).collect())
    assert got == [("0003", 3.0), ("0004", 4.0)]


def _tiny_model(threshold=0.0):
    nodes = [Node(0, 0, "mean_close", threshold, 1, 2, 3, None), Node(0, 1, None, None, None, None, None, -1.0),
             Node(0, 2, None, None, None, None, None, 1.0), Node(0, 3, None, None, None, None, None, 0.25),
             Node(1, 0, None, None, None, None, None, 0.5)]
    return build_model(nodes)


def test_tree_scoring_of_nulls_and_thresholds(spark):
    feats = spark.createDataFrame(
        [("mexc", "UP/USDT", 0.5), ("mexc", "DOWN/USDT", -0.5), ("mexc", "EDGE/USDT", 0.0), ("mexc", "NONE/USDT", None)],
        "exchange string, symbol string, mean_close double")
    for c in schemas.FEATURE_COLUMNS:
        if c != "mean_close":
            feats = feats.withColumn(c, F.lit(1.0))
    model = _tiny_model()
    a = {r.symbol: (r.margin, r.pumped) for r in score(feats, model).collect()}
    assert a == {"UP/USDT": (1.5, 1), "DOWN/USDT": (-0.5, 0), "EDGE/USDT": (1.5, 1), "NONE/USDT": (0.75, 1)}


def test_model_validation_fails_on_bad_tables():
    with pytest.raises(ModelError):
        build_model([Node(0, 0, "mean_close", 0.0, 1, 2, 7, None), Node(0, 1, None, None, None, None, None, 1.0),
                     Node(0, 2, None, None, None, None, None, 1.0)])
    with pytest.raises(ModelError):
        build_model([Node(0, 0, "no_such_feature", 0.0, 1, 1, 1, None), Node(0, 1, None, None, None, None, None, 1.0)])
    with pytest.raises(ModelError):
        build_model([Node(0, 0, "mean_close", 0.0, 1, None, 1, None), Node(0, 1, "mean_close", 0.0, 0, None, None, None)])


def test_trees_that_meet_a_null_add_nothing(spark):
    """Made-up trees, one for each null that a walk can meet, beside one whole tree of margin 1."""
    feats = spark.createDataFrame([("mexc", "LOW/USDT", -1.0), ("mexc", "HIGH/USDT", 1.0), ("mexc", "NONE/USDT", None)],
                                  "exchange string, symbol string, mean_close double")
    for c in schemas.FEATURE_COLUMNS:
        if c != "mean_close":
            feats = feats.withColumn(c, F.lit(1.0))

    def margins(*nodes):
        rows = score(feats, build_model([Node(9, 0, None, None, None, None, None, 1.0), *nodes])).collect()
        return [{r.symbol: r.margin for r in rows}[s] for s in ("LOW/USDT", "HIGH/USDT", "NONE/USDT")]

    leaf = Node(0, 1, None, None, None, None, None, 10.0)
    assert margins(Node(0, 0, "mean_close", 0.0, None, 1, 1, None), leaf) == [1.0, 11.0, 11.0]
    assert margins(Node(0, 0, "mean_close", 0.0, 1, None, 1, None), leaf) == [11.0, 1.0, 11.0]
    assert margins(Node(0, 0, "mean_close", 0.0, 1, 1, None, None), leaf) == [11.0, 11.0, 1.0]
    assert margins(Node(0, 0, "mean_close", None, 1, 1, 1, None), leaf) == [1.0, 1.0, 11.0]
    assert margins(Node(0, 0, None, 0.0, 1, 1, 1, None), leaf) == [1.0, 1.0, 1.0]
    assert margins(leaf) == [1.0, 1.0, 1.0]  # no root


def test_new_alerts_prefers_mexc_and_skips_known(spark):
    flagged = spark.createDataFrame([("kucoin", "A/USDT", 1.0), ("mexc", "A/USDT", 2.0), ("kucoin", "B/USDT", 1.0),
                                     ("mexc", "OLD/USDT", 1.0)], "exchange string, symbol string, margin double")
    prior = spark.createDataFrame([("x", "OLD/USDT")], "_id string, coinName string")
    got = {(r.symbol, r.exchange, r.detected_at) for r in
           A.new_alerts(flagged, prior, utc(2026, 12, 13, 0, 30)).collect()}
    assert got == {("A/USDT", "mexc", dt.datetime(2026, 12, 13)), ("B/USDT", "kucoin", dt.datetime(2026, 12, 13))}


def test_display_time_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 5, 15, 0),), (dt.datetime(2024, 1, 9, 0, 7),)], "ts timestamp")
    got = [r[0] for r in df.select(display_time(F.col("ts"))).collect()]
    assert got == ["August 05, 2024 at 03:00 PM", "January 09, 2024 at 12:07 AM"]


def _responses(spark, rows):
    full = []
    for (rid, run, sym, attempt, skip, n, err, ohlcv) in rows:
        full.append((rid, run, "mexc", sym, "1h", 0, n, skip, attempt, T0, T0, err, ohlcv))
    return spark.createDataFrame(full, schemas.RESPONSES)


def test_acceptance_decode_and_rejects(spark):
    good = [[1.7e12, 1.0, 2.0, 0.5, 1.5, 10.0], [1.7e12 + 3.6e6, 1.0, 2.0, 0.5, NAN, 10.0]]
    bad = [[1.7e12, 1.0], None, [None, 1.0, 2.0, 0.5, 1.5, 10.0]]
    rows = [
        (1, 100, "A/USDT", 1, False, 1, "timeout", None),
        (2, 100, "A/USDT", 2, False, 1, None, good),
        (2, 100, "A/USDT", 2, False, 1, None, good),        # landed twice: an exact copy
        (3, 100, "A/USDT", 3, False, 1, None, good),        # later acceptable attempt is not used
        (4, 100, "B/USDT", 1, True, 5, None, good),          # too short with skip set
        (5, 100, "B/USDT", 2, True, 5, "rate limit", None),
        (6, 100, "C/USDT", 1, True, 2, None, good + bad),     # long enough; three malformed entries
    ]
    r = _responses(spark, rows)
    outcomes = I.request_outcomes(r)
    acc = {x.symbol: (x.request_id, x.attempt) for x in I.accepted_responses(outcomes).collect()}
    assert acc == {"A/USDT": (2, 2), "C/USDT": (6, 1)}
    miss = [(x.symbol, x.n_attempts, x.last_error) for x in I.missing_markets(outcomes).collect()]
    assert miss == [("B/USDT", 2, "rate limit")]
    elements = I.accepted_elements(r, I.accepted_responses(outcomes))
    dec = I.decode_elements(elements).orderBy("request_id", "pos").collect()
    assert [(d.request_id, d.pos) for d in dec] == [(2, 0), (2, 1), (6, 0), (6, 1)]
    assert dec[1].close is None and dec[0].ts == dt.datetime.fromtimestamp(1.7e9, dt.timezone.utc).replace(tzinfo=None)
    rej = sorted((x.request_id, x.pos, x.reason) for x in I.reject_elements(elements).collect())
    assert rej == [(6, 2, "length"), (6, 3, "length"), (6, 4, "no_time")]


def test_infinite_returns_stay_until_cleaning(spark):
    from pumpsentry.functions.columns import finite_change, relative_change
    df = spark.createDataFrame([(1.0, 0.0), (float("inf"), 1.0), (3.0, 2.0)], "x double, p double")
    got = [tuple(r) for r in df.select(relative_change(F.col("x"), F.col("p")), finite_change(F.col("x"), F.col("p"))).collect()]
    assert got == [(None, None), (float("inf"), None), (0.5, 0.5)]
    prices = _series(spark, [1.0, float("inf"), 2.0, 3.0])
    returns = C.returns(prices.select("doc_id", "ts", "exchange", "symbol", *[F.col("close").alias(m) for m in ("open", "high", "low", "close", "volume")]))
    assert [r.r_close for r in returns.orderBy("ts").collect()] == [None, float("inf"), -1.0, 0.5]
    assert [r.r_close for r in C.complete_returns(returns).orderBy("ts").collect()] == [-1.0, 0.5]


def test_feed_json_lines_match_html_safe_json(spark):
    import json

    # Made-up feed rows: accents, a character outside the basic plane, quotes, backslashes, HTML-significant text.
    rows = [(1, "ABCUSDT", "MEXC", "August 05, 2024 at 12:00 AM"),
            (2, "CAFÉUSDT", "KUCOIN", "December 01, 2026 at 03:00 PM"),
            (2, "🚀MOONUSDT", "MEXC", "x"),
            (3, 'Q"UOTE\\USDT', "MEXC", "<b>&'tag'</b>"),
            (4, "日本USDT", "KUCOIN", "")]
    feed = spark.createDataFrame(rows, "rank int, pair string, exchange string, detected string")
    got = sorted((r.rank, r.line) for r in A.feed_json_lines(feed).collect())

    def html_safe(triple):
        text = json.dumps(list(triple), ensure_ascii=True, separators=(",", ":"))
        for ch, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), ("'", "\\u0027")):
            text = text.replace(ch, esc)
        return text

    want = sorted((r[0], html_safe(r[1:])) for r in rows)
    assert got == want
    assert all(json.loads(line) == list(r[1:]) for (_, line), r in zip(got, sorted(rows)))
