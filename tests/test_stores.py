"""Written tables after late data, reruns and several runs; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pumpsentry import jobs
from pumpsentry.operators.alerts import live_feed
from pumpsentry.operators.scoring import Node, build_model
from pumpsentry.plans import ingest as PI
from pumpsentry.plans import store as ST
from pumpsentry.plans.history import CandleHistory
from pumpsentry.plans.snapshots import SnapshotTable
from pumpsentry.sources import schemas
from pumpsentry.streaming import jobs as SJ
from pumpsentry.streaming.runner import stream_source, table_stream

RUN = int(dt.datetime(2026, 12, 13, 1, tzinfo=dt.timezone.utc).timestamp())


def attempt(request_id, symbol, number, candles=None, run=RUN, exchange="mexc"):
    at = dt.datetime.fromtimestamp(run, dt.timezone.utc)
    return (request_id, run, exchange, symbol, "1h", run * 1000, 1, False, number, at, at,
            None if candles else "Timeout", candles)


def candle(close, ms=RUN * 1000.0):
    return [ms, close, close, close, close, 5.0]


def responses(spark, rows):
    names = ["request_id", "run_id", "exchange", "symbol", "timeframe", "since_ms", "n_candles", "skip", "attempt",
             "requested_at", "landed_at", "error", "ohlcv"]
    kinds = {f.name: f for f in schemas.RESPONSES.fields}
    return spark.createDataFrame(rows, type(schemas.RESPONSES)([kinds[n] for n in names])).select(*schemas.RESPONSES.names)


FIRST = [attempt(1, "A/USDT", 1, [candle(2.0)]), attempt(2, "B/USDT", 0), attempt(3, "C/USDT", 0, [candle(1.0, float("nan"))]),
         attempt(4, "D/USDT", 0, [candle(4.0), candle(4.0, 1e300)])]
LATE = [attempt(5, "A/USDT", 0, [candle(3.0)]), attempt(6, "B/USDT", 1, [candle(7.0)]), FIRST[0]]


def check_tables(spark, root):
    """What the store holds once all attempts are in: the smallest acceptable attempt of each market."""
    held = ST.read_candle_store(spark, os.path.join(root, "candles"))
    assert {(r.symbol, r.close) for r in held.collect()} == {("A/USDT", 3.0), ("B/USDT", 7.0), ("D/USDT", 4.0)}
    assert held.count() == 3
    _, rejects = PI.stored_elements(spark, root)
    assert {(r.request_id, r.pos, r.reason) for r in rejects.collect()} == {(3, 0, "no_time"), (4, 1, "no_time")}


def test_batch_ingest_after_late_attempts(spark, tmp_path):
    root = str(tmp_path)
    assert [r.symbol for r in PI.ingest_responses(spark, responses(spark, FIRST), root).missing.collect()] == ["B/USDT"]
    for _ in range(2):
        out = PI.ingest_responses(spark, responses(spark, FIRST + LATE), root)
        assert out.missing.count() == 0 and out.decoded.count() == 3
        check_tables(spark, root)


def test_streamed_ingest_over_batches_and_a_restart(spark, tmp_path):
    root, landing = str(tmp_path / "job"), str(tmp_path / "landing")
    for rows in (FIRST, LATE):
        responses(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        source = stream_source(spark, landing, schemas.RESPONSES, max_files_per_trigger=1)
        decoded, _ = SJ.stream_ingest(spark, source, root)
    assert decoded.count() == 3
    check_tables(spark, root)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders(spark, small, tmp_path, parts):
    rows = spark.read.parquet(os.path.join(small, "candles.parquet"))
    if parts > 1:
        rows.repartition(parts).write.parquet(str(tmp_path / "candles.parquet"))
    folder = str(tmp_path) if parts > 1 else small
    out = SJ.stream_dedup_candles(spark, table_stream(spark, folder, "candles", schemas.STORED_CANDLES), str(tmp_path / "job"))
    assert out.count() == rows.select("exchange", "coinName", "timestamp").distinct().count() > 0


def test_each_symbol_alerts_once_ever(spark, tmp_path):
    hour = dt.datetime(2026, 12, 13, 12, 18)
    later = hour + dt.timedelta(days=60)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    prior = spark.createDataFrame([("OLD/USDT",)], "coinName string")
    first = [(1, hour, "kucoin", "A/USDT"), (2, hour, "mexc", "A/USDT"), (3, hour, "kucoin", "B/USDT"), (4, hour, "mexc", "OLD/USDT"),
             (5, hour, "other", "C/USDT"), (1, hour, "kucoin", "A/USDT")]
    for rows in (first, [(6, later, "mexc", "B/USDT"), (7, later, "mexc", "D/USDT")], first):
        spark.createDataFrame(rows, schemas.POSITIVES).coalesce(1).write.mode("append").parquet(landing)
        source = stream_source(spark, landing, schemas.POSITIVES, max_files_per_trigger=1)
        out = SJ.stream_alerts(spark, source, prior, root)
    assert {(r.symbol, r.exchange) for r in out.collect()} == {("A/USDT", "mexc"), ("B/USDT", "kucoin"), ("D/USDT", "mexc")}
    assert out.count() == 3


def test_runs_share_candles_and_alerts(spark, tmp_path):
    """A series becomes long enough only through the candles that an earlier run appended."""
    start = dt.datetime(2026, 12, 6, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(f"{i:024x}", start + dt.timedelta(hours=i), "mexc", "A/USDT", 1.0, 3.0 + i % 2, 1.0, 1.5 + i % 3, 9000.0 + i) for i in range(158)],
        schemas.STORED_CANDLES)
    model = build_model([Node(0, 0, None, None, None, None, None, 1.0)])  # flags every series
    runs = [attempt(k, "A/USDT", 0, [[(RUN + 3600 * k) * 1000.0, 1.0, 3.0, 1.0, 2.0, 7000.0 + k]], run=RUN + 3600 * k) for k in range(3)]
    base = spark.createDataFrame([("a", start, "kucoin", "OLD/USDT")], schemas.STORED_ALERTS)
    alerts = ST.AlertStore(spark, base, str(tmp_path / "alerts"))
    for _ in range(2):  # the second pass changes nothing
        feeds = {}
        out = PI.hourly_runs(spark, stored, responses(spark, runs), model, alerts, str(tmp_path / "ingest"),
                             after=lambda run: feeds.update({run: live_feed(alerts.whole(), run).collect()}))
        old, new = (None, 2, "OLDUSDT"), (RUN + 3600, 1, "AUSDT")
        seen = [{(r.appended_by, r.rank, r.pair) for r in feeds[RUN + 3600 * k]} for k in range(3)]
        assert seen == [{(None, 1, "OLDUSDT")}, {old, new}, {old, new}]
        assert {(r.run_id, r.symbol) for r in out.collect()} == {(None, "OLD/USDT"), (RUN + 3600, "A/USDT")}
        assert out.count() == 2 and ST.read_candle_store(spark, str(tmp_path / "ingest" / "candles")).count() == 3


def test_clock_does_not_depend_on_the_local_zone(spark, small, monkeypatch):
    import time

    want = jobs.as_of(spark, small)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert jobs.as_of(spark, small) == want == dt.datetime(2026, 12, 13, tzinfo=dt.timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_run_status_in_any_order_and_batch(spark, tmp_path):
    """Runs close by the clock of landings; late landings and early ones that are read late correct closed runs."""
    hour = dt.timedelta(hours=1)

    def landed(i, symbol, run, after, ok=True):
        row = list(attempt(i, symbol, 0, [candle(1.0)] if ok else None, run=RUN + 3600 * run))
        row[10] = dt.datetime.fromtimestamp(RUN + 3600 * run, dt.timezone.utc) + after
        return tuple(row)

    batches = [
        [landed(1, "A/USDT", 0, hour / 2), landed(2, "B/USDT", 0, hour / 2, ok=False), landed(3, "C/USDT", 0, hour / 2, ok=False)],
        [landed(4, "A/USDT", 5, hour / 2, ok=False)],  # closes the first run
        [landed(5, "B/USDT", 0, hour), landed(1, "A/USDT", 0, hour / 2)],
        [landed(6, "B/USDT", 0, hour / 4), landed(7, "D/USDT", 9, 2 * hour)],
    ]
    root, landing = str(tmp_path / "job"), str(tmp_path / "landing")
    seen = []
    for rows in batches:
        responses(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        out = SJ.stream_run_status(spark, stream_source(spark, landing, schemas.RESPONSES, max_files_per_trigger=1), root)
        seen.append({((r.run_id - RUN) // 3600, r.symbol[0]): r.status for r in out.collect()})
    first = {(0, "A"): "in_time", (0, "B"): "missing", (0, "C"): "missing"}
    assert seen == [first, first | {(5, "A"): "missing"}, first | {(5, "A"): "missing", (0, "B"): "late"},
                    first | {(5, "A"): "missing", (0, "B"): "in_time", (9, "D"): "late"}]
    assert spark.read.parquet(os.path.join(root, "closed", "data")).count() > 0
    assert SnapshotTable(spark, os.path.join(root, "open"), schemas.OPEN_REQUESTS, ["run_id"]).held() == []


def test_history_steps_in_any_order(spark, tmp_path):
    """Fetched candles win over restored and stored ones, whichever step comes last, and the daily table follows."""
    at = dt.datetime.fromtimestamp(RUN, dt.timezone.utc)
    stored = spark.createDataFrame([("1", at, "mexc", "A/USDT", 1.0, 9.0, 1.0, 1.0, 900.0), ("2", at + dt.timedelta(hours=1), "mexc", "A/USDT", *[2.0] * 5)],
                                   schemas.STORED_CANDLES)
    line = '{"_id":{"$oid":"%s"},"timestamp":{"$date":"%s"},"exchange":"mexc","coinName":"A/USDT","open":3,"high":3,"low":3,"close":3,"volume":3}'
    lines = [(1, line % ("3", f"{at:%Y-%m-%dT%H:%M:%SZ}")), (2, line % ("1", "2026-12-13T05:00:00Z")), (3, "{cut off")]
    dump = spark.createDataFrame(lines, "line_no long, line string")
    fetched = responses(spark, [attempt(1, "A/USDT", 0, [candle(5.0)])])
    steps = [lambda h: h.add_documents(stored), lambda h: h.restore(stored, dump), lambda h: h.ingest(fetched)]
    for number, order in enumerate(([0, 1, 2], [2, 1, 0, 1, 2])):
        history = CandleHistory(spark, str(tmp_path / str(number)))
        for i in order:
            steps[i](history)
        assert {(r.ts.hour, r.close, r.source) for r in history.rows().collect()} == {(1, 5.0, "fetched"), (2, 2.0, "stored")}
        day = history.daily.read().collect()
        assert [(r.n_candles, r.open, r.close, r.high, r.peak_volume, r.peak_at.hour) for r in day] == [(2, 5.0, 2.0, 5.0, 5.0, 1)]
        assert spark.read.parquet(os.path.join(history.root, "rejected_lines")).count() == 1
