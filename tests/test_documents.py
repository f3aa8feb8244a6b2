"""JSON-lines candle export: declared schema, NaN and null handling, malformed lines counted."""

from __future__ import annotations

import datetime as dt

from pumpsentry.sources.documents import scan_candle_json


def test_scan_reads_documents_and_counts_bad_lines(spark, tmp_path):
    # Made-up export lines, including broken ones.
    lines = [
        '{"_id":"a1","timestamp":"2026-12-01T00:00:00.000000Z","exchange":"mexc","coinName":"A/USDT",'
        '"open":1.0,"high":2.0,"low":0.5,"close":NaN,"volume":null}',
        '{"_id":"a2","timestamp":"2026-12-01T01:00:00.000000Z","exchange":"kucoin","coinName":"A/USDT",'
        '"open":1,"high":2,"low":0.5,"close":"NaN","volume":3}',
        '{"_id":"a3","timestamp":"2026-12-01T01:00:00Z","exchange":"binance","coinName":"A/USDT",'
        '"open":1,"high":2,"low":0.5,"close":1,"volume":3}',
        '{"_id":"a4","timestamp":"2026-12-01T01:00:00Z","exchange":"mexc","coinName":"A/USDT",',
        'not json at all',
        '[1, 2, 3]',
        '',
        '{"_id":"a5","timestamp":"2026-12-01T02:00:00Z","exchange":"mexc","coinName":"A/USDT",'
        '"open":"cheap","high":2,"low":0.5,"close":1,"volume":3}',
    ]
    path = tmp_path / "export.jsonl"
    path.write_text("\n".join(lines) + "\n")
    scan = scan_candle_json(spark, str(path))
    rows = {r.doc_id: r for r in scan.normalized().collect()}
    assert set(rows) == {"a1", "a2"}
    assert rows["a1"].close is None and rows["a1"].volume is None
    assert rows["a1"].ts == dt.datetime(2026, 12, 1, 0, 0)
    assert rows["a2"].close is None and rows["a2"].volume == 3.0
    assert scan.malformed_count().first()[0] == 4
    assert scan.documents.count() == 3
