"""Declared schemas of every stored and derived table (no schema inference)."""

from pyspark.sql import types as T

MEASURES = ("open", "high", "low", "close", "volume")
# Order of the measures in feature columns (close first, volume last).
FEATURE_MEASURES = ("close", "open", "high", "low", "volume")
FEATURE_STATS = ("mean", "std", "min", "max")
FEATURE_COLUMNS = tuple(f"{s}_{m}" for m in FEATURE_MEASURES for s in FEATURE_STATS)
SERIES_KEY = ("exchange", "symbol")

_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()

_L = T.LongType()
_DAY = T.DateType()


def _table(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


STORED_CANDLES = T.StructType([
    T.StructField("_id", _S),
    T.StructField("timestamp", _TS),
    T.StructField("exchange", _S),
    T.StructField("coinName", _S),
    *[T.StructField(m, _D) for m in MEASURES],
])

# Analysis form of a candle (see operators.normalize).
CANDLES = T.StructType([
    T.StructField("doc_id", _S),
    T.StructField("ts", _TS),
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    *[T.StructField(m, _D) for m in MEASURES],
])

MARKETS = T.StructType([
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    T.StructField("base", _S),
    T.StructField("quote", _S),
    T.StructField("kind", _S),
    T.StructField("active", T.BooleanType()),
    T.StructField("loaded_at", _TS),
])

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    T.StructField("timeframe", _S),
    T.StructField("since_ms", T.LongType()),
    T.StructField("n_candles", T.IntegerType()),
    T.StructField("skip", T.BooleanType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", _TS),
    T.StructField("landed_at", _TS),
    T.StructField("error", _S),
    T.StructField("ohlcv", T.ArrayType(T.ArrayType(_D))),
])

STORED_ALERTS = T.StructType([
    T.StructField("_id", _S),
    T.StructField("timestamp", _TS),
    T.StructField("exchange", _S),
    T.StructField("coinName", _S),
])

ALERTS = T.StructType([
    T.StructField("detected_at", _TS),
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
])

SERIES_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("exchange", _S),
    T.StructField("coinName", _S),
    T.StructField("pumped", T.IntegerType()),
    T.StructField("labelled_at", _TS),
    T.StructField("annotator", _S),
])

TREES = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", _S),
    T.StructField("threshold", _D),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("missing_id", T.IntegerType()),
    T.StructField("leaf", _D),
])

DECODED_CANDLES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    T.StructField("ts", _TS),
    *[T.StructField(m, _D) for m in MEASURES],
])

# Stored candle table written by the ingest jobs (partitioned by exchange, date).
CANDLE_STORE = T.StructType([
    T.StructField("ts", _TS),
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    *[T.StructField(m, _D) for m in MEASURES],
    T.StructField("date", T.DateType()),
])

REJECTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("n_elements", T.IntegerType()),
    T.StructField("reason", _S),
])

FEATURES = T.StructType([
    T.StructField("exchange", _S),
    T.StructField("symbol", _S),
    *[T.StructField(c, _D) for c in FEATURE_COLUMNS],
])

POSITIVES = T.StructType([
    T.StructField("positive_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("coinName", T.StringType()),
])

_PRICES = {m: _D for m in MEASURES}

# The shared candle history: one version of each candle.  ``version`` orders the versions: fetched after stored, then by
# run, feed, place in the response, document.
HISTORY = _table(exchange=_S, symbol=_S, ts=_TS, **_PRICES, source=_S,
                 version=_table(fetched=T.BooleanType(), run=_L, feed=T.IntegerType(), pos=T.IntegerType(), id=_S), day=_DAY)
DAILY_CANDLES = _table(exchange=_S, symbol=_S, day=_DAY, n_candles=_L, **_PRICES, notional=_D, peak_at=_TS, peak_volume=_D,
                       peak_high=_D, peak_low=_D)
LIVE_FEED = _table(run_id=_L, appended_by=_L, rank=T.IntegerType(), symbol=_S, pair=_S, exchange=_S, detected=_S, title=_S, ticker=_S)

# State of the streaming jobs.
OPEN_REQUESTS = _table(run_id=_L, exchange=_S, symbol=_S, obtained_at=_TS)
CLOSED_REQUESTS = T.StructType([*OPEN_REQUESTS.fields, T.StructField("day", _DAY)])
CANDLES_BY_DAY = T.StructType([*CANDLES.fields, T.StructField("day", _DAY), T.StructField("batch", _L)])
LISTED_HOURS = _table(exchange=_S, symbol=_S, hour=_TS, margin=_D, day=_DAY)
