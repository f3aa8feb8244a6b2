"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over views named like the stored
tables (``candles``, ``markets``, ``responses``, ``alerts``, ``trees``).  The
tests run them in DuckDB and compare with the Spark jobs; they are a second,
independent statement of the rules, written with plain whole-series windows.
"""

def _nan_to_null(expr: str, name: str) -> str:
    # DuckDB's isnan() misses some NaN payloads read from Parquet; the text form is reliable.
    return f"CASE WHEN lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {expr} END AS {name}"


# Analysis form of the stored candles: scored exchanges, '/USDT' pairs, NaN as NULL.
NORMALIZED_CANDLES = f"""
SELECT _id AS doc_id, "timestamp" AS ts, exchange, coinName AS symbol,
       {", ".join(_nan_to_null(m, m) for m in ("open", "high", "low", "close", "volume"))}
FROM candles
WHERE exchange IN ('mexc', 'kucoin') AND suffix(coinName, '/USDT')
"""

def _peak(src: str) -> str:
    return f"""
SELECT symbol, exchange, ts, doc_id, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, ts, doc_id) AS rn
      FROM ({src}) WHERE volume IS NOT NULL)
WHERE rn = 1
"""


def _peak_metrics(src: str) -> str:
    return f"""
SELECT symbol, exchange, ts, high, low, volume, (high + low) / 2 AS mid, volume * ((high + low) / 2) AS notional,
       high >= 2 * low AS wide
FROM ({_peak(src)})
"""


def _candidates(src: str) -> str:
    return f"SELECT exchange, symbol FROM ({_peak_metrics(src)}) WHERE wide AND notional > 10000"


PEAK_CANDLE = _peak(NORMALIZED_CANDLES)
PEAK_METRICS = _peak_metrics(NORMALIZED_CANDLES)
PUMP_CANDIDATES = _candidates(NORMALIZED_CANDLES)

CANDIDATE_HISTORY = f"""
SELECT n.* FROM ({NORMALIZED_CANDLES}) n JOIN ({PUMP_CANDIDATES}) c USING (exchange, symbol)
"""

# The past week before the detection clock 2026-12-13 00:17 UTC: from its hour minus 168 hours up to the clock.
LOOKBACK_CANDLES = f"""
SELECT * FROM ({NORMALIZED_CANDLES})
WHERE ts >= TIMESTAMPTZ '2026-12-06 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-13 00:17:00+00'
"""

LOOKBACK_CANDIDATES = _candidates(LOOKBACK_CANDLES)

# Per-series health: row count, total volume with nulls as 0, mean non-zero volume.
SERIES_HEALTH = f"""
SELECT exchange, symbol, count(*) AS n_rows, coalesce(sum(volume), 0) AS total_volume,
       avg(CASE WHEN volume <> 0 THEN volume END) AS mean_nonzero_volume
FROM ({NORMALIZED_CANDLES}) GROUP BY exchange, symbol
"""

DEAD_SERIES = f"SELECT exchange, symbol, n_rows FROM ({SERIES_HEALTH}) WHERE total_volume = 0"
SHORT_SERIES = f"SELECT exchange, symbol, n_rows FROM ({SERIES_HEALTH}) WHERE n_rows < 160"

ELIGIBLE_CANDLES = f"""
SELECT n.* FROM ({NORMALIZED_CANDLES}) n JOIN ({SERIES_HEALTH}) h USING (exchange, symbol)
WHERE h.total_volume <> 0 AND h.n_rows >= 160
"""

MASK_ZERO_VOLUME = f"""
SELECT doc_id, ts, exchange, symbol, open, high, low, close, CASE WHEN volume = 0 THEN NULL ELSE volume END AS volume
FROM ({ELIGIBLE_CANDLES})
"""

IMPUTE_VOLUME_MEAN = f"""
SELECT doc_id, ts, exchange, symbol, open, high, low, close,
       CASE WHEN volume = 0 THEN avg(CASE WHEN volume <> 0 THEN volume END) OVER (PARTITION BY exchange, symbol)
            ELSE volume END AS volume
FROM ({ELIGIBLE_CANDLES})
"""

EXCLUDED_SERIES = f"""
SELECT exchange, symbol, total_volume = 0 AS dead, n_rows < 160 AS short
FROM ({SERIES_HEALTH}) WHERE total_volume = 0 OR n_rows < 160
"""


def _returns(src: str) -> str:
    cols = ", ".join(
        f"CASE WHEN lag({m}) OVER w = 0 THEN NULL ELSE {m} / lag({m}) OVER w - 1 END AS r_{m}"
        for m in ("open", "high", "low", "close", "volume"))
    return (f"SELECT doc_id, ts, exchange, symbol, {cols} FROM ({src}) "
            "WINDOW w AS (PARTITION BY exchange, symbol ORDER BY ts, doc_id)")


def _ffill(src: str) -> str:
    cols = ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in ("open", "high", "low", "close", "volume"))
    return (f"SELECT doc_id, ts, exchange, symbol, {cols} FROM ({src}) "
            "WINDOW w AS (PARTITION BY exchange, symbol ORDER BY ts, doc_id "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


_COMPLETE = ("r_open IS NOT NULL AND r_high IS NOT NULL AND r_low IS NOT NULL "
             "AND r_close IS NOT NULL AND r_volume IS NOT NULL")

RETURNS_STRICT = _returns(NORMALIZED_CANDLES)
RETURNS_FFILL = _returns(_ffill(NORMALIZED_CANDLES))

def _clean_screened(src: str) -> str:
    """Screened profile: candidate series, eligible, zero volume masked, strict returns, complete rows."""
    return f"""
WITH n AS ({src}),
c AS ({_candidates("SELECT * FROM n")}),
hist AS (SELECT n.* FROM n JOIN c USING (exchange, symbol)),
h AS (SELECT exchange, symbol, count(*) AS n_rows, coalesce(sum(volume), 0) AS tv FROM hist GROUP BY ALL),
e AS (SELECT doc_id, ts, exchange, symbol, open, high, low, close,
             CASE WHEN volume = 0 THEN NULL ELSE volume END AS volume
      FROM hist JOIN h USING (exchange, symbol) WHERE tv <> 0 AND n_rows >= 160),
r AS ({_returns("SELECT * FROM e")})
SELECT * FROM r WHERE {_COMPLETE}
"""


CLEAN_RETURNS = _clean_screened(NORMALIZED_CANDLES)


def _clean_full(src: str) -> str:
    """Unscreened profile: eligible series, zero volume imputed, forward fill, returns, complete rows."""
    return f"""
WITH n AS ({src}),
h AS (SELECT exchange, symbol, count(*) AS n_rows, coalesce(sum(volume), 0) AS total_volume,
             avg(CASE WHEN volume <> 0 THEN volume END) AS mean_nonzero_volume FROM n GROUP BY exchange, symbol),
e AS (SELECT doc_id, ts, exchange, symbol, open, high, low, close,
             CASE WHEN volume = 0 THEN mean_nonzero_volume ELSE volume END AS volume
      FROM n JOIN h USING (exchange, symbol) WHERE total_volume <> 0 AND n_rows >= 160),
r AS ({_returns(_ffill("SELECT * FROM e"))})
SELECT * FROM r WHERE {_COMPLETE}
"""


CLEAN_RETURNS_FULL = _clean_full(NORMALIZED_CANDLES)


def _features(src: str) -> str:
    stats = []
    for m in ("close", "open", "high", "low", "volume"):
        stats += [f"avg(r_{m}) AS mean_{m}", f"stddev_samp(r_{m}) AS std_{m}",
                  f"min(r_{m}) AS min_{m}", f"max(r_{m}) AS max_{m}"]
    return (f"SELECT * FROM (SELECT exchange, symbol, {', '.join(stats)} FROM ({src}) GROUP BY exchange, symbol) "
            "WHERE std_close IS NOT NULL")


FEATURES_FULL = _features(CLEAN_RETURNS_FULL)
FEATURES_SCREENED = _features(CLEAN_RETURNS)
FEATURES_LOOKBACK = _features(_clean_full(LOOKBACK_CANDLES))


def _returns_float32(src: str) -> str:
    """Single-precision returns: the float quotient minus 1 in float; non-finite results are NULL."""
    def one(m):
        q = f"({m} / nullif(lag({m}) OVER w, 0)) - CAST(1 AS FLOAT)"
        return f"CASE WHEN isinf({q}) OR isnan({q}) THEN NULL ELSE CAST({q} AS DOUBLE) END AS r_{m}"
    cols = ", ".join(one(m) for m in ("open", "high", "low", "close", "volume"))
    return (f"SELECT doc_id, ts, exchange, symbol, {cols} FROM ({src}) "
            "WINDOW w AS (PARTITION BY exchange, symbol ORDER BY ts, doc_id)")


# Screened profile with the measures narrowed to single precision after the screen.
FEATURES_SCREENED_FLOAT32 = _features(f"""
WITH n AS ({NORMALIZED_CANDLES}),
c AS ({PUMP_CANDIDATES}),
hist AS (SELECT doc_id, ts, exchange, symbol, CAST(open AS FLOAT) AS open, CAST(high AS FLOAT) AS high,
                CAST(low AS FLOAT) AS low, CAST(close AS FLOAT) AS close, CAST(volume AS FLOAT) AS volume
         FROM n JOIN c USING (exchange, symbol)),
h AS (SELECT exchange, symbol, count(*) AS n_rows, coalesce(sum(volume), 0) AS tv FROM hist GROUP BY ALL),
e AS (SELECT doc_id, ts, exchange, symbol, open, high, low, close,
             CASE WHEN volume = 0 THEN NULL ELSE volume END AS volume
      FROM hist JOIN h USING (exchange, symbol) WHERE tv <> 0 AND n_rows >= 160),
r AS ({_returns_float32("SELECT * FROM e")})
SELECT * FROM r WHERE {_COMPLETE}
""")

_FEATURE_NAMES = [f"{s}_{m}" for m in ("close", "open", "high", "low", "volume") for s in ("mean", "std", "min", "max")]

SERIES_STATS_ROWS = f"""
SELECT doc_id, exchange, symbol,
       {", ".join(f"{fn}(r_{n.split('_')[1]}) OVER s AS {n}" for n in _FEATURE_NAMES
                  for fn in [{"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}[n.split("_")[0]]])}
FROM ({CLEAN_RETURNS_FULL}) WINDOW s AS (PARTITION BY exchange, symbol)
"""

def _score(features: str) -> str:
    """Tree walk: every series starts at node 0 of every tree and follows missing/left/right until a leaf."""
    return f"""
WITH RECURSIVE f AS ({features}),
t AS (SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, missing_id, leaf FROM trees),
v AS (SELECT exchange, symbol, feature, val
      FROM f UNPIVOT INCLUDE NULLS (val FOR feature IN ({", ".join(_FEATURE_NAMES)}))),
walk AS (
  SELECT f.exchange, f.symbol, r.tree_id, 0 AS node_id
  FROM f CROSS JOIN (SELECT DISTINCT tree_id FROM t) r
  UNION ALL
  SELECT w.exchange, w.symbol, w.tree_id,
         CASE WHEN v.val IS NULL THEN n.missing_id WHEN v.val < n.threshold THEN n.left_id
              WHEN v.val >= n.threshold THEN n.right_id END
  FROM walk w
  JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN v ON v.exchange = w.exchange AND v.symbol = w.symbol AND v.feature = n.feature
)
SELECT w.exchange, w.symbol, coalesce(sum(n.leaf), 0) AS margin, CAST(coalesce(sum(n.leaf), 0) > 0 AS INTEGER) AS pumped
FROM walk w LEFT JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
GROUP BY w.exchange, w.symbol
"""


def _new_alerts(flagged: str, detected_at: str = "TIMESTAMPTZ '2026-12-13 00:00:00+00'") -> str:
    """Flagged symbols never alerted, mexc preferred, stamped with the run hour (2026-12-13 00:00 UTC by default)."""
    return f"""
SELECT {detected_at} AS detected_at,
       CASE WHEN bool_or(exchange = 'mexc') THEN 'mexc' ELSE 'kucoin' END AS exchange, symbol
FROM ({flagged}) f
WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.coinName = f.symbol)
GROUP BY symbol
"""


SCORE_SERIES = _score(FEATURES_FULL)
FLAGGED_SERIES = f"SELECT exchange, symbol, margin FROM ({SCORE_SERIES}) WHERE pumped = 1"
NEW_ALERTS = _new_alerts(FLAGGED_SERIES)
DETECT_FULL = NEW_ALERTS
DETECT_SCREENED = _new_alerts(f"SELECT exchange, symbol FROM ({_score(FEATURES_SCREENED)}) WHERE pumped = 1")
DETECT_SCREENED_FLOAT32 = _new_alerts(
    f"SELECT exchange, symbol FROM ({_score(FEATURES_SCREENED_FLOAT32)}) WHERE pumped = 1")
DETECT_LOOKBACK = _new_alerts(f"SELECT exchange, symbol FROM ({_score(FEATURES_LOOKBACK)}) WHERE pumped = 1")


_SCREENED_POSITIVES = f"SELECT exchange, symbol FROM ({_score(FEATURES_SCREENED)}) WHERE pumped = 1"
_FUNNEL_PARTS = [
    ("screened", "candles", NORMALIZED_CANDLES),
    ("screened", "peaks", PEAK_CANDLE),
    ("screened", "wide_peaks", f"SELECT * FROM ({PEAK_METRICS}) WHERE wide"),
    ("screened", "candidates", PUMP_CANDIDATES),
    ("screened", "candidate_rows", CANDIDATE_HISTORY),
    ("screened", "eligible_rows", f"""
        WITH hist AS ({CANDIDATE_HISTORY}),
        h AS (SELECT exchange, symbol, count(*) AS n_rows, coalesce(sum(volume), 0) AS tv FROM hist GROUP BY ALL)
        SELECT hist.* FROM hist JOIN h USING (exchange, symbol) WHERE tv <> 0 AND n_rows >= 160"""),
    ("screened", "clean_rows", CLEAN_RETURNS),
    ("screened", "features", FEATURES_SCREENED),
    ("screened", "positives", _SCREENED_POSITIVES),
    ("screened", "new_alerts", f"""
        SELECT DISTINCT symbol FROM ({_SCREENED_POSITIVES}) p
        WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.coinName = p.symbol)"""),
    ("full", "candles", NORMALIZED_CANDLES),
    ("full", "eligible_rows", ELIGIBLE_CANDLES),
    ("full", "clean_rows", CLEAN_RETURNS_FULL),
    ("full", "features", FEATURES_FULL),
    ("full", "positives", FLAGGED_SERIES),
    ("full", "new_alerts", NEW_ALERTS),
]
# Row counts of every stage of both profiles.
DETECTION_FUNNEL = "\nUNION ALL\n".join(
    f"SELECT '{profile}' AS profile, '{stage}' AS stage, (SELECT count(*) FROM ({sql})) AS n"
    for profile, stage, sql in _FUNNEL_PARTS)

# Majority hand label per series (ties unlabelled) against the score of the unscreened features.
EVALUATE_MODEL = f"""
WITH s AS ({SCORE_SERIES}),
l AS (SELECT exchange, coinName,
             CASE WHEN sum(CAST(pumped = 1 AS INTEGER)) > sum(CAST(pumped = 0 AS INTEGER)) THEN 1
                  WHEN sum(CAST(pumped = 1 AS INTEGER)) < sum(CAST(pumped = 0 AS INTEGER)) THEN 0 END AS label
      FROM series_labels WHERE pumped IS NOT NULL GROUP BY exchange, coinName),
j AS (SELECT l.label, s.pumped FROM l LEFT JOIN s ON s.exchange = l.exchange AND s.symbol = l.coinName
      WHERE l.label IS NOT NULL),
c AS (SELECT count(*) AS n_labelled, count(pumped) AS n_scored, count(*) - count(pumped) AS n_unscored,
             count(*) FILTER (WHERE pumped = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pumped = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE pumped = 0 AND label = 0) AS tn, count(*) FILTER (WHERE pumped = 0 AND label = 1) AS fn
      FROM j)
SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall FROM c
"""


LATEST_CANDLE_VERSIONS = f"""
SELECT doc_id, ts, exchange, symbol, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY doc_id DESC) AS rn
      FROM ({NORMALIZED_CANDLES}))
WHERE rn = 1
"""

QUOTE_MARKETS = """
SELECT DISTINCT m.exchange, m.symbol, m.base
FROM markets m
JOIN (SELECT exchange, max(loaded_at) AS l FROM markets GROUP BY exchange) x
  ON m.exchange = x.exchange AND m.loaded_at = x.l
WHERE suffix(m.symbol, '/USDT')
"""

# Acceptable attempts: no error and, when skip is set, at least n_candles candles.
_ATTEMPTS = """
SELECT DISTINCT request_id, run_id, exchange, symbol, attempt, error, len(ohlcv) AS n_rows,
       error IS NULL AND (NOT skip OR len(ohlcv) >= n_candles) AS ok
FROM responses
"""

ACCEPTED_RESPONSES = f"""
SELECT run_id, exchange, symbol, request_id, attempt, n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, exchange, symbol ORDER BY attempt, request_id) AS rn
      FROM ({_ATTEMPTS}) WHERE ok)
WHERE rn = 1
"""

MISSING_MARKETS = f"""
WITH a AS ({_ATTEMPTS})
SELECT run_id, exchange, symbol, count(*) AS n_attempts,
       arg_max(error, attempt * 1e12 + request_id) AS last_error
FROM a GROUP BY run_id, exchange, symbol
HAVING NOT bool_or(ok)
"""

CANDLE_DECODE = f"""
WITH acc AS ({ACCEPTED_RESPONSES}),
r AS (SELECT DISTINCT ON (request_id) request_id, ohlcv FROM responses),
e AS (SELECT acc.request_id, acc.run_id, acc.exchange, acc.symbol,
             unnest(generate_series(0, len(r.ohlcv) - 1)) AS pos, r.ohlcv
      FROM acc JOIN r USING (request_id) WHERE len(r.ohlcv) > 0),
x AS (SELECT request_id, pos, run_id, exchange, symbol, ohlcv[pos + 1] AS el FROM e)
SELECT request_id, CAST(pos AS INTEGER) AS pos, run_id, exchange, symbol,
       make_timestamp(CAST(el[1] AS BIGINT) * 1000) AS ts,
       {", ".join(_nan_to_null(f"el[{i}]", m) for i, m in enumerate(("open", "high", "low", "close", "volume"), 2))}
FROM x WHERE len(el) = 6 AND el[1] IS NOT NULL
"""

ALERT_DEDUPE = """
SELECT coinName AS symbol, arg_min(_id, ("timestamp", _id)) AS alert_id,
       min("timestamp") AS first_at, arg_min(exchange, ("timestamp", _id)) AS exchange, count(*) AS n_alerts
FROM alerts GROUP BY coinName
"""

# Fetched candles win (latest run, then latest position); otherwise the stored row with the greatest _id.
CANDLE_UPSERT = f"""
WITH f AS (SELECT exchange, symbol, ts, open, high, low, close, volume
           FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY run_id DESC, pos DESC) AS rn
                 FROM ({CANDLE_DECODE})) WHERE rn = 1),
s AS (SELECT exchange, coinName AS symbol, "timestamp" AS ts,
             {", ".join(_nan_to_null(m, m) for m in ("open", "high", "low", "close", "volume"))}
      FROM (SELECT *, row_number() OVER (PARTITION BY exchange, coinName, "timestamp" ORDER BY _id DESC) AS rn
            FROM candles) WHERE rn = 1)
SELECT *, 'fetched' AS source FROM f
UNION ALL
SELECT *, 'stored' AS source FROM s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.exchange = s.exchange AND f.symbol = s.symbol AND f.ts = s.ts)
"""

# The stored table after one append: every stored row plus every decoded candle, nothing removed.
CANDLE_STORE = f"""
SELECT "timestamp" AS ts, exchange, coinName AS symbol,
       {", ".join(_nan_to_null(m, m) for m in ("open", "high", "low", "close", "volume"))}
FROM candles
UNION ALL
SELECT ts, exchange, symbol, open, high, low, close, volume FROM ({CANDLE_DECODE})
"""

# The latest hourly run's decoded candles join the history after every stored row of their hour, then the
# screened detector runs on everything; alerts carry the run's hour.
_LATEST_HOURLY_RUN = "(SELECT max(run_id) FROM responses WHERE n_candles = 1)"
_HOURLY_HISTORY = f"""
{NORMALIZED_CANDLES}
UNION ALL
SELECT '~' || lpad(CAST(request_id AS VARCHAR), 20, '0') || '-' || lpad(CAST(pos AS VARCHAR), 10, '0') AS doc_id,
       ts, exchange, symbol, open, high, low, close, volume
FROM ({CANDLE_DECODE})
WHERE run_id = {_LATEST_HOURLY_RUN} AND exchange IN ('mexc', 'kucoin') AND suffix(symbol, '/USDT')
"""
HOURLY_RUN = _new_alerts(
    f"SELECT exchange, symbol FROM ({_score(_features(_clean_screened(_HOURLY_HISTORY)))}) WHERE pumped = 1",
    f"date_trunc('hour', to_timestamp({_LATEST_HOURLY_RUN}))")

CANDLE_ROW_COUNT = "SELECT count(*) AS n_rows FROM candles"

ALERT_FEED = """
SELECT _id AS alert_id, CAST(rank() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS rank,
       replace(coinName, '/', '') AS pair, upper(exchange) AS exchange,
       strftime("timestamp", '%B %d, %Y at %I:%M %p') AS detected,
       replace(coinName, '/', '') || ' - ' || upper(exchange) || ' - ' || strftime("timestamp", '%B %d, %Y at %I:%M %p')
           AS title,
       upper(exchange) || ':' || replace(coinName, '/', '') AS ticker
FROM alerts
"""

CANDLE_REJECTS = f"""
WITH acc AS ({ACCEPTED_RESPONSES}),
r AS (SELECT DISTINCT ON (request_id) request_id, ohlcv FROM responses),
e AS (SELECT acc.request_id, unnest(generate_series(0, len(r.ohlcv) - 1)) AS pos, r.ohlcv
      FROM acc JOIN r USING (request_id) WHERE len(r.ohlcv) > 0),
x AS (SELECT request_id, pos, ohlcv[pos + 1] AS el FROM e)
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(len(el) AS INTEGER) AS n_elements,
       CASE WHEN len(el) <> 6 THEN 'length' ELSE 'no_time' END AS reason
FROM x WHERE len(el) <> 6 OR el[1] IS NULL
"""

BACKFILL_TARGETS = f"""
WITH q AS ({QUOTE_MARKETS}),
l AS (SELECT exchange, date_trunc('hour', max(loaded_at)) AS h FROM markets GROUP BY exchange)
SELECT q.exchange, q.symbol, epoch_ms(l.h) - 480 * 3600 * 1000 AS since_ms, 480 AS n_candles
FROM q JOIN l USING (exchange)
WHERE NOT EXISTS (SELECT 1 FROM candles c WHERE c.exchange = q.exchange AND c.coinName = q.symbol)
"""

ALERT_CANDLES = f"""
SELECT a._id AS alert_id, a."timestamp" AS alert_at, n.symbol, n.exchange, n.ts, n.doc_id,
       n.open, n.high, n.low, n.close, n.volume
FROM alerts a JOIN ({NORMALIZED_CANDLES}) n
  ON n.symbol = a.coinName AND n.ts >= a."timestamp" - INTERVAL 168 HOURS AND n.ts < a."timestamp" + INTERVAL 24 HOURS
"""

FETCH_PLAN = """
SELECT run_id, to_timestamp(run_id) AS run_start, date_trunc('hour', to_timestamp(run_id)) AS run_hour,
       epoch_ms(date_trunc('hour', to_timestamp(run_id))) AS since_ms,
       strftime(date_trunc('hour', to_timestamp(run_id)), '%Y-%m-%d %H:00:00') AS hour_text,
       strftime(to_timestamp(run_id), '%Y-%m-%d %H:%M:%S') AS stamp_text
FROM (SELECT DISTINCT run_id FROM responses)
"""

INGEST_COMPLETENESS = f"""
WITH base AS (SELECT run_id, exchange, count(DISTINCT symbol) AS n_requests, count(DISTINCT request_id) AS n_attempts,
                     count(*) - count(DISTINCT request_id) AS n_landed_twice
              FROM responses GROUP BY run_id, exchange),
acc AS (SELECT run_id, exchange, count(*) AS n FROM ({ACCEPTED_RESPONSES}) GROUP BY ALL),
mis AS (SELECT run_id, exchange, count(*) AS n FROM ({MISSING_MARKETS}) GROUP BY ALL),
dec AS (SELECT run_id, exchange, count(*) AS n FROM ({CANDLE_DECODE}) GROUP BY ALL),
rej AS (SELECT r.run_id, r.exchange, count(*) AS n
        FROM ({CANDLE_REJECTS}) j JOIN (SELECT DISTINCT request_id, run_id, exchange FROM responses) r USING (request_id)
        GROUP BY ALL)
SELECT b.run_id, b.exchange, b.n_requests, coalesce(acc.n, 0) AS n_accepted, coalesce(mis.n, 0) AS n_missing,
       b.n_attempts, b.n_landed_twice, coalesce(dec.n, 0) AS n_candles, coalesce(rej.n, 0) AS n_rejects
FROM base b
LEFT JOIN acc USING (run_id, exchange) LEFT JOIN mis USING (run_id, exchange)
LEFT JOIN dec USING (run_id, exchange) LEFT JOIN rej USING (run_id, exchange)
"""

# Gaps: hour starts between the first and last timestamp (inclusive) that no row's hour equals.
SERIES_QUALITY_REPORT = """
WITH c AS (SELECT *, min("timestamp") OVER (PARTITION BY exchange, coinName) AS f,
                  max("timestamp") OVER (PARTITION BY exchange, coinName) AS l FROM candles),
g AS (SELECT exchange, coinName, count(*) AS n_rows, count(DISTINCT "timestamp") AS n_hours,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts,
             count(DISTINCT date_trunc('hour', "timestamp")) FILTER (WHERE date_trunc('hour', "timestamp") >= f)
                 AS present,
             count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
                 AS n_null,
             count(*) FILTER (WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(volume))
                 AS n_nan,
             count(*) FILTER (WHERE volume = 0) AS n_zero_volume,
             count(*) FILTER (WHERE high < low AND NOT isnan(high) AND NOT isnan(low)) AS n_bad_range
      FROM c GROUP BY exchange, coinName)
SELECT exchange, coinName, n_rows, n_hours, n_rows - n_hours AS n_repeats, first_ts, last_ts,
       (epoch(date_trunc('hour', last_ts)) - epoch(CASE WHEN date_trunc('hour', first_ts) = first_ts THEN first_ts
                                                       ELSE date_trunc('hour', first_ts) + INTERVAL 1 HOUR END))
           // 3600 + 1 - present AS n_gaps,
       n_null, n_nan, n_zero_volume, n_bad_range
FROM g
"""


# Pump candles at most a day apart form one episode.
PUMP_EPISODES = f"""
WITH c AS ({LATEST_CANDLE_VERSIONS}),
p AS (SELECT *, volume * (high + low) / 2 AS notional FROM c WHERE high >= 2 * low AND volume * (high + low) / 2 > 10000),
n AS (SELECT *, CAST(ts - lag(ts) OVER s <= INTERVAL 24 HOUR AS INTEGER) AS joined FROM p WINDOW s AS (PARTITION BY exchange, symbol ORDER BY ts)),
g AS (SELECT *, sum(1 - coalesce(joined, 0)) OVER (PARTITION BY exchange, symbol ORDER BY ts) AS episode FROM n),
e AS (SELECT exchange, symbol, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_candles, max(high) AS top, sum(notional) AS notional
      FROM g GROUP BY exchange, symbol, episode),
x AS (SELECT *, (SELECT arg_max(close, ts) FROM c WHERE c.exchange = e.exchange AND c.symbol = e.symbol AND ts < started_at AND close IS NOT NULL) AS price_before,
             (SELECT min(low) FROM c WHERE c.exchange = e.exchange AND c.symbol = e.symbol AND ts > ended_at AND ts <= ended_at + INTERVAL 24 HOUR) AS low_after
      FROM e)
SELECT *, top / nullif(price_before, 0) - 1 AS rise, low_after / nullif(top, 0) - 1 AS fall FROM x
"""

ALERT_OUTCOMES = f"""
WITH c AS ({LATEST_CANDLE_VERSIONS}),
a AS (SELECT row_number() OVER () AS n, _id AS alert_id, "timestamp" AS alert_at, exchange, coinName AS symbol FROM alerts),
w AS (SELECT n, count(*) AS n_week, arg_min(close, ts) FILTER (close IS NOT NULL) AS first_close,
             arg_max(close, ts) FILTER (close IS NOT NULL) AS last_close, max(high) AS top
      FROM a JOIN c USING (exchange, symbol) WHERE ts >= alert_at - INTERVAL 168 HOUR AND ts < alert_at GROUP BY n),
d AS (SELECT n, count(*) AS n_day, arg_max(close, ts) FILTER (close IS NOT NULL) AS day_close
      FROM a JOIN c USING (exchange, symbol) WHERE ts >= alert_at AND ts < alert_at + INTERVAL 24 HOUR GROUP BY n)
SELECT alert_id, alert_at, exchange, symbol, coalesce(n_week, 0) AS n_week, coalesce(n_day, 0) AS n_day, first_close, last_close, top, day_close,
       top / nullif(first_close, 0) - 1 AS rise, last_close / nullif(top, 0) - 1 AS fallen, day_close / nullif(last_close, 0) - 1 AS day_change
FROM a LEFT JOIN w USING (n) LEFT JOIN d USING (n)
"""

# Labelled pumps against every step of the screened detector.
MISSED_PUMPS = f"""
WITH l AS (SELECT exchange, coinName AS symbol FROM series_labels GROUP BY ALL
           HAVING count(*) FILTER (pumped = 1) > count(*) FILTER (pumped = 0)),
s AS ({_score(FEATURES_SCREENED).replace("FROM trees", "FROM pump_trees")})
SELECT l.exchange, l.symbol,
       CASE WHEN p.symbol IS NULL THEN 'no_peak' WHEN p.exchange <> l.exchange THEN 'other_exchange'
            WHEN p.wide IS NOT TRUE THEN 'not_wide' WHEN k.symbol IS NULL THEN 'small' WHEN d.symbol IS NOT NULL THEN 'dead'
            WHEN h.symbol IS NOT NULL THEN 'short' WHEN s.symbol IS NULL THEN 'no_features'
            WHEN s.pumped = 0 THEN 'not_flagged' ELSE 'flagged' END AS stage, s.margin
FROM l LEFT JOIN ({PEAK_METRICS}) p ON p.symbol = l.symbol
LEFT JOIN ({PUMP_CANDIDATES}) k ON k.symbol = l.symbol AND k.exchange = l.exchange
LEFT JOIN ({DEAD_SERIES}) d ON d.symbol = l.symbol AND d.exchange = l.exchange
LEFT JOIN ({SHORT_SERIES}) h ON h.symbol = l.symbol AND h.exchange = l.exchange
LEFT JOIN s ON s.symbol = l.symbol AND s.exchange = l.exchange
"""

_MEASURES = ("open", "high", "low", "close", "volume")
_NUMBER = "CASE WHEN json_type(j, '$.{0}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(j ->> '$.{0}' AS DOUBLE) END AS {0}"
# The stored documents, and those of the dump whose ids are not stored.
RESTORED_CANDLES = f"""
WITH d AS (SELECT line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM candle_export),
r AS (SELECT line_no, j ->> '$._id."$oid"' AS doc_id, TRY_CAST(j ->> '$.timestamp."$date"' AS TIMESTAMPTZ) AS ts,
             j ->> '$.exchange' AS exchange, j ->> '$.coinName' AS symbol, {", ".join(_NUMBER.format(m) for m in _MEASURES)} FROM d),
u AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY line_no DESC) AS rn FROM r
      WHERE doc_id IS NOT NULL AND ts IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL)
SELECT _id AS doc_id, "timestamp" AS ts, exchange, coinName AS symbol, {", ".join(_nan_to_null(m, m) for m in _MEASURES)}, false AS restored FROM candles
UNION ALL
SELECT doc_id, ts, exchange, symbol, {", ".join(_MEASURES)}, true FROM u WHERE rn = 1 AND doc_id NOT IN (SELECT _id FROM candles WHERE _id IS NOT NULL)
"""

# Stored, restored and fetched candles, one version of each: fetched over stored, then the latest run, the later feed and
# the last place in the response, or the greatest document id.
_LATER_DECODE = CANDLE_DECODE.replace("FROM responses", "FROM later_responses")
SHARED_HISTORY = f"""
WITH f AS (SELECT exchange, symbol, CAST(ts AS TIMESTAMPTZ) AS ts, {", ".join(_MEASURES)}, run_id, 0 AS feed, pos FROM ({CANDLE_DECODE})
           UNION ALL
           SELECT exchange, symbol, CAST(ts AS TIMESTAMPTZ), {", ".join(_MEASURES)}, run_id, 1, pos FROM ({_LATER_DECODE})),
s AS ({RESTORED_CANDLES}),
v AS (SELECT exchange, symbol, ts, {", ".join(_MEASURES)}, 'fetched' AS source, 1 AS fetched, run_id, feed, pos, '' AS doc_id FROM f
      UNION ALL
      SELECT exchange, symbol, CAST(ts AS TIMESTAMPTZ), {", ".join(_MEASURES)}, CASE WHEN restored THEN 'restored' ELSE 'stored' END, 0, 0, 0, 0, doc_id FROM s)
SELECT exchange, symbol, ts, {", ".join(_MEASURES)}, source
FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY fetched DESC, run_id DESC, feed DESC, pos DESC, doc_id DESC) AS rn FROM v)
WHERE rn = 1
"""

DAILY_CANDLES = f"""
WITH h AS (SELECT *, CAST(ts AS DATE) AS day FROM ({SHARED_HISTORY})),
p AS (SELECT exchange, symbol, day, ts AS peak_at, volume AS peak_volume, high AS peak_high, low AS peak_low
      FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, day ORDER BY volume DESC, ts) AS rn FROM h WHERE volume IS NOT NULL)
      WHERE rn = 1)
SELECT h.exchange, h.symbol, h.day, count(*) AS n_candles, arg_min(open, ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume, sum(volume * (high + low) / 2) AS notional,
       any_value(peak_at) AS peak_at, any_value(peak_volume) AS peak_volume, any_value(peak_high) AS peak_high, any_value(peak_low) AS peak_low
FROM h LEFT JOIN p ON h.exchange = p.exchange AND h.symbol = p.symbol AND h.day = p.day
GROUP BY h.exchange, h.symbol, h.day
"""

# Each missing hour by itself, counted along its hole; every 480th starts a request.
REFETCH_GAPS = f"""
WITH h AS (SELECT DISTINCT exchange, symbol, epoch(ts)::BIGINT // 3600 AS hour FROM ({SHARED_HISTORY}) WHERE year(ts) <> 1970),
m AS (SELECT exchange, symbol, min(hour) AS first FROM h JOIN ({QUOTE_MARKETS}) USING (exchange, symbol) GROUP BY exchange, symbol),
e AS (SELECT exchange, symbol, unnest(generate_series(first, (SELECT max(hour) FROM h))) AS hour FROM m),
g AS (SELECT * FROM e ANTI JOIN h USING (exchange, symbol, hour)),
n AS (SELECT *, hour - row_number() OVER (PARTITION BY exchange, symbol ORDER BY hour) AS hole FROM g),
k AS (SELECT *, (row_number() OVER (PARTITION BY exchange, symbol, hole ORDER BY hour) - 1) // 480 AS request FROM n)
SELECT exchange, symbol, min(hour) * 3600000 AS since_ms, CAST(count(*) AS INTEGER) AS n_candles
FROM k GROUP BY exchange, symbol, hole, request
"""

RUN_STATUS = """
WITH o AS (SELECT run_id, exchange, symbol,
                  min(landed_at) FILTER (error IS NULL AND (NOT skip OR len(ohlcv) >= n_candles)) AS obtained_at
           FROM responses GROUP BY run_id, exchange, symbol)
SELECT *, CASE WHEN obtained_at IS NULL THEN 'missing' WHEN obtained_at < to_timestamp(run_id + 3600) THEN 'in_time' ELSE 'late' END AS status
FROM o
"""
