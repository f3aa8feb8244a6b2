"""pumpsentry: pump-and-dump detection over exchange candle (OHLCV) data on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus a few jobs that
wire them to stored tables:

* ``sources``   – declared schemas, readers and writers for candles, responses,
                  markets, alerts, labels and tree models.
* ``functions`` – column-level helpers (NaN handling, safe returns, formatting).
* ``operators`` – the relational building blocks: normalization, the peak-volume
                  screen, series cleaning, returns, features, tree scoring,
                  alerting, ingest bookkeeping, quality and training.
* ``plans``     – composite pipelines (screened and unscreened detection,
                  hourly run, ingest, candle store maintenance, backtest).
* ``streaming`` – Structured Streaming versions of ingest and detection.
* ``jobs``      – one function per named job, taking ``(spark, tables_dir)``.
"""

from pumpsentry.config import DetectorConfig, FULL, SCREENED, SCREENED_FLOAT32

__all__ = ["DetectorConfig", "FULL", "SCREENED", "SCREENED_FLOAT32"]
