"""Written tables: the alert store and the candle store.

Appends are idempotent: every write goes to a partition owned by one run
(the run hour for alerts, the fetch run for candles) and replaces only that
partition, so a rerun or a restart after a failure rewrites the same rows
instead of adding copies.  An empty batch writes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.plans.snapshots import SnapshotTable
from pumpsentry.sources import schemas

RUN_COL = "run_key"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    A ``rebalance`` on the partition columns first clusters the rows by
    store partition, so each task writes few files; adaptive execution splits
    a partition that holds very many rows (a hot market's day) over several
    tasks and merges small ones, keeping file sizes even.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema; a table never written reads as empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting lineage and fixing the rows."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class AlertStore:
    """An alert table made of a read-only base export plus appended run partitions.

    ``base`` is the stored form (``_id, timestamp, exchange, coinName``).
    Appended rows live under ``path`` partitioned by ``run_key`` (the run's
    start in epoch seconds).  Each run is one commit, so a reader sees all of
    its alerts or none.  ``prior(run)`` is every alert written before
    ``run``, so re-running a run sees the same alerts and rewrites the same
    partition.
    """

    def __init__(self, spark: SparkSession, base: DataFrame | None, path: str):
        self.spark = spark
        self.base = base
        schema = T.StructType(list(schemas.ALERTS.fields) + [T.StructField(RUN_COL, T.StringType())])
        self.table = SnapshotTable(spark, path, schema, [RUN_COL])

    @staticmethod
    def run_key(as_of: _dt.datetime) -> str:
        return str(int(as_of.timestamp()))

    def appended(self) -> DataFrame:
        return self.table.read()

    def whole(self) -> DataFrame:
        """The alert table: ``run_id`` (null for the base), ``detected_at, exchange, symbol``."""
        base = self.base.select(F.lit(None).cast("long").alias("run_id"), F.col("timestamp").alias("detected_at"), "exchange",
                                F.col("coinName").alias("symbol"))
        return base.unionByName(self.appended().select(F.col(RUN_COL).cast("long").alias("run_id"), "detected_at", "exchange", "symbol"))

    def prior(self, as_of: _dt.datetime | None = None) -> DataFrame:
        """Alerts in stored form (``coinName`` etc.), up to the given run."""
        parts = []
        if self.base is not None:
            parts.append(self.base.select("_id", "timestamp", "exchange", "coinName"))
        app = self.appended()
        if as_of is not None:
            app = app.where(F.col(RUN_COL).cast("long") < int(self.run_key(as_of)))
        parts.append(app.select(F.concat(F.lit("run-"), F.col(RUN_COL), F.lit("-"), F.col("symbol")).alias("_id"),
                                F.col("detected_at").alias("timestamp"), "exchange",
                                F.col("symbol").alias("coinName")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def publish(self, alerts: DataFrame, as_of: _dt.datetime, staging: str) -> DataFrame:
        """Fix the run's new alerts in ``staging``, append them if there are any, return them."""
        fixed = materialize(self.spark, alerts.select("detected_at", "exchange", "symbol"), staging)
        # If an earlier pass over this run had alerts that its data no longer give, they go.
        self.table.replace(fixed.withColumn(RUN_COL, F.lit(self.run_key(as_of))), [(self.run_key(as_of),)])
        return fixed


STORE_PARTITIONS = ["exchange", "date", "batch"]


def candle_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The appended candles (``ts, exchange, symbol``, measures) by exchange, candle date and the batch that wrote them."""
    schema = T.StructType([*schemas.CANDLE_STORE.fields, T.StructField("batch", T.StringType())])
    return SnapshotTable(spark, path, schema, STORE_PARTITIONS, ["symbol", "ts"])


def replace_batches(spark: SparkSession, candles: DataFrame, path: str, batches: Iterable[str]) -> None:
    """Store ``candles`` as the whole content of ``batches``, in one commit."""
    table = candle_store(spark, path)
    table.replace(candles.withColumn("date", F.to_date("ts")), table.held(batch=batches))


def read_candle_store(spark: SparkSession, path: str) -> DataFrame:
    return candle_store(spark, path).read()
