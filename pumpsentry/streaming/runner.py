"""Building blocks for the streaming jobs.

Every streaming job here is a Structured Streaming query whose sink is
``foreachBatch``.  Exactly-once output comes from two rules:

* every write made for micro-batch ``n`` goes to partition ``batch_id=n`` and
  replaces it, so a batch replayed after a failure rewrites the same rows;
* a batch reads only state written by earlier batches (``batch_id < n``), so
  a replay sees exactly what the first attempt saw.

Progress (which source files were consumed) lives in the query checkpoint.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.plans import store as ST

BATCH_COL = "batch_id"
DELETED_COL = "deleted"


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files in ``folder`` with a declared schema; ``file_glob`` picks files by name."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the table ``<name>.parquet``, be it one file or a folder of part files."""
    path = f"{tables_dir}/{name}.parquet"
    if ST.is_folder(spark, path):
        return stream_source(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_source(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop (restartable from the checkpoint)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchTable:
    """A table appended to by micro-batches, one replaceable partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        rows = df.select(*self.schema.names).withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        ST.write_partitioned(rows, self.path, [BATCH_COL])

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        df = ST.read_table(self.spark, self.path, full)
        if before is not None:
            df = df.where(F.col(BATCH_COL) < F.lit(int(before)))
        if upto is not None:
            df = df.where(F.col(BATCH_COL) <= F.lit(int(upto)))
        return df


class KeyedState(BatchTable):
    """Latest row per key across batches; a row flagged ``deleted`` removes the key."""

    def __init__(self, spark: SparkSession, path: str, keys, schema: T.StructType):
        full = T.StructType(list(schema.fields) + [T.StructField(DELETED_COL, T.BooleanType())])
        super().__init__(spark, path, full)
        self.keys = list(keys)
        self.payload = [f.name for f in schema.fields if f.name not in self.keys]

    def upsert(self, batch_id: int, present: DataFrame, affected: DataFrame) -> None:
        """Write current rows for every affected key: ``present`` rows, tombstones for the rest."""
        gone = (affected.select(*self.keys).distinct()
                .join(present.select(*self.keys), self.keys, "left_anti"))
        tombs = gone.select(*self.keys, *[F.lit(None).cast(self.schema[c].dataType).alias(c)
                                          for c in self.payload], F.lit(True).alias(DELETED_COL))
        rows = present.select(*self.keys, *self.payload, F.lit(False).alias(DELETED_COL)).unionByName(tombs)
        self.write(batch_id, rows)

    def current(self, before: int | None = None) -> DataFrame:
        """Live rows: the latest version of each key, tombstones dropped."""
        df = self.read(before=before)
        latest = F.max_by(F.struct(*self.payload, DELETED_COL), F.col(BATCH_COL)).alias("_l")
        return (df.groupBy(*self.keys).agg(latest)
                .where(~F.col(f"_l.{DELETED_COL}"))
                .select(*self.keys, *[F.col(f"_l.{c}").alias(c) for c in self.payload]))
