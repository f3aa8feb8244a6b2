"""Helpers shared by the corpus operations: table access, written intermediates, running totals."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.session import scratch_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage and fixes the rows, so a lost executor costs a reread and not a recomputation, and every
    later pass sees the same row order and numbering.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *but: str) -> Column:
    """All columns of ``df`` except ``but`` in one struct, so that working columns beside it cannot clash with them."""
    without = {c.lower() for c in but}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in without]
    return F.struct(*kept).alias("record") if kept else F.struct(F.lit(None).alias("none")).alias("record")


def utf8_size(text: Column) -> Column:
    """Bytes of a text in UTF-8; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_running_total(df: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """Global exclusive prefix sums of ``amount`` (a non-null long column) along ``order``, at any number of rows.

    The rows are dealt into sorted ranges and each range adds up its own rows while it is written.  One total per
    range then gives the start of every range.  Adds ``before``, the sum over all earlier rows, and ``row``, their
    number.  Rows that tie in ``order`` follow each other in an order that is fixed by the write.
    """
    spark = df.sparkSession
    schema = T.StructType([*df.schema.fields, *(T.StructField(c, T.LongType()) for c in ("_range", "_before", "_row"))])

    def add_up(batches):
        from pyspark import TaskContext

        index, total, rows = TaskContext.get().partitionId(), 0, 0
        for b in batches:
            if not (n := b.num_rows):
                continue
            amounts = b.column(amount)
            sums = pc.add(pc.cumulative_sum(amounts), total)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([index] * n, pa.int64()), pc.subtract(sums, amounts),
                 pa.array(range(rows, rows + n), pa.int64())], names=schema.names)
            total, rows = sums[-1].as_py(), rows + n

    held = written(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, schema), "running-total")
    # One row per range: as many as the shuffle has partitions, however many rows there are.
    totals = held.groupBy("_range").agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("rows")).collect()
    starts, total, rows = [], 0, 0
    for r in sorted(totals, key=lambda r: r["_range"]):
        starts.append((r["_range"], total, rows))
        total, rows = total + r["amount"], rows + r["rows"]
    offsets = spark.createDataFrame(starts, "_range long, _start long, _first long")
    return (held.join(F.broadcast(offsets), "_range")
            .select(*df.columns, (F.col("_before") + F.col("_start")).alias("before"),
                    (F.col("_row") + F.col("_first")).alias("row")))
