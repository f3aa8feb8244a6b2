"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import packed, read_table, utf8_size, with_running_total

SHARDS = 40
# Bytes that a record takes beside its text: id and length.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    return utf8_size(text) + RECORD_OVERHEAD


def shard_by_size(df: DataFrame, shards: int, size: Column, order: list[Column]) -> DataFrame:
    """Deal all rows into ``shards`` contiguous runs of ``order`` with sizes as equal as whole rows allow.

    A row belongs to the shard in whose equal share of all bytes it starts, so a shard differs from the share by at
    most one row at either end.  Added columns: ``size`` (long), ``shard`` (int) and ``slot`` (long, gapless from 0
    within the shard, in ``order``); columns of ``df`` with these names are replaced.  A row larger than a share can
    leave the next shards empty.  Repeated rows and rows with null keys are rows like any other.
    """
    keys = [f"key{i}" for i in range(len(order))]
    rows = df.select(packed(df, "size", "shard", "slot"), size.cast("long").alias("size"),
                     *[c.alias(k) for c, k in zip(order, keys, strict=True)])
    run = with_running_total(rows, keys, "size")
    total = run.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 1
    # Decimal product: bytes times shards may pass the range of a long.
    share = (F.col("before").cast("decimal(38,0)") * shards / F.lit(total).cast("decimal(20,0)")).cast("int")
    run = run.withColumn("shard", F.least(share, F.lit(shards - 1)))
    firsts = run.groupBy("shard").agg(F.min("row").alias("first"))  # one row per shard
    return (run.join(F.broadcast(firsts), "shard")
            .select("record.*", "size", "shard", (F.col("row") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size it counts for and a checksum of its text."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", record_size(F.col("text")).alias("_bytes"),
                        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    out = shard_by_size(sized, SHARDS, F.col("_bytes"), [F.col("doc_id"), F.col("text_crc32"), F.col("_bytes")])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents with their shard and slot."""
    # Range bounds are drawn from a sample of the keys, which comes to the driver: a hash stands in for the text.
    return shard_by_size(docs, SHARDS, record_size(F.col("text")), [F.col("doc_id"), F.xxhash64("text")])
