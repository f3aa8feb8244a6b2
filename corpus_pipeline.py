"""The training-corpus pipeline: from raw documents to a clean, mixed and sharded corpus.

Every stage reads the Parquet table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpsentry.llm.common import read_table, written
from pumpsentry.llm.decontamination import drop_contaminated
from pumpsentry.llm.mixing import mix_documents
from pumpsentry.llm.sharding import shard_documents
from pumpsentry.llm.simhash import drop_near_duplicates
from pumpsentry.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_documents),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the documents kept, with ``size``, ``shard`` and ``slot``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
