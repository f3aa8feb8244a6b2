"""Readers for the stored tables, always with a declared schema.

Each reader takes the folder that holds ``<name>.parquet`` (or an explicit
path) so the same code reads a local export or a cluster-wide table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pumpsentry.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_stored_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candles", schemas.STORED_CANDLES)


def read_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "markets", schemas.MARKETS)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses", schemas.RESPONSES)


def read_stored_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alerts", schemas.STORED_ALERTS)


def read_series_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_labels", schemas.SERIES_LABELS)


def read_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trees", schemas.TREES)
