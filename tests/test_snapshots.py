"""Tables that change by whole commits; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pumpsentry.plans.snapshots import SnapshotTable

SCHEMA = "day string, name string, n long"


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "t"), spark.createDataFrame([], SCHEMA).schema, ["day"], ["name"], "name")


def rows(spark, *data):
    return spark.createDataFrame(list(data), SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(table):
    return {os.path.join(d, f) for d, _, fs in os.walk(table.path) for f in fs if f.endswith(".parquet")}


def most(df):
    return df.groupBy("day", "name").agg(F.max("n").alias("n"))


def test_a_merge_leaves_other_partitions_alone(spark, table):
    assert content(table.read()) == []
    odd = "a/b=c %7B'é"
    table.merge(rows(spark, ("1", "a", 1), ("2", "a", 2), (None, "x", 3), (odd, "y", 4)), most)
    before = files(table)
    assert table.merge(rows(spark, ("2", "a", 5), ("2", "b", 1)), most) == [("2",)]
    assert content(table.read()) == sorted([("1", "a", 1), ("2", "a", 5), ("2", "b", 1), (None, "x", 3), (odd, "y", 4)], key=str)
    assert {f for f in before if "day=2" not in f} < files(table)
    assert content(table.read([("1",), (odd,)])) == sorted([("1", "a", 1), (odd, "y", 4)], key=str)
    for _ in range(3):  # merging the same again changes nothing, and old files go away
        table.merge(rows(spark, ("2", "a", 5)), most)
    assert len(files(table)) <= len(before) + 1


def test_a_reader_keeps_its_snapshot_and_a_failed_commit_leaves_no_trace(spark, table):
    table.replace(rows(spark, ("1", "a", 1), ("2", "a", 1)))
    reader = table.read()
    table.replace(rows(spark, ("1", "b", 2), ("1", "c", 2)))
    assert content(reader) == [("1", "a", 1), ("2", "a", 1)]
    fails = rows(spark, ("1", "d", 3)).withColumn("n", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(fails)
    assert content(table.read()) == [("1", "b", 2), ("1", "c", 2), ("2", "a", 1)]


def test_partitions_are_emptied(spark, table):
    table.replace(rows(spark, ("1", "a", 1), ("2", "a", 1)))
    table.replace(rows(spark, ("2", "b", 1)), touched=[("1",)])
    assert content(table.read()) == [("2", "b", 1)]
    table.replace(rows(spark), touched=[("2",)])
    assert content(table.read()) == []
