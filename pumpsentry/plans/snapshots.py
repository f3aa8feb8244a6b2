"""Tables that change by whole commits, one partition at a time.

A commit writes the new content of the partitions it touches to a folder of its own.  Then it replaces the file
``_CURRENT``, which says where each partition's rows lie, by a single rename.  So a reader sees all of a commit or none
of it, the files of all other partitions stay as they are, and a commit that fails halfway leaves no trace.  A table
has one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how a null is written in a partition's folder name
_COMMIT = "commit"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if there is none."""
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place of the old one, in a single rename where the file system has one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, target = _file_system(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, overwrite)
    except Exception:
        # File systems without FileContext support: plain rename, replacing the file if it is refused.
        if not fs.rename(draft, target):
            fs.delete(target, False)
            fs.rename(draft, target)


class SnapshotTable:
    """A Parquet table under ``path`` with the columns of ``schema``, dealt into partitions by ``partitions``.

    Rows are sorted by ``order`` within each partition.  With ``lookup``, files carry a Bloom filter on that column, so
    that a search for a few of its values skips the files and row groups without them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partitions: Iterable[str],
                 order: Iterable[str] = (), lookup: str | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.partitions, self.order, self.lookup = list(partitions), list(order), lookup
        self._made: set[str] = set()  # partition folders that this object wrote
        self._replaced: list[str] = []  # those that the latest commit replaced; a reader may still be at them

    def _live(self) -> dict[str, str]:
        """Folder of each partition, by its path below a commit, to the commit that wrote it."""
        return json.loads(read_text(self.spark, os.path.join(self.path, "_CURRENT")) or "{}")

    def _values(self, folder: str) -> tuple[str, ...]:
        return tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/"))

    def read(self, only: Iterable[tuple] | None = None) -> DataFrame:
        """All rows, or those of the partitions ``only`` (tuples of their values as text), as of the latest commit."""
        live = self._live()
        if only is not None:
            wanted = {tuple(map(str, v)) for v in only}
            live = {f: c for f, c in live.items() if self._values(f) in wanted}
        if not live:
            return self.spark.createDataFrame([], self.schema)
        data = os.path.join(self.path, "data")
        folders = [os.path.join(data, f"{_COMMIT}={c}", f) for f, c in live.items()]
        return self.spark.read.schema(self.schema).option("basePath", data).parquet(*folders).select(*self.schema.names)

    def touched(self, rows: DataFrame) -> list[tuple]:
        """The partitions that ``rows`` fall into."""
        cols = [F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for c in self.partitions]
        return [tuple(r) for r in rows.select(*cols).distinct().collect()]

    def held(self, **values) -> list[tuple]:
        """The partitions that exist now, with one of the given values in each named partition column."""
        wanted = [(self.partitions.index(c), set(map(str, v))) for c, v in values.items()]
        return [v for v in map(self._values, self._live()) if all(v[i] in among for i, among in wanted)]

    def replace(self, rows: DataFrame, touched: Iterable[tuple] = (), dealt: bool = False) -> None:
        """Make ``rows`` the whole content of the partitions they fall into; those in ``touched`` without rows are emptied.

        With ``dealt``, each partition's rows already lie in few tasks, and are written from there.
        """
        commit = uuid.uuid4().hex[:12]
        root = os.path.join(self.path, "data", f"{_COMMIT}={commit}")
        rows = rows.select(*self.schema.names)
        writer = ((rows if dealt else rows.hint("rebalance", *self.partitions))
                  .sortWithinPartitions(*self.partitions, *self.order).write.partitionBy(*self.partitions))
        if self.lookup:
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.lookup}", "true")
        writer.parquet(root)
        written, live, gone = self._folders(root), self._live(), {tuple(map(str, t)) for t in touched}
        kept = {f: c for f, c in live.items() if f not in written and self._values(f) not in gone}
        if not written and len(kept) == len(live):
            return
        replace_text(self.spark, os.path.join(self.path, "_CURRENT"), json.dumps(kept | dict.fromkeys(written, commit)))
        for folder in self._replaced:
            fs, jpath = _file_system(self.spark, folder)
            fs.delete(jpath, True)
        old = [os.path.join(self.path, "data", f"{_COMMIT}={c}", f) for f, c in live.items() if f not in kept]
        self._replaced = [f for f in old if f in self._made]
        self._made = (self._made - set(old)) | {os.path.join(root, f) for f in written}

    def _folders(self, root: str) -> set[str]:
        fs, jpath = _file_system(self.spark, root)
        found = [("", jpath)]
        for _ in self.partitions:
            found = [(f"{name}/{s.getPath().getName()}".lstrip("/"), s.getPath()) for name, at in found
                     for s in fs.listStatus(at) if s.isDirectory() and "=" in s.getPath().getName()]
        return {name for name, _ in found}

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], dealt: bool = False) -> list[tuple]:
        """Add ``rows``: each partition they fall into becomes ``combine`` of its old and new rows.  Returns these partitions.

        ``dealt`` says that ``combine`` leaves each partition's rows in few tasks (see ``replace``).
        """
        touched = self.touched(rows)
        if touched:
            self.replace(combine(self.read(touched).unionByName(rows.select(*self.schema.names))), touched, dealt)
        return touched


def bucket(count: int, *keys: str) -> Column:
    """One of ``count`` buckets by the values of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
