"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch holds the SKETCH_SIZE smallest distinct hashes of all runs of SHINGLE_WORDS words, in ascending order.  Two
sketches tell how alike their texts are, how much of one lies in the other and how many distinct shingles each has,
without the texts.  The sketch of a text in parts is the sketch of the parts' sketches, so parts can be read anywhere.

Sketches are columns of type array<bigint>, so they are compared and merged by built-in functions.  Words are runs
without white space.  A text with fewer words than a shingle is one shingle; a null or blank text has an empty sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 63  # so that hashes sort alike with and without a sign
_KNOWN_WORDS = 1 << 20  # word hashes that a task remembers
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_WORDS = _WordHashes()


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every shingle of a text, repeats included."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.int64)
    w = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(width, len(w))
    h = np.full(len(w) - width + 1, width, np.uint64)
    for i in range(width):
        h = (h ^ w[i: i + len(h)]) * _STEP
        h ^= h >> np.uint64(32)
    h *= _STEP
    return (h >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@lru_cache(maxsize=8)  # neighbouring rows often share a text
def sketch(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(text))[:SKETCH_SIZE]


def sketch_texts(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the texts in ``columns`` replaced by their sketches; all other columns stay."""
    kind = T.ArrayType(T.LongType(), False)
    schema = T.StructType([T.StructField(f.name, kind, False) if f.name in columns else f for f in df.schema.fields])

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                rows = zip(*(part.column(c).to_pylist() for c in columns), strict=True)
                found = list(zip(*([sketch(t) for t in row] for row in rows), strict=True))
                out = dict(zip(part.schema.names, part.columns, strict=True))
                for c, sketches in zip(columns, found, strict=True):
                    ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
                    out[c] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return df.mapInArrow(run, schema)


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)


def merge_sketches(parts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One sketch for all rows with the same ``keys``.

    Each partition passes on only the smallest hashes of a key, so a key with very many parts doesn't gather them.
    Keys whose parts are all empty have no row.
    """
    hashes = parts.select(*keys, F.explode(column).alias("_hash")).distinct()
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    return (hashes.withColumn("_nth", nth).where(F.col("_nth") <= SKETCH_SIZE)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("_hash")).alias(column)))


def distinct_shingles(a: Column) -> Column:
    """The number of distinct shingles: exact below SKETCH_SIZE, else estimated from the largest hash kept."""
    density = F.element_at(a, SKETCH_SIZE) / F.lit(2.0 ** HASH_BITS)
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise((SKETCH_SIZE - 1) / density)


def resemblance(a: Column, b: Column) -> Column:
    """Shared shingles as a share of all shingles of both texts; 1 for two empty sketches.

    Exact if both sketches hold all shingles of their texts.  Otherwise the smallest hashes of both together are a
    fair sample, and the share is taken among them; its standard error is at most 0.5 / sqrt(SKETCH_SIZE).
    """
    whole = (F.size(a) < SKETCH_SIZE) & (F.size(b) < SKETCH_SIZE)
    sample = F.slice(F.array_sort(F.array_union(a, b)), 1, F.when(whole, 2 * SKETCH_SIZE).otherwise(SKETCH_SIZE))
    shared = F.size(F.array_intersect(sample, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(sample))


def containment(a: Column, b: Column) -> Column:
    """The share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    both = distinct_shingles(merged(a, b))
    share = F.least(F.lit(1.0), resemblance(a, b) * both / distinct_shingles(a))
    return F.when(F.size(a) == 0, 1.0).otherwise(share)


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
