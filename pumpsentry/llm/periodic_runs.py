"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are identical) that no
neighbouring word extends.  All runs of a text come from its suffixes.  Suffixes that share more words are united
first; each class keeps its positions in order.  If two positions become neighbours in a class whose suffixes share
``l`` words, and lie at most ``l`` apart, their distance is the period of a run that ends where the shared words end.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6  # words
MIN_PERIODS = 4


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the order of all suffixes by that many first words, up to the full order."""
    n = len(words)
    ranks, span = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - span] = ranks[-1][span:] + 1
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (n + 1) + after, return_inverse=True)[1].astype(np.int32))
        span *= 2
    return ranks


def shared_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, l): suffixes next to each other in sorted order, and the number of first words that they share."""
    ranks = _ranks(words)
    order = np.empty(len(words), np.int64)
    order[ranks[-1]] = np.arange(len(words))
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[power], -1)
        shared += (rank[a + shared] == rank[b + shared]) * (1 << power)
    return a, b, shared


def _repeats(words: np.ndarray, width: int) -> bool:
    """Whether some run of ``width`` words may occur twice; never False if one does."""
    if len(words) <= width:
        return False
    h = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i: i + len(h)].astype(np.uint64)
    h.sort()
    return bool((h[1:] == h[:-1]).any())


def periodic_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words and ``min_periods`` (2 or more) periods.

    ``words`` are numbers that are equal where the words are.  Runs are in order of start, then period.
    """
    # The first two periods' starts share at least this many words in any run that counts.
    least = min(max(min_length, min_periods * q) - q for q in range(1, min_length + 1))
    if not _repeats(words, least):
        return []
    a, b, shared = shared_prefixes(words)
    near = np.flatnonzero(shared >= least)
    near = near[np.argsort(-shared[near], kind="stable")]
    home: dict[int, list[int]] = {}  # the class of each position
    first: dict[tuple[int, int], int] = {}  # (period, end) to start
    for x, y, l in zip(a[near].tolist(), b[near].tolist(), shared[near].tolist(), strict=True):
        large, small = home.setdefault(x, [x]), home.setdefault(y, [y])
        if len(large) < len(small):
            large, small = small, large
        reach = l // (min_periods - 1)
        for i, p in enumerate(small):
            at = bisect(large, p)
            # A neighbour from the smaller class was one before.
            if at and p - (q := large[at - 1]) <= reach and (i == 0 or q != small[i - 1]):
                key = p - q, p + l
                first[key] = min(q, first.get(key, q))
            if at < len(large) and (q := large[at]) - p <= reach and (i + 1 == len(small) or q < small[i + 1]):
                key = q - p, q + l
                first[key] = min(p, first.get(key, p))
            large.insert(at, p)
            home[p] = large
    return sorted((start, end - start, period) for (period, end), start in first.items()
                  if end - start >= max(min_length, min_periods * period))


def first_periods(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay if each run is cut down to its first period."""
    kept = np.ones(n, bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return kept


def collapse_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, length, period in words, numbered from 0) and ``collapsed``, the text without them.

    ``collapsed`` is every word that is not a repetition, joined by one space.  It takes the place of the text column,
    so that whole texts don't travel twice.  Words are runs without white space; a null text has none.  Columns of
    ``docs`` named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (column.lower(), "runs", "collapsed")]
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    out = docs.select(*[F.col(f"`{c}`") for c in kept], F.expr("CAST(NULL AS array<struct<start:bigint,length:bigint,period:bigint>>)")
                      .alias("runs"), F.lit(None).cast("string").alias("collapsed"))

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                found, texts = [], []
                for text in part.column(len(kept)).to_pylist():
                    words, number = (text or "").encode().split(), {}
                    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
                    runs = periodic_runs(ids)
                    if runs:
                        words = [words[i] for i in np.flatnonzero(first_periods(len(words), runs)).tolist()]
                    found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(found, runs_type), pa.array(texts, pa.string())],
                                                 names=[*kept, "runs", "collapsed"])

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`")).mapInArrow(run, out.schema)
