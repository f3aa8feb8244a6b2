"""Ranked lexical search: the best documents for each query, by how often and how rarely its terms occur.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.  A term counts more
the fewer documents hold it, and less for each further occurrence and in long documents (BM25, in whole numbers).

The documents are read once into an index of the queries' terms.  Each part of the index then ranks its own documents
with sequential reads only (Fagin's NRA): every term has a list of documents by falling score; all lists of a query
are read from the top, and each document has a least and a greatest possible score.  Reading goes on until no
document can still enter the result, and all scores in it are known exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table, written

# Bytes of UTF-8 that are no part of a term become spaces, capital letters small ones.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

QUERY_TERMS = 500_000  # distinct (query, term) pairs of one pass over the documents; further queries take another pass
PART_POSTINGS = 2_000_000  # (term, document) pairs that a task ranks at once
FIRST_READ = 256  # documents read from each list at first; each further read doubles what has been read


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def query_blocks(queries: DataFrame, limit: int = QUERY_TERMS) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Queries (id, text) in blocks of at most ``limit`` terms, or of one query that has more."""
    ids, texts, n = [], [], 0
    for query_id, text in queries.toLocalIterator():
        own = sorted(set(terms(text)))
        if ids and n + len(own) > limit:
            yield ids, texts
            ids, texts, n = [], [], 0
        ids.append(query_id)
        texts.append(own)
        n += len(own)
    if ids:
        yield ids, texts


_INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and how often it has each term of ``vocabulary`` that it holds."""
    names = ["doc_id", "n", "terms", "counts"]

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 1024):
                part = b.slice(at, 1024)
                sizes, held, counts = [], [], []
                for text in part.column(1).to_pylist():
                    found = terms(text)
                    known = np.fromiter((vocabulary.get(t, -1) for t in found), np.int32, len(found))
                    kinds, times = np.unique(known[known >= 0], return_counts=True)
                    sizes.append(len(found))
                    held.append(kinds)
                    counts.append(times.astype(np.int32))
                ends = pa.array(np.cumsum([0, *map(len, held)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (held, counts))],
                    names=names)

    return docs.mapInArrow(run, _INDEX)


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def documents_with_terms(index: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of a vocabulary of ``size`` terms."""
    def run(batches):
        found = np.zeros(size, np.int64)
        for b in batches:
            found += np.bincount(_flat(b.column(0)), minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(found[held])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for term, n in index.select("terms").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the ``k`` highest sums of scores above 0, ties to the smaller of ``ids``.

    ``lists`` has, for each term, documents (places in ``ids``) and their scores, greatest first.
    """
    least = np.zeros(len(ids), np.int64)
    read, goal = 0, FIRST_READ
    while True:
        more = np.zeros(len(ids), np.int64)  # what the unread parts of the lists can still add to each document
        for docs, scores in lists:
            least[docs[read: goal]] += scores[read: goal]
            if goal < len(docs):
                more += scores[goal]
                more[docs[:goal]] -= scores[goal]
        top = np.flatnonzero(least >= np.partition(least, -k)[-k]) if len(least) > k else np.arange(len(least))
        top = top[np.lexsort((ids[top], -least[top]))][:k]
        if not more[top].any():
            rest = least + more
            rest[top] = -1
            last = least[top[-1]] if len(top) else 0
            # Another document with the last one's score may have a smaller id; its own score is then still open.
            if not (rest > last).any() and not more[rest == last].any():
                top = top[least[top] > 0]
                return top, least[top]
        read, goal = goal, 2 * goal


def _rank_parts(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best ``k`` documents of every query in each part of an index."""
    def rank(ids, sizes, held, counts, ends):
        m = 10 + 90 * sizes * n_docs // n_terms
        doc = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        score = weights[held] * (1_000_000_000 * counts // (1000 * counts + 8 * m[doc]))
        order = np.lexsort((-score, held))
        doc, score, held = doc[order], score[order], held[order]
        for number, own in enumerate(queries):
            first, last = np.searchsorted(held, own), np.searchsorted(held, own, "right")
            lists = [(doc[a:z], score[a:z]) for a, z in zip(first.tolist(), last.tolist(), strict=True) if a < z]
            if lists:
                top, found = best_documents(lists, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), number, np.int32)), pa.array(ids[top]), pa.array(found)],
                                                 names=["query", "doc_id", "score"])

    def run(batches):
        held, n = [], 0
        for b in batches:
            held.append(b)
            n += len(_flat(b.column(2)))
            if n >= PART_POSTINGS:
                yield from rank(*joined(held))
                held, n = [], 0
        if held:
            yield from rank(*joined(held))

    def joined(parts):
        ids, sizes = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in (0, 1))
        terms, counts = (np.concatenate([_flat(p.column(i)) for p in parts]).astype(np.int64) for i in (2, 3))
        lengths = np.concatenate([p.column(2).value_lengths().to_numpy() for p in parts])
        return ids, sizes, terms, counts, np.cumsum(lengths)

    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``queries`` (item_id, text) its ``k`` best documents.

    Only documents (doc_id, text) with a score above 0 count; equal scores rank by doc_id.  Documents with a null id
    take no part.  Null texts have no terms.  Repeated rows each have a place of their own, in documents and queries.
    """
    spark, found = docs.sparkSession, []
    docs, queries = docs.where("doc_id IS NOT NULL").select("doc_id", "text"), queries.select("item_id", "text")
    for ids, texts in query_blocks(queries):
        vocabulary = {t: i for i, t in enumerate(sorted({t for own in texts for t in own}))}
        index = written(index_terms(docs, vocabulary), "search-index")
        n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                            for df in documents_with_terms(index, len(vocabulary)).tolist()], np.int64)
        own = [np.array([vocabulary[t] for t in q], np.int64) for q in texts]
        parts = index.where(F.size("terms") > 0).mapInArrow(_rank_parts(own, weights, n_docs, n_terms, k), "query int, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found.append(parts.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "query")
                     .select("item_id", "rank", "doc_id", "score"))
    if not found:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    out = found[0]
    for block in found[1:]:
        out = out.union(block)
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
