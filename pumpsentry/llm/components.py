"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsentry.llm.common import written


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the links (a, b) connect: each node with the smallest of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, label = at[: len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        x, y = label[u], label[v]
        apart = x != y
        if not apart.any():
            break
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, up := label[label]):
            label = up
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, link to the smallest node near it."""
    both = links.union(links.select("b", "a"))
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
    # Larger neighbours go to the smallest node around a.
    links = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
    least = written(links.groupBy("a").agg(F.min("b").alias("m")), "least")
    # Smaller neighbours go to the smallest of them.
    down = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return written(down.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); the root is the smallest node it reaches.

    Alternates the two star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until the
    links no longer change, which takes a number of rounds that grows with the logarithm of the graph.  Minima are
    taken before the shuffle and joined from written tables, so that a node with very many links is split over tasks.
    A graph without links gives no rows; links of a node with itself don't count.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, seen = _toward_smallest(links), now
