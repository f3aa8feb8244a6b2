"""Scoring with an additive tree ensemble given as a table.

The model table has one row per node: ``tree_id, node_id, feature, threshold,
left_id, right_id, missing_id, leaf``.  At an inner node the row goes to
``missing_id`` when the feature is null, to ``left_id`` when
``feature < threshold`` and to ``right_id`` otherwise; a node without a feature
ends the walk with its leaf.  A tree whose walk meets a null where it needs a
threshold, a child or a leaf adds 0.  The margin is the sum of the leaves
reached, and a series is flagged when the margin is above 0.

A validated model is flattened into node arrays, shipped once per task, and all
rows of a batch walk down each tree together.  Only one row per series crosses
to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.sources.schemas import FEATURE_COLUMNS, SERIES_KEY


class ModelError(ValueError):
    """The tree table is not a valid model."""


@dataclass(frozen=True)
class Node:
    tree_id: int
    node_id: int
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    missing_id: int | None
    leaf: float | None


@dataclass(frozen=True)
class TreeModel:
    trees: dict  # tree_id -> {node_id: Node}
    feature_columns: tuple

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees.values())


def load_model(trees: DataFrame, feature_columns=FEATURE_COLUMNS, max_nodes: int = 2_000_000) -> TreeModel:
    """Collect and validate a tree table; a table of more than ``max_nodes`` nodes is refused, not cut."""
    distinct = trees.select("tree_id", "node_id", "feature", "threshold", "left_id", "right_id",
                            "missing_id", "leaf").dropDuplicates(["tree_id", "node_id"])
    n = distinct.count()
    if n > max_nodes:
        raise ModelError(f"model has {n} nodes, above the limit of {max_nodes}")
    nodes = [Node(*r) for r in distinct.collect()]
    return build_model(nodes, feature_columns)


def build_model(nodes, feature_columns=FEATURE_COLUMNS) -> TreeModel:
    trees: dict = {}
    for nd in nodes:
        if nd.tree_id is None or nd.node_id is None:
            raise ModelError("tree_id and node_id must be present")
        trees.setdefault(nd.tree_id, {})[nd.node_id] = nd
    allowed = set(feature_columns)
    for tid, tree in trees.items():
        for nd in tree.values():
            if nd.feature is not None and nd.feature not in allowed:
                raise ModelError(f"tree {tid} node {nd.node_id}: unknown feature {nd.feature!r}")
            for child in (nd.left_id, nd.right_id, nd.missing_id):
                if child is not None and child not in tree:
                    raise ModelError(f"tree {tid} node {nd.node_id}: child {child} does not exist")
        _check_acyclic(tid, tree)
    return TreeModel(trees=dict(sorted(trees.items())), feature_columns=tuple(feature_columns))


def _check_acyclic(tid, tree):
    state: dict = {}
    stack = [(0, False)] if 0 in tree else []
    while stack:
        nid, done = stack.pop()
        if done:
            state[nid] = 2
            continue
        if state.get(nid) == 2:
            continue
        if state.get(nid) == 1:
            raise ModelError(f"tree {tid} has a cycle through node {nid}")
        state[nid] = 1
        stack.append((nid, True))
        nd = tree[nid]
        if nd.feature is not None:
            for child in {nd.left_id, nd.right_id, nd.missing_id} - {None}:
                if state.get(child) == 1:
                    raise ModelError(f"tree {tid} has a cycle through node {child}")
                if state.get(child) != 2:
                    stack.append((child, False))


def _score_pandas(model: TreeModel, key_cols, out_schema):
    # Flatten the model into arrays indexed by a global node number.
    index = {}
    for tid, tree in model.trees.items():
        for nid in tree:
            index[(tid, nid)] = len(index)
    nowhere = len(index)  # stands for a missing node: a leaf of 0
    n = nowhere + 1
    feat = np.full(n, -1, dtype=np.int64)
    thr = np.zeros(n)
    left = np.zeros(n, dtype=np.int64)
    right = np.zeros(n, dtype=np.int64)
    miss = np.zeros(n, dtype=np.int64)
    leaf = np.zeros(n)
    fpos = {c: i for i, c in enumerate(model.feature_columns)}
    roots = []
    for tid, tree in model.trees.items():
        roots.append(index.get((tid, 0), nowhere))
        for nid, nd in tree.items():
            g = index[(tid, nid)]
            if nd.feature is None:
                leaf[g] = 0.0 if nd.leaf is None else nd.leaf
            else:
                feat[g] = fpos[nd.feature]
                miss[g] = index.get((tid, nd.missing_id), nowhere)
                if nd.threshold is None:
                    left[g] = right[g] = nowhere
                else:
                    thr[g] = nd.threshold
                    left[g] = index.get((tid, nd.left_id), nowhere)
                    right[g] = index.get((tid, nd.right_id), nowhere)
    roots_arr = np.array(roots, dtype=np.int64)
    feature_columns = list(model.feature_columns)

    def run(batches):
        for pdf in batches:
            x = pdf[feature_columns].to_numpy(dtype=float, na_value=np.nan)
            margin = np.zeros(len(pdf))
            rows = np.arange(len(pdf))
            for root in roots_arr:
                cur = np.full(len(pdf), root, dtype=np.int64)
                while True:
                    inner = feat[cur] >= 0
                    if not inner.any():
                        break
                    v = x[rows, np.where(inner, feat[cur], 0)]
                    nxt = np.where(np.isnan(v), miss[cur], np.where(v < thr[cur], left[cur], right[cur]))
                    cur = np.where(inner, nxt, cur)
                margin = margin + leaf[cur]
            out = pdf[key_cols].copy()
            out["margin"] = margin
            out["pumped"] = (margin > 0).astype("int32")
            yield out[[f.name for f in out_schema.fields]]

    return run


def score(features: DataFrame, model: TreeModel, keep=()) -> DataFrame:
    """``exchange, symbol, <keep...>, margin, pumped`` for every feature row."""
    key_cols = [*SERIES_KEY, *keep]
    out_schema = T.StructType([features.schema[c] for c in key_cols]
                              + [T.StructField("margin", T.DoubleType()),
                                 T.StructField("pumped", T.IntegerType())])
    cols = features.select(*key_cols, *[F.col(c).cast("double") for c in model.feature_columns])
    return cols.mapInPandas(_score_pandas(model, key_cols, out_schema), out_schema)


def flagged(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("pumped") == 1).select(*SERIES_KEY, "margin")
