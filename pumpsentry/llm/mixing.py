"""Mixing sources to target weights through a tree of domain, language and source."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import packed, read_table, with_running_total

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mix:
    """Target weights and the budget.

    ``weights`` gives a node's weight among its siblings by its path from the root, e.g. ``("web", "en")``; other
    nodes weigh ``default_weight``.  ``budget`` is the number of tokens to select as a share of those available.  A
    leaf is used at most ``max_epochs`` times.  ``seed`` fixes the order of documents within each epoch.
    """

    weights: dict = field(default_factory=dict)
    default_weight: float = 1.0
    budget: float = 1.0
    max_epochs: int = 4
    seed: int = 42


# The open crawl is one domain; everything else was picked by hand and makes up the other, which gets more weight.
CRAWLED = ("src0",)
MIX = Mix(weights={
    ("crawl",): 1.0, ("curated",): 3.0,
    **{(d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 2.0))},
}, budget=0.8)
# The training corpus itself uses no document twice.
MIX_ONCE = Mix(weights=MIX.weights, budget=0.8, max_epochs=1)


def domain(source: Column) -> Column:
    return F.when(source.isin(*CRAWLED), "crawl").otherwise("curated")


def pour(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Split ``budget`` by ``weights``; what a child has no room for goes to its siblings, by their weights."""
    given, open_ = [0.0] * len(room), [i for i, r in enumerate(room) if r > 0]
    left = min(budget, sum(room))
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        if total <= 0:  # only nodes of weight 0 have room left
            break
        full = [i for i in open_ if given[i] + left * weights[i] / total >= room[i]]
        if not full:
            for i in open_:
                given[i] += left * weights[i] / total
            break
        for i in full:
            left -= room[i] - given[i]
            given[i] = room[i]
        open_ = [i for i in open_ if i not in set(full)]
    return given


def leaf_quotas(tokens: dict[tuple, int], mix: Mix) -> dict[tuple, float]:
    """Tokens to take from each leaf path.

    The budget runs down from the root.  A node's room is that of its whole subtree, so a shortage in one leaf is first
    made up by its siblings, and reaches the siblings of an ancestor only when all of the ancestor's subtree is used up.
    """
    quotas: dict[tuple, float] = {}

    def share(prefix: tuple, leaves: list[tuple], budget: float) -> None:
        if len(leaves) == 1 and leaves[0] == prefix:
            quotas[prefix] = budget
            return
        groups: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            groups.setdefault(leaf[: len(prefix) + 1], []).append(leaf)
        nodes = sorted(groups, key=str)
        room = [float(sum(tokens[x] for x in groups[n]) * mix.max_epochs) for n in nodes]
        for n, b in zip(nodes, pour(budget, [mix.weights.get(n, mix.default_weight) for n in nodes], room), strict=True):
            share(n, groups[n], b)

    share((), sorted(tokens, key=str), mix.budget * sum(tokens.values()))
    return quotas


def mix_sources(df: DataFrame, levels: list[Column], tokens: Column, key: Column, mix: Mix) -> DataFrame:
    """Select rows so that the leaves of the tree over ``levels`` get their target tokens.

    A leaf whose quota is e whole passes and a remainder is taken whole in epochs 0 to e-1; of epoch e it gives the
    prefix of its seeded order that comes nearest to the remainder.  Returns ``record`` (struct of all columns of
    ``df``) and ``epoch`` (int), which tells the passes apart.  A null level is a leaf value of its own.  Rows without
    tokens cost nothing and are kept once.  Only the token count of each leaf comes to the driver, one row per leaf.
    """
    spark, names = df.sparkSession, [f"level{i}" for i in range(len(levels))]
    rows = df.select(packed(df), tokens.cast("long").alias("tokens"), key.alias("key"),
                     *[F.coalesce(c.cast("string"), F.lit("\0null")).alias(x) for c, x in zip(levels, names, strict=True)])
    leaves = {tuple(r[x] for x in names): r["total"]
              for r in rows.groupBy(*names).agg(F.sum("tokens").alias("total")).collect()}
    quotas, plan, start = leaf_quotas(leaves, mix) if leaves else {}, [], 0
    for i, leaf in enumerate(sorted(leaves)):
        whole, part = divmod(round(quotas[leaf]), leaves[leaf]) if leaves[leaf] else (0, 0)
        plan.append((*leaf, i, start, whole, part))
        start += leaves[leaf]
    plan = spark.createDataFrame(plan, ", ".join(f"{x} string" for x in names) + ", leaf int, start long, whole int, part long")
    rows = (rows.join(F.broadcast(plan), names)
            .withColumn("place", F.xxhash64(F.lit(mix.seed), F.col("whole"), F.col("key"))).drop("key", *names))
    run = with_running_total(rows, ["leaf", "place"], "tokens")
    middle = F.col("before") - F.col("start") + F.col("tokens") / 2
    passes = F.when(F.col("tokens") == 0, 1).otherwise(F.col("whole") + (middle <= F.col("part")).cast("int"))
    return run.where(passes > 0).select("record", F.explode(F.sequence(F.lit(0), passes - 1)).alias("epoch"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the weighted mix, one row for each epoch that uses them."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_words"))
    levels = [domain(F.col("source")), F.col("lang"), F.col("source")]
    return mix_sources(docs, levels, F.col("n_words"), F.col("doc_id"), MIX).select("record.*", "epoch")


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that the mix selects, each at most once, with their own columns."""
    levels = [domain(F.col("source")), F.col("lang"), F.col("source")]
    return mix_sources(docs, levels, word_count(F.col("text")), F.xxhash64("doc_id", "text"), MIX_ONCE).select("record.*")
