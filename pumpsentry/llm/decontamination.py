"""Benchmark decontamination by spaced seeds: finds leaked passages even where single words were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table, written

# Which words of a window count (1) and which are ignored (0).  A changed word hides from a mask that ignores it.
MASKS = ("11101001011", "11010010111", "10110111001")
SPAN = len(MASKS[0])
# Words compared on either side of a hit.
REACH = 24
# A leak has at least this many more equal than changed words in one stretch; for short items, all but MARGIN of them.
MIN_SCORE = 10
MARGIN = 2
# Words of a passage that make the pipeline drop a document.  Shorter items turn up in clean texts by chance.
LEAST_LEAK = 5
# Seeds of the benchmark sent to every task; a larger benchmark is joined by a shuffle instead.
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, *keep: str) -> DataFrame:
    """One row (keep..., words, at, seed) for every mask at every window of ``words``."""
    windows = df.where(F.size("words") >= SPAN).select(
        *keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at"))
    seeds = F.array(*[F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"])
                      for i, mask in enumerate(MASKS)])
    return windows.select(*keep, "words", "at", F.explode(seeds).alias("seed"))


def _best_stretch(text: Column, text_at: Column, item: Column, item_at: Column) -> Column:
    """Highest surplus of equal over changed words in any stretch around a hit, both texts aligned at the hit."""
    back = F.least(text_at, item_at, F.lit(REACH))
    ahead = F.least(F.size(text) - text_at, F.size(item) - item_at, F.lit(SPAN + REACH)) - 1
    steps = F.sequence(-back, ahead)

    def add(run, i):
        equal = F.get(text, text_at + i) == F.get(item, item_at + i)
        now = F.greatest(run["now"] + F.when(equal, 1).otherwise(-1), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(run["best"], now).alias("best"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), add, lambda run: run["best"])


def _whole_items(texts: DataFrame, bench: DataFrame) -> DataFrame | None:
    """(key, item_id, score, at) for every place where a text holds an item too short for a mask, word for word.

    All masks read the first and the last word of an item that is as long as they are, so such an item is also looked
    for without either.  None if there is no item of these kinds.
    """
    ends = F.explode(F.array(F.slice("item", 1, SPAN - 1), F.slice("item", 2, SPAN - 1)))
    short = (bench.where(F.size("item").between(1, SPAN - 1))
             .unionByName(bench.where(F.size("item") == SPAN).select("item_id", ends.alias("item"))))
    lengths = sorted(r.n for r in short.select(F.size("item").alias("n")).distinct().collect())
    if not lengths:
        return None
    if short.count() <= BROADCAST_SEEDS:
        short = F.broadcast(short)

    def places(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(n).alias("n")))

    runs = (texts.select("key", "words", F.explode(F.concat(*map(places, lengths))).alias("place"))
            .select("key", "place.at", F.slice("words", F.col("place.at") + 1, F.col("place.n")).alias("item")))
    return runs.join(short, "item").select("key", "item_id", F.size("item").alias("score"), "at")


def leaked_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (key, item_id) of a text that holds a passage of a benchmark item, with the passage's strength.

    ``texts`` has ``key`` and ``text``, ``items`` has ``item_id`` and ``text``.  ``score`` is the surplus of equal over
    changed words in the best stretch, ``at`` the word of the text where its first hit lies.  An item of fewer words than
    a mask spans is found where a text holds all of it unchanged, be it a single word.  Items without words and null texts
    match nothing.  Repeated keys count as one text.
    """
    bench = written(items.select("item_id", words(F.col("text")).alias("words")), "benchmark-words")
    seeds = written(_seeds(bench, "item_id").select("seed", "item_id", F.col("at").alias("item_at")).distinct(), "seeds")
    bench = bench.select("item_id", F.col("words").alias("item")).distinct()
    texts = texts.select("key", words(F.col("text")).alias("words"))
    whole = _whole_items(texts, bench)
    bench = bench.where(F.size("item") >= SPAN)  # no more items than seeds
    if seeds.count() <= BROADCAST_SEEDS:
        seeds, bench = F.broadcast(seeds), F.broadcast(bench)
    hits = _seeds(texts, "key").join(seeds, "seed")
    # Only the words around the hit go on.
    first = F.greatest(F.col("at") - REACH, F.lit(0))
    hits = hits.select("key", "item_id", "at", "item_at", (F.col("at") - first).alias("hit"),
                       F.slice("words", first + 1, F.lit(SPAN + 2 * REACH)).alias("near")).join(bench, "item_id")
    score = _best_stretch(F.col("near"), F.col("hit"), F.col("item"), F.col("item_at"))
    needed = F.least(F.lit(MIN_SCORE), F.size("item") - MARGIN)
    found = (hits.select("key", "item_id", "at", score.alias("score"), needed.alias("needed")).where("score >= needed")
             .select("key", "item_id", "score", "at"))
    return ((found if whole is None else found.union(whole))
            .groupBy("key", "item_id").agg(F.max("score").alias("score"), F.min("at").alias("at")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a passage of a benchmark item, and the item."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return leaked_passages(docs, read_table(spark, tables_dir, "benchmark")).withColumnRenamed("key", "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents without a passage of LEAST_LEAK or more words of the benchmark.

    Texts are known by their MD5, so null and repeated ids need no care.
    """
    texts = docs.select(F.md5("text").alias("key"), "text")
    passages = leaked_passages(texts, read_table(spark, tables_dir, "benchmark")).where(F.col("score") >= LEAST_LEAK)
    leaked = written(passages.select("key").distinct(), "leaked")
    return docs.join(leaked, F.md5(docs["text"]) == leaked["key"], "left_anti")
