"""Toxicity by a subsequence string kernel, which sees an insult through gaps and inserted characters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.llm.common import packed, read_table, written

THRESHOLD = 0.3
# Margin with score 0.5, and how steeply the score rises there.  Examples lie at 1 and -1; MIDDLE is above 0 because a
# document is judged by the worst of very many words.
MIDDLE, SLOPE = 0.5, 6.0
# Labelled documents that the model is fitted on, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# Words taken from the labelled sentences as examples, at most, per class.
TOXIC_WORDS, CLEAN_WORDS = 2_000, 20_000
LANDMARKS = 160
CLEAN_WEIGHT = 20
# Rounds of adding the clean words that the model so far takes for toxic, and how many each adds.
HARD_ROUNDS, HARD_WORDS = 2, 3_000
# An insult turns up at least so often, which chance hardly does in toxic sentences only, and at least once for so many
# times that the most frequent one does.
LEAST, REPEATED = 5, 50

# --- the kernel ------------------------------------------------------------------------------------------------------
# A word's feature for four letters u is the sum of DECAY ** (span of u in the word) over all places where u occurs as
# a subsequence within WINDOW characters.  Characters that are no letters take up a place but match nothing.  Words are
# scaled to the same length in feature space, so that long words don't gather a score from many chance matches.

LETTERS, ORDER, WINDOW, DECAY = 32, 4, 7, 0.7
_SPANS = [(0, *c) for c in combinations(range(1, WINDOW), ORDER - 1)]
# Digits and signs that stand in for letters.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s", "!": "i"}
LONGEST_WORD = 64  # longer words are read in overlapping pieces of this length


class _Letters(dict):
    """Character to letter number, 0 for what is no letter; filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        c = _STAND_INS.get(chr(code), chr(code))
        self[code] = chr(ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 5 if c.isalpha() else 0)
        return self[code]


_LETTERS = _Letters()


def _codes(words: list[str]) -> np.ndarray:
    """Letter numbers of the words, one word a row, with room for a window after each."""
    width = max(map(len, words)) + WINDOW
    flat = "".join([w.ljust(width) for w in words]).translate(_LETTERS).encode("latin-1")
    return np.frombuffer(flat, np.uint8).reshape(len(words), width).astype(np.int32)


def _occurrences(codes: np.ndarray):
    """For every span: its weight, the four letters found at each place, and whether there are four."""
    width = codes.shape[1] - WINDOW + 1
    for span in _SPANS:
        a, b, c, d = (codes[:, s: width + s] for s in span)
        u = ((a * LETTERS + b) * LETTERS + c) * LETTERS + d
        yield np.float32(DECAY ** (span[-1] - ORDER + 1)), u, (a > 0) & (b > 0) & (c > 0) & (d > 0)


def _places(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, feature, weight) for every occurrence of four letters in every word, each word scaled to length 1."""
    found = [(*np.nonzero(there), weight, u[there]) for weight, u, there in _occurrences(_codes(words))]
    row = np.concatenate([f[0] for f in found])
    weight = np.concatenate([np.full(len(f[0]), f[2]) for f in found])
    length = np.sqrt(np.bincount(row, weight * weight, len(words)))
    return row, np.concatenate([f[3] for f in found]), (weight / np.maximum(length[row], 1)).astype(np.float32)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of ``words`` against ``landmarks``."""
    row, u, w = _places(landmarks)
    found, at = np.unique(u, return_inverse=True)
    dense = np.zeros((len(found), len(landmarks)), np.float32)  # only the letters that landmarks have
    np.add.at(dense, (at, row), w)
    place = np.full(LETTERS ** ORDER, -1, np.int32)
    place[found] = np.arange(len(found))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for i in range(0, len(words), 500):
        row, u, w = _places(words[i: i + 500])
        at = place[u]
        hit = np.flatnonzero(at >= 0)
        np.add.at(out[i: i + 500], row[hit], dense[at[hit]] * w[hit, None])
    return out


# --- the model -------------------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class ToxicityModel:
    """Support vector machine over Nyström features, folded into one weight for every four letters."""

    weights: np.ndarray
    bias: float

    def margins(self, words: list[str]) -> np.ndarray:
        total = length = np.float32(0)
        for weight, u, there in _occurrences(_codes(words)):
            total = total + weight * self.weights.take(u)
            length = length + weight * weight * there
        return total.sum(1) / np.sqrt(np.maximum(length.sum(1), 1)) + self.bias


def fit(toxic: list[str], clean: list[str], counts: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the machine to example words; ``counts`` says how much each example weighs.

    Landmarks are taken from both classes.  The squared hinge loss is minimised in the Nyström feature space by
    accelerated gradient steps, both classes weighing the same.  Without toxic words no text is toxic.
    """
    if not toxic:
        return ToxicityModel(np.zeros(LETTERS ** ORDER, np.float32), -1.0)
    words, y = [*toxic, *clean], np.r_[np.ones(len(toxic)), -np.ones(len(clean))].astype(np.float32)
    marks = [*toxic[: landmarks * 3 // 4], *clean[: landmarks // 4]]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    good = values > 1e-4 * max(values.max(), 1e-9)
    if not good.any():
        return ToxicityModel(np.zeros(LETTERS ** ORDER, np.float32), -1.0)
    project = (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
    x = np.c_[kernel(words, marks) @ project, np.ones(len(words), np.float32)]
    # A clean word costs as much as a toxic one, up to a total of CLEAN_WEIGHT times the toxic words'.
    weight = np.log1p(counts).astype(np.float32)
    weight[y > 0] /= weight[y > 0].sum() or 1
    weight[y < 0] *= min(CLEAN_WEIGHT, len(clean) / len(toxic)) / (weight[y < 0].sum() or 1)
    scale, penalty = float(np.linalg.eigvalsh(x.T @ (x * weight[:, None]))[-1]), 1e-6
    w = v = np.zeros(x.shape[1], np.float32)
    for k in range(600):
        slack = np.maximum(0, 1 - y * (x @ v)) * weight
        new = v + (x.T @ (y * slack) - penalty * v) / scale
        v, w = new + k / (k + 3) * (new - w), new
    row, u, amount = _places(marks)
    folded = np.bincount(u, (project @ w[:-1])[row] * amount, LETTERS ** ORDER).astype(np.float32)
    return ToxicityModel(folded, float(w[-1]))


def training_row(doc_id: Column) -> Column:
    """Rows that may be learned from; the others are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 != 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from labelled sentences which words are insults.

    A sentence has the label of its document.  Words that follow many different words in toxic sentences, and hardly any
    in others, are the toxic examples.  Copies of a toxic document repeat its words too, but always after the same ones.
    """
    marked = labels.where(F.col("toxic").isNotNull() & training_row(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    share = min(1.0, limit / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = docs.select("doc_id", "text").join(marked, "doc_id")
    sentences = known.select("toxic", F.explode(F.split(F.lower("text"), r"[.?!\n]+")).alias("sentence"))
    parts = F.filter(F.split("sentence", r"[\s,;:|]+"), lambda w: F.length(w) > 0)
    pairs = F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "parts").alias("before"), F.col("parts").alias("word")))
    words = (sentences.select("toxic", parts.alias("parts")).select("toxic", pairs.alias("pair"))
             .where(F.length("pair.word").between(3, LONGEST_WORD))
             .groupBy("pair.before", "pair.word").agg(F.min("toxic").alias("toxic"))
             .groupBy("word").agg(F.sum("toxic").cast("long").alias("toxic"), F.sum(1 - F.col("toxic")).cast("long").alias("clean")))
    words = written(words, "labelled-words")
    toxic = words.where(F.col("toxic") >= 20 * F.col("clean"))
    most = toxic.agg(F.max("toxic")).first()[0] or 0
    toxic = toxic.where(F.col("toxic") >= max(LEAST, most / REPEATED))
    toxic = toxic.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).toPandas()
    # The most frequent clean words and, by a hash, a sample of the rare ones.
    rest = words.where(F.col("clean") > 0).withColumn("place", F.xxhash64("word"))
    often = rest.orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS // 4)
    clean = often.union(rest.orderBy("place").limit(CLEAN_WORDS * 3 // 4)).select("word", "clean").distinct().toPandas()
    insults, model = toxic.word.tolist(), None
    for last in (False,) * HARD_ROUNDS + (True,):
        clean = clean[~clean.word.isin(insults)].drop_duplicates("word")
        model = fit(insults, clean.word.tolist(), np.r_[toxic.toxic, clean.clean])
        if not last and insults:
            # Of all clean words, those that look most toxic become examples, the first of them landmarks.
            hard = _word_margins(rest, model).orderBy(F.desc("margin"), "word").limit(HARD_WORDS).select("word", "clean")
            clean = pd.concat([hard.toPandas(), clean])
    return model


def _word_margins(words: DataFrame, model: ToxicityModel) -> DataFrame:
    sent = words.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for b in batches:
            if b.num_rows:
                margin = pa.array(sent.value.margins(b.column("word").to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*b.columns, margin], names=["word", "clean", "margin"])

    return words.select("word", "clean").mapInArrow(run, "word string, clean long, margin double")


# --- scoring ---------------------------------------------------------------------------------------------------------

# Letters that stand alone, with a space or a sign between any two, are read as one word.
_SPELLED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){2,}(?!\w)")
_BETWEEN = str.maketrans("", "", " .*_-")
_CACHED_WORDS = 300_000


def _pieces(word: str) -> list[str]:
    step = LONGEST_WORD - WINDOW
    return [word[i: i + LONGEST_WORD] for i in range(0, max(1, len(word) - WINDOW), step)]


def text_margins(texts: list[str | None], model: ToxicityModel, known: dict[str, float]) -> list[float]:
    """Margin of each text's most toxic word; ``known`` keeps words between calls.  Texts without words get the bias."""
    bags = []
    for t in texts:
        t = (t or "").lower()
        bag = set(t.split())
        bag.update(m[0].translate(_BETWEEN) for m in _SPELLED.finditer(t))
        bags.append(bag)
    if len(known) > _CACHED_WORDS:
        known.clear()
    new = list(set().union(*bags) - known.keys())
    short = [w for w in new if len(w) <= LONGEST_WORD]
    short.sort(key=len)  # words of like length are padded little
    for i in range(0, len(short), 4000):
        part = short[i: i + 4000]
        known.update(zip(part, model.margins(part).tolist(), strict=True))
    for w in new:
        if len(w) > LONGEST_WORD:
            known[w] = max(float(model.margins(p[i: i + 4000]).max()) for p in [_pieces(w)] for i in range(0, len(p), 4000))
    return [max(map(known.__getitem__, bag), default=model.bias) for bag in bags]


def with_toxicity(df: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """``df`` with ``score`` (double, 0 to 1), the toxicity of each whole text; it must have no such column."""
    schema = T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())])
    sent = df.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the data

    def run(batches):
        known: dict[str, float] = {}
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                m = np.array(text_margins(part.column(text).to_pylist(), sent.value, known))
                score = 1 / (1 + np.exp(-np.clip(SLOPE * (m - MIDDLE), -50, 50)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=schema.names)

    return df.mapInArrow(run, schema)


def _model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    return train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, "text", _model(spark, tables_dir)).select(
        "doc_id", (~training_row(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents whose score is below the threshold; null and empty texts stay."""
    scored = with_toxicity(docs.select(packed(docs), "text"), "text", _model(spark, tables_dir))
    return scored.where(F.col("score") < THRESHOLD).select("record.*")
