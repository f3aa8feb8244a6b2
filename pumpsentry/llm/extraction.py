"""Main text of web pages, labelled block by block by a bidirectional LSTM."""

from __future__ import annotations

import html as entities
import random
import re
import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table

TRAINING_PAGES = 300
LONGEST_TRAINING_PAGE = 200_000  # characters

# --- blocks ----------------------------------------------------------------------------------------------------------

# A head is skipped whole if it is closed and holds only what may stand there.  Of other heads, whose end is left out or
# misplaced, the elements are read one by one, as a title, script or style is hidden on its own.
_CLOSED_HEAD = (r"head(?=[\s>][^<]*(?:<(?:(?:title|base|link|meta|script|style|noscript|template)\b|(?!/head\b)[^a-z])[^<]*)*"
                r"</head\b)")
HIDDEN = ("script", "style", "template", "noscript", _CLOSED_HEAD, "title", "svg", "select", "textarea", "iframe")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PIECE = re.compile(r"<!--.*?(?:-->|$)|<(" + "|".join(HIDDEN) + r")\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)([^>]*)(?:>|$)|"
                    r"<[!?][^>]*(?:>|$)|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between block-level tags, with the names of the elements around it."""

    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def page_blocks(page: str | None) -> list[Block]:
    """All blocks of visible text, in page order.  Broken or unclosed markup is read as far as it goes."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, links = 0, 0

    def flush():
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, tuple(n for _, names in stack for n in names), linked))
        parts.clear()
        linked = 0

    for m in _PIECE.finditer(page or ""):
        tag = m[3]
        if not tag:
            if m[1] is None and not m[0].startswith(("<!", "<?")):
                parts.append(m[0])
                linked += len(m[0]) if links else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID and tag != "head":  # nothing visible is inside a head
            if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                stack.pop()  # these end where the next one begins
            names = [tag] + [w for n in _NAMES.findall(m[4]) for w in _WORD.findall("".join(n).lower())]
            stack.append((tag, tuple(names)))
    flush()
    return out


# --- vectors ---------------------------------------------------------------------------------------------------------

PATH_SLOTS, WORD_SLOTS, FIGURES = 192, 32, 5
WIDTH = PATH_SLOTS + WORD_SLOTS + FIGURES


class _Slots(dict):
    """Word to hashed slot, filled as words turn up."""

    def __init__(self, slots: int):
        self.slots = slots

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = slot = zlib.crc32(word.encode("utf-8", "replace")) % self.slots
        return slot


_PATH_SLOT, _WORD_SLOT = _Slots(PATH_SLOTS), _Slots(WORD_SLOTS)


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row a block: hashed names of its tag path, hashed words, and figures on length, links and place."""
    x = np.zeros((len(blocks), WIDTH), np.float32)
    words = [b.text.split() for b in blocks]
    n = np.array([len(w) for w in words])
    slots = np.fromiter(map(_WORD_SLOT.__getitem__, chain.from_iterable(words)), np.int64, n.sum())
    seen = np.bincount(np.repeat(np.arange(len(n)) * WORD_SLOTS, n) + slots, minlength=len(n) * WORD_SLOTS)
    x[:, PATH_SLOTS: -FIGURES] = seen.reshape(len(n), WORD_SLOTS) / n[:, None]
    for i, b in enumerate(blocks):
        x[i, [_PATH_SLOT[p] for p in b.path]] = 1
    size = np.array([len(b.text) for b in blocks])
    x[:, -FIGURES:] = np.stack([np.log1p(size) / 8, np.minimum(1, [b.linked for b in blocks] / size), np.log1p(n) / 6,
                                [b.text[-1] in ".!?…\"'" for b in blocks], np.arange(len(n)) / len(n)], 1)
    return x


# --- network ---------------------------------------------------------------------------------------------------------

HIDDEN_UNITS = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Two LSTMs, one reading forwards and one backwards, and a logistic output over both."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def new(seed: int = 1) -> "Labeller":
        rng, h = np.random.default_rng(seed), HIDDEN_UNITS
        p = {}
        for d in "fb":
            p["x" + d] = rng.normal(0, 0.1, (WIDTH, 4 * h))
            p["h" + d] = rng.normal(0, 0.15, (h, 4 * h))
            p["c" + d] = np.r_[np.zeros(h), np.ones(h), np.zeros(2 * h)]  # forget gates begin open
        p["out"], p["bias"] = rng.normal(0, 0.1, 2 * h), np.zeros(1)
        return Labeller({k: v.astype(np.float32) for k, v in p.items()})

    def _read(self, d: str, x: np.ndarray, there: np.ndarray):
        """Hidden states over time (time, page, unit), and what the way back needs."""
        h = c = np.zeros((x.shape[1], HIDDEN_UNITS), np.float32)
        pre, states, kept = x @ self.p["x" + d] + self.p["c" + d], [], []
        for t in range(len(x)):
            i, f, o, g = np.split(pre[t] + h @ self.p["h" + d], 4, 1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            new = (f * c + i * g) * there[t][:, None]  # padding resets the state
            kept.append((i, f, o, g, c, h, new))
            c, h = new, o * np.tanh(new)
            states.append(h)
        return np.stack(states), kept

    def scores(self, x: np.ndarray, there: np.ndarray):
        """Chance of main text for every block; ``x`` is (time, page, feature), ``there`` marks real blocks."""
        ahead, a = self._read("f", x, there)
        back, b = self._read("b", x[::-1], there[::-1])
        both = np.concatenate([ahead, back[::-1]], 2)
        return _sigmoid(both @ self.p["out"] + self.p["bias"]), both, a, b

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation through time."""
        s, both, a, b = self.scores(x, there)
        miss = (s - y) * there / max(1, there.sum())
        g = {"out": np.einsum("tn,tnh->h", miss, both), "bias": np.array([miss.sum()], np.float32)}
        up = miss[:, :, None] * self.p["out"]
        for d, kept, xs, ups, on in (("f", a, x, up[:, :, :HIDDEN_UNITS], there),
                                     ("b", b, x[::-1], up[::-1, :, HIDDEN_UNITS:], there[::-1])):
            pre = np.zeros((*x.shape[:2], 4 * HIDDEN_UNITS), np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN_UNITS), np.float32)
            gh = np.zeros_like(self.p["h" + d])
            for t in range(len(x) - 1, -1, -1):
                i, f, o, n, c, h, new = kept[t]
                dh, squashed = dh + ups[t], np.tanh(new)
                dnew = (dc + dh * o * (1 - squashed ** 2)) * on[t][:, None]
                pre[t] = np.concatenate([dnew * n * i * (1 - i), dnew * c * f * (1 - f), dh * squashed * o * (1 - o),
                                         dnew * i * (1 - n ** 2)], 1)
                gh += h.T @ pre[t]
                dh, dc = pre[t] @ self.p["h" + d].T, dnew * f
            g["x" + d] = np.tensordot(xs, pre, ((0, 1), (0, 1)))
            g["h" + d], g["c" + d] = gh, pre.sum((0, 1))
        return g


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i], there[: len(p), i] = p, 1
    return x, there


# --- training --------------------------------------------------------------------------------------------------------
# No page comes with labels.  Where a page names its parts, the names label its blocks.  To read pages that name them
# otherwise or not at all, the network also learns from pages put together from the same texts under other names.

MAIN = ("article", "main")
OTHER = ("nav", "footer", "aside", "form", "header", "menu", "dialog", "ad", "ads", "advert", "banner", "sidebar", "comments",
         "comment", "cookie", "notice", "related", "share", "newsletter", "promo", "breadcrumb", "widget", "login", "popup")
MAIN_NAMES = (("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post"), ("div", "entry", "content"),
              ("div", "article", "body"), ("section", "story"), ("div", "text"), ("main", "div", "content"), ("div",), ("div", "page"))
OTHER_NAMES = tuple((t, *n) for t, n in (
    ("nav", ()), ("div", ("menu",)), ("div", ("nav",)), ("header", ()), ("div", ("header",)), ("footer", ()), ("div", ("footer",)),
    ("aside", ()), ("div", ("sidebar",)), ("div", ("ad",)), ("div", ("advert",)), ("div", ("ads", "banner")), ("form", ()),
    ("div", ("cookie", "notice")), ("div", ("comments",)), ("section", ("comments",)), ("div", ("comment",)), ("ol", ("comment", "list")),
    ("div", ("newsletter",)), ("div", ("related",)), ("div", ("share",)), ("div", ("promo",)), ("div", ("popup",)), ("div", ("breadcrumb",))))


def named_labels(blocks: list[Block]) -> np.ndarray | None:
    """1 for blocks inside a named main part and no other named part; None if the page names no main part."""
    if not any(n in MAIN for b in blocks for n in b.path):
        return None
    return np.array([any(n in MAIN for n in b.path) and not any(n in OTHER for n in b.path) for b in blocks], np.float32)


def made_page(texts: list[str], rng: random.Random) -> tuple[list[Block], np.ndarray]:
    """A page with one main part and several others, from ``texts``, under names drawn at random."""
    blocks, labels = [], []
    outer = rng.choice((("html", "body"), ("html", "body", "div"), ("body", "div", "wrapper"), ()))

    def part(names, inner, count, main, short, link):
        for _ in range(count):
            words = rng.choice(texts).split()
            text = " ".join(words[: rng.randint(1, 5)] if short else words)
            blocks.append(Block(text, (*outer, *names, *inner), len(text) if link else 0))
            labels.append(main)

    def others(least, most):
        for names in rng.sample(OTHER_NAMES, rng.randint(least, most)):
            short = rng.random() < 0.6
            part(names, rng.choice(((), ("ul", "li"), ("p",), ("div",), ("li", "p"))), rng.randint(1, 6), 0, short, short and rng.random() < 0.7)

    others(1, 4)
    names = rng.choice(MAIN_NAMES)
    part(names, (rng.choice(("h1", "h2")),), rng.randint(0, 1), 1, rng.random() < 0.5, False)
    for _ in range(rng.randint(1, 4)):
        part(names, rng.choice((("p",), ("p",), ("p",), ("ul", "li"), ("blockquote", "p"), ("h2",), ("div",), ())), rng.randint(1, 5), 1,
             rng.random() < 0.15, False)
        if rng.random() < 0.15:
            part(names + rng.choice(OTHER_NAMES), ("p",), rng.randint(1, 2), 0, rng.random() < 0.5, False)
    others(1, 4)
    return blocks, np.array(labels, np.float32)


def train(pages: list[str], made: int = 1200, epochs: int = 8, seed: int = 1) -> Labeller:
    """Fit the network to the named parts of ``pages`` and to ``made`` pages put together from their texts."""
    rng, examples, texts = random.Random(seed), [], []
    for page in pages:
        blocks = page_blocks(page)
        texts += [b.text for b in blocks]
        if (y := named_labels(blocks)) is not None:
            examples.append((vectors(blocks), y))
    texts = texts or ["A sentence of some length stands for the text of a page.", "Home", "About us"]
    examples += [(vectors(b), y) for b, y in (made_page(texts, rng) for _ in range(made))]
    examples.sort(key=lambda e: len(e[1]))  # pages of like length share a batch
    batches = [examples[i: i + 32] for i in range(0, len(examples), 32)]
    net = Labeller.new(seed)
    m = {k: np.zeros_like(v) for k, v in net.p.items()}
    v = {k: np.zeros_like(a) for k, a in net.p.items()}
    step = 0
    for _ in range(epochs):
        rng.shuffle(batches)
        for batch in batches:
            x, there = padded([e[0] for e in batch])
            y = np.zeros_like(there)
            for i, (_, labels) in enumerate(batch):
                y[: len(labels), i] = labels
            step += 1
            rate = 0.01 / (1 + step / 150)
            for k, g in net.gradients(x, there, y).items():  # Adam
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                net.p[k] -= (rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


# --- extraction ------------------------------------------------------------------------------------------------------

def main_texts(pages: list[str | None], net: Labeller) -> list[str]:
    """Main text of each page: its blocks labelled as such, one a line."""
    blocks = [page_blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        # Few long pages or many short ones at a time.
        batch = order[-max(1, min(128, 20_000 // len(blocks[order[-1]]))):]
        del order[-len(batch):]
        s = net.scores(*padded([vectors(blocks[i]) for i in batch]))[0]
        for k, i in enumerate(batch):
            out[i] = "\n".join(b.text for b, chance in zip(blocks[i], s[:, k], strict=False) if chance > 0.5)
    return out


def with_main_text(df: DataFrame, net: Labeller) -> DataFrame:
    """(page_id, url, text) of pages (page_id, url, html); a null or empty page has the empty text."""
    sent = df.sparkSession.sparkContext.broadcast(net)  # 200 KB, whatever the data

    def run(batches):
        for b in batches:
            for i in range(0, b.num_rows, 256):
                part = b.slice(i, 256)
                text = pa.array(main_texts(part.column("html").to_pylist(), sent.value), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string")


def training_pages(pages: DataFrame, limit: int = TRAINING_PAGES) -> list[str]:
    """At most ``limit`` different pages, chosen by a hash of their id; overlong ones are left out.

    Only hashes are sorted; whole pages are read for the chosen ones alone.
    """
    hashed = (pages.where(F.length("html") <= LONGEST_TRAINING_PAGE)
              .select("html", F.xxhash64("page_id").alias("place"), F.xxhash64("html").alias("content")))
    chosen = hashed.select("place", "content").orderBy("place", "content").limit(limit)
    rows = hashed.join(F.broadcast(chosen), ["place", "content"], "left_semi").dropDuplicates(["place", "content"]).collect()
    return [r["html"] for r in sorted(rows, key=lambda r: (r["place"], r["content"]))]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by a network trained on a sample of at most TRAINING_PAGES of them."""
    pages = read_table(spark, tables_dir, "pages")
    return with_main_text(pages, train(training_pages(pages))).withColumn("n_chars", F.length("text").cast("long"))
