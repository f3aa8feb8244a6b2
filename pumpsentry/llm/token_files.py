"""Token-id files compressed by Re-Pair grammars, with random access to any run of ids."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table
from pumpsentry.session import scratch_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
# Ids that one grammar covers; a document longer than this has a shard of its own.
SHARD_IDS = 1 << 20
# A pair is replaced if it occurs at least this often in its shard.
MIN_COUNT = 24

# --- tokens ----------------------------------------------------------------------------------------------------------

_CUT = regex.compile(r"(?<=\S) (?=\S)")
# White space beside a space; such a text can't be cut at every space.
_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]"
_WIDE_GAP = f" {_SPACE}|{_SPACE} |^ | $"
_MARKS = ".,;:!?"
# Pieces are remembered up to this number and length.
_CACHED_PIECES, _LONG_PIECE = 1_000_000, 40
# Texts are encoded together up to so many bytes, and new pieces up to so many in one string.
_TEXT_BYTES, _JOINED = 16 << 20, 500


_TOUCHING = re.compile(r"\s \S|\S \s|\s\Z")


def _word(piece: str) -> str:
    """The piece without punctuation after a Latin letter or a digit; the tokenizer never merges across that place."""
    word = piece.rstrip(_MARKS)
    return word if word and word[-1] < "\u02b0" and word[-1].isalnum() else piece


class Encoder:
    """Ids of whole texts, as 32-bit integers.

    The tokenizer never merges across a single space between two other characters, so a text's ids are those of the
    pieces between such spaces, one after the other.  Each piece is encoded once, with the space before it, and then
    looked up.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for t, i in vocabulary.items() if t.startswith("\u0120")]] = True  # how the vocabulary writes a space
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it.  Many words make one string; a token with a space starts each."""
        out = []
        for i in range(0, len(words), _JOINED):
            part = words[i: i + _JOINED]
            text = " " + " ".join(part)
            if "" in part or _TOUCHING.search(text):
                out += self._encode([" " + w for w in part])
                continue
            ids = np.frombuffer(self._encode([text])[0], np.uint32)
            starts, data = (np.flatnonzero(self.after_space[ids]) * 4).tolist(), ids.tobytes()
            out += [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)]
        return out

    def _learn(self, pieces: list[str]) -> None:
        words = list(map(_word, pieces))
        new = list(set(words) - self.known.keys())
        self.known.update(zip(new, self._encode_words(new), strict=True))
        cut = [(p, w) for p, w in zip(pieces, words, strict=True) if len(p) > len(w)]
        marks = list({p[len(w):] for p, w in cut})
        ends = dict(zip(marks, self._encode(marks), strict=True))
        self.known.update((p, self.known[w] + ends[p[len(w):]]) for p, w in cut)

    def _join(self, pieces: pa.ListArray) -> list[np.ndarray]:
        """Ids of texts given as their pieces, at least one each."""
        offsets = pieces.offsets.to_numpy()
        firsts = offsets[:-1] - offsets[0]
        flat = pieces.flatten()
        # The first piece has no space before it.
        first_ids = self._encode(flat.take(pa.array(firsts)).to_pylist())
        later = np.ones(len(flat), bool)
        later[firsts] = False
        coded = flat.filter(pa.array(later)).dictionary_encode()
        kinds = coded.dictionary.to_pylist()
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        self._learn([k for k in kinds if k not in self.known])
        ids = [*map(self.known.__getitem__, kinds), *first_ids]
        for k in coded.dictionary.filter(pc.greater(pc.utf8_length(coded.dictionary), _LONG_PIECE)).to_pylist():
            del self.known[k]
        kind = np.empty(len(flat), np.int64)
        kind[later], kind[firsts] = coded.indices.to_numpy(), np.arange(len(kinds), len(ids))
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        start, sizes = np.cumsum(size) - size, size[kind]
        ends = np.cumsum(sizes)
        at = np.repeat(start[kind] - ends + sizes, sizes)
        at += np.arange(len(at))
        return np.split(np.frombuffer(b"".join(ids), np.uint32)[at], (ends - sizes)[firsts[1:]])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        special = pc.match_substring_regex(texts, "|".join(map(re.escape, self.special)) or r"[^\s\S]").to_numpy(False)
        wide = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(False) & ~special
        out = np.empty(len(texts), object)
        for chosen, cut in ((special, lambda t: [[x] for x in t.to_pylist()]), (wide, lambda t: [_CUT.split(x) for x in t.to_pylist()]),
                            (~special & ~wide, lambda t: pc.split_pattern(t, " "))):
            if chosen.any():
                pieces = cut(texts.filter(pa.array(chosen)))
                pieces = pa.array(pieces, pa.large_list(pa.large_string())) if isinstance(pieces, list) else pieces
                for i, ids in zip(np.flatnonzero(chosen), self._join(pieces), strict=True):
                    out[i] = ids
        return list(out)


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


# --- grammar ---------------------------------------------------------------------------------------------------------

def _slot(pair: np.ndarray, bits: int) -> np.ndarray:
    return ((pair * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, rules, base): symbol ``base + i`` stands for the two symbols ``rules[i]``.

    Each round counts neighbouring pairs and replaces the frequent ones; where two of them overlap, the more frequent
    one wins.  Of frequent pairs that share a hash, the others wait for the next round.  Rules may use the symbols of
    earlier rounds.  The rounds end when no pair is frequent.  A pair that is not frequent never becomes so, as new
    neighbours always include a new symbol; later rounds therefore count only what was frequent or is new.
    """
    seq = ids.astype(np.int64)
    base = int(seq.max(initial=0)) + 1
    rules, top = [], base
    live = np.ones(len(seq), bool)  # places whose pair may be frequent
    while True:
        live[-1:] = False
        maybe = np.flatnonzero(live)
        if len(maybe) < min_count:
            break
        bits = min(21, len(maybe).bit_length() + 1)
        pair = (seq[maybe] << 32) | seq[maybe + 1]
        # Counts of hashed pairs are upper bounds, which spare most pairs the exact count.
        slot = _slot(pair, bits)
        often = (np.bincount(slot, minlength=1 << bits) >= min_count)[slot]
        maybe, pair, slot = maybe[often], pair[often], slot[often]
        kinds, count = np.unique(pair, return_counts=True)
        kinds, count = kinds[count >= min_count], count[count >= min_count]
        if not len(kinds):
            break
        order = np.argsort(count, kind="stable")
        kinds = kinds[order]
        of_slot = np.zeros(1 << bits, np.int32)
        of_slot[_slot(kinds, bits)] = np.arange(len(kinds))  # the most frequent one comes last and stays
        kind = of_slot[slot]
        hit = kinds[kind] == pair
        at, kind = maybe[hit], kind[hit]
        weight = np.zeros(len(seq) + 1, np.int64)
        weight[at + 1] = (kind + 1) * 2 + at % 2  # kinds are in order of frequency; in a run of one id, every second pair
        chosen = (weight[at + 1] > weight[at]) & (weight[at + 1] >= weight[at + 2])
        at, kind = at[chosen], kind[chosen]
        used = np.bincount(kind, minlength=len(kinds)) >= 3
        at, kind = at[used[kind]], kind[used[kind]]
        if not len(at):
            break
        symbol = np.cumsum(used) - 1 + top
        rules.append(np.stack([kinds[used] >> 32, kinds[used] & 0xFFFFFFFF], 1))
        top += len(rules[-1])
        seq[at] = symbol[kind]
        live[:] = False
        live[maybe] = live[at] = live[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(seq), bool)
        kept[at + 1] = False
        seq, live = seq[kept], live[kept]
    return seq, np.concatenate(rules) if rules else np.empty((0, 2), np.int64), base


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Ids that each rule's symbol stands for."""
    lengths = np.zeros(len(rules), np.int64)
    while not lengths.all():
        sides = np.where(rules < base, 1, lengths[np.maximum(rules - base, 0)]) if len(rules) else rules
        lengths = np.where((sides > 0).all(1), sides.sum(1), 0)
    return lengths


def expand(seq: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while (inner := seq >= base).any():
        start = np.cumsum(inner) - inner + np.arange(len(seq))
        out = np.empty(len(seq) + int(inner.sum()), seq.dtype)
        out[start] = np.where(inner, rules[np.where(inner, seq - base, 0), 0], seq)
        out[start[inner] + 1] = rules[seq[inner] - base, 1]
        seq = out
    return seq


def expand_all(seq: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """All ids of a shard.  Each rule is expanded once and copied to where its symbol stands."""
    spelled = np.concatenate([np.arange(base), expand(np.arange(base, base + len(rules)), rules, base)])
    size = np.concatenate([np.ones(base, np.int64), lengths])
    first = np.cumsum(size) - size
    sizes = size[seq]
    ends = np.cumsum(sizes)
    return spelled[np.repeat(first[seq] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def decode(seq: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only the symbols that hold them."""
    size = np.where(seq < base, 1, lengths[np.maximum(seq - base, 0)]) if len(lengths) else np.ones(len(seq), np.int64)
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = int(ends[first - 1]) if first else 0
    return expand(seq[first: last + 1], rules, base)[start - skipped: stop - skipped]


# --- files -----------------------------------------------------------------------------------------------------------
# One row is one shard: whole documents in ascending order of id.  Symbols are 2 bytes wide where they fit, else 4.

_FILE = ("range int, before long, doc_ids array<bigint>, n_tokens array<bigint>, base int, width int, "
         "symbols binary, rules binary, lengths binary")


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``, in ascending doc_id order.

    A null text is empty; every document ends with END_ID.  Documents with null ids come first.
    """
    def pack(index: int, before: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        seq, rules, base = compress(np.concatenate(parts))
        width = 2 if base + len(rules) <= 1 << 16 else 4
        row = {"range": index, "before": before, "doc_ids": doc_ids, "n_tokens": [len(p) for p in parts], "base": base,
               "width": width, "symbols": seq.astype(f"<u{width}").tobytes(), "rules": rules.astype(f"<u{width}").tobytes(),
               "lengths": expansion_lengths(rules, base).astype("<u4").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    def run(batches):
        from pyspark import TaskContext

        index, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        before, held, doc_ids, parts = 0, 0, [], []
        for b in in_groups(batches):
            for d, ids in zip(b.column("doc_id").to_pylist(), encode(b.column("text")), strict=True):
                doc_ids.append(d)
                parts.append(np.append(ids, np.uint32(END_ID)))
                held += len(parts[-1])
                if held >= SHARD_IDS:
                    yield pack(index, before, doc_ids, parts)
                    before, held, doc_ids, parts = before + held, 0, [], []
        if parts:
            yield pack(index, before, doc_ids, parts)

    def in_groups(batches):
        """The rows in tables of at least _TEXT_BYTES, as far as there are so many; a batch beyond that is cut."""
        group, size = [], 0
        for b in batches:
            for i in range(0, b.num_rows, 256):
                group.append(b.slice(i, 256))
                size += group[-1].column("text").nbytes
                if size >= _TEXT_BYTES:
                    yield pa.Table.from_batches(group).combine_chunks().to_batches()[0]
                    group, size = [], 0
        if group:
            yield pa.Table.from_batches(group).combine_chunks().to_batches()[0]

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _FILE).write.parquet(path)


_SCHEMA = pa.schema([("range", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("n_tokens", pa.list_(pa.int64())), ("base", pa.int32()), ("width", pa.int32()),
                     ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])


def shard_arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(sequence, rules, lengths, base) of a shard as read from its file; the arguments of ``decode``."""
    kind = f"<u{row['width']}"
    return (np.frombuffer(row["symbols"], kind).astype(np.int64), np.frombuffer(row["rules"], kind).reshape(-1, 2).astype(np.int64),
            np.frombuffer(row["lengths"], "<u4").astype(np.int64), row["base"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files."""
    shards = spark.read.schema(_FILE).parquet(path)
    # One row per range: as many as the writing job had partitions.
    ends = shards.groupBy("range").agg(F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)))
    starts, total = [], 0
    for index, size in sorted(ends.collect()):
        starts.append((index, total))
        total += size
    starts = F.broadcast(spark.createDataFrame(starts, "range int, start long"))

    def run(batches):
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                ids = memoryview(expand_all(*shard_arrays(row)).astype("<u4").tobytes())
                n = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(n)
                crc = [zlib.crc32(ids[4 * (e - k): 4 * e]) for e, k in zip(ends.tolist(), row["n_tokens"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - n + row["before"] + row["start"]), pa.array(n),
                     pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(starts, "range").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize all documents into Re-Pair files and report what the files hold for each.

    The tokenizer's folder is that of the environment variable TOKENIZER_DIR unless given.
    """
    path = scratch_dir(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER), path)
    return read_token_files(spark, path)
