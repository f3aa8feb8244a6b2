"""Near-duplicate groups by SimHash fingerprints, found through vantage-point trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.llm.common import packed, read_table, written
from pumpsentry.llm.components import connected_components, spanning_links

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# ASCII capitals to small letters; bytes.split() then parts words at ASCII white space.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingle hashes turned into bits at a time.
_BLOCK = 1 << 14


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included, as a signed integer.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values.  A text with fewer words than a shingle
    is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else ()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= width:
        hashes = [digest(line, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        hashes = [digest(line[a:b], SEED)
                  for a, b in zip([0, *ends[:-width].tolist()], (ends[width - 1:] - 1).tolist(), strict=True)]
    values, ones = np.array(hashes, dtype="<u8"), np.zeros(64, np.int64)
    for i in range(0, len(values), _BLOCK):
        block = values[i: i + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > len(values), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` without the column ``text`` and with ``fp``, the fingerprint of each text as a long."""
    rest = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*rest, T.StructField("fp", T.LongType())])

    def run(batches):
        for b in batches:
            fps = pa.array([fingerprint(t.as_py(), width) for t in b.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in rest), fps], names=schema.names)

    return df.mapInArrow(run, schema)


# --- the trees -------------------------------------------------------------------------------------------------------
#
# A pair within 3 bits has a half, of 32 bits, in which it differs by at most 1 bit.  So each half gets a tree that is
# searched for partners within 1 bit.  On level i of a tree, fingerprints part by their Hamming distance to a vantage
# point on the i-th band of the half.  Bands are disjoint, so distances over bands add up, and by the triangle
# inequality two fingerprints whose distances to the vantage points differ by more than 1 in sum are more than 1 bit
# apart.  A branch that breaks this bound is pruned: a fingerprint visits only its own leaf and the leaves one step
# farther on one level.  Partners on the other side of such a boundary are members there.

HALVES = 2
LEVELS = 8
BAND = 32 // LEVELS
# Alternating vantage point; any other would do, as distances on a band spread the same way.
VANTAGE = 0x5A5A5A5A5A5A5A5A
# Fingerprints that one task compares with each other; fuller leaves are dealt over several tasks.
LEAF_ROWS = 20_000


def _leaf_visits(max_bits: int) -> Column:
    """Array of (leaf, member) for one fingerprint: its own leaf in each tree, and those across a boundary."""
    if max_bits > 2 * HALVES - 1:
        raise ValueError(f"the trees find partners within {2 * HALVES - 1} bits")
    visits = []
    apart = F.col("fp").bitwiseXOR(F.lit(VANTAGE))
    for half in range(HALVES):
        steps = [F.bit_count(F.shiftrightunsigned(apart, half * 32 + i * BAND).bitwiseAND(F.lit((1 << BAND) - 1)))
                 for i in range(LEVELS)]
        own = sum((d * (BAND + 1) ** i for i, d in enumerate(steps)), F.lit(half * (BAND + 1) ** LEVELS).cast("long"))
        visits.append(F.struct(own.alias("leaf"), F.lit(True).alias("member")))
        visits += [F.when(d < BAND, F.struct((own + (BAND + 1) ** i).alias("leaf"), F.lit(False).alias("member")))
                   for i, d in enumerate(steps)]
    return F.filter(F.array(*visits), lambda v: v.isNotNull())


def _compare(fps: np.ndarray, group: np.ndarray, member: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group (rows are sorted by group), reduced to a spanning forest."""
    left, right, held = [], [], 0
    at = np.arange(len(fps))
    step = 1
    while len(at := at[at + step < len(fps)]) and len(at := at[group[at] == group[at + step]]):
        # Of a negative number, bitwise_count would count the bits of its absolute value.
        near = np.bitwise_count((fps[at] ^ fps[at + step]).view(np.uint64)) <= max_bits
        near &= member[at] | member[at + step]
        if near.any():
            left.append(fps[at[near]])
            right.append(fps[at[near] + step])
            held += len(left[-1])
        if held > 2_000_000:  # dense groups: keep a forest, not all pairs
            a, b = spanning_links(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], len(a)
        step += 1
    if not left:
        return np.empty(0, fps.dtype), np.empty(0, fps.dtype)
    return spanning_links(np.concatenate(left), np.concatenate(right))


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    The links of a dense group form a forest rather than all its pairs, but connect the same fingerprints.  A leaf
    with more than ``leaf_rows`` rows is cut into chunks, and every two chunks meet in a task of their own.
    """
    visits = fps.select("fp", F.explode(_leaf_visits(max_bits)).alias("v")).select("fp", "v.leaf", "v.member")
    full = visits.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > leaf_rows)
    full = written(full.select("leaf", F.ceil(F.col("n") * 2 / leaf_rows).cast("int").alias("chunks")), "full-leaves")
    if full.isEmpty():
        visits = visits.withColumn("cell", F.lit(0))
    else:
        own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
        cells = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                            lambda j: F.least(own, j) * F.col("chunks") + F.greatest(own, j))
        visits = (visits.join(full, "leaf", "left")
                  .select("fp", "leaf", "member", F.explode(F.coalesce(cells, F.array(F.lit(0)))).alias("cell")))

    def search(batches):
        # A leaf may go on in the next batch, so its rows wait until the next leaf begins.
        waiting: list[pa.RecordBatch] = []

        def links(rows):
            t = pa.Table.from_batches(rows)
            leaf, cell = t["leaf"].to_numpy(), t["cell"].to_numpy()
            group = np.cumsum(np.r_[False, (leaf[1:] != leaf[:-1]) | (cell[1:] != cell[:-1])])
            a, b = _compare(t["fp"].to_numpy(), group, t["member"].to_numpy(zero_copy_only=False), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for b in batches:
            if not b.num_rows:
                continue
            leaf, cell = b.column("leaf").to_numpy(), b.column("cell").to_numpy()
            last = int(np.flatnonzero((leaf != leaf[-1]) | (cell != cell[-1]))[-1]) + 1 if (
                leaf[0] != leaf[-1] or cell[0] != cell[-1]) else 0
            if waiting and (last or waiting[-1].column("leaf")[-1].as_py() != leaf[0]
                            or waiting[-1].column("cell")[-1].as_py() != cell[0]):
                yield links([*waiting, b.slice(0, last)])
                waiting = [b.slice(last)]
            elif last:
                yield links([b.slice(0, last)])
                waiting = [b.slice(last)]
            else:
                waiting.append(b)
        if waiting:
            yield links(waiting)

    dealt = visits.repartition("leaf", "cell").sortWithinPartitions("leaf", "cell")
    return dealt.mapInArrow(search, "a long, b long")


def fingerprint_groups(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, root) for every distinct fingerprint of ``fps``: equal roots are connected by steps of ``max_bits`` or less."""
    distinct = written(fps.select("fp").distinct(), "fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    return (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .select("fp", F.coalesce("root", "fp").alias("root")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; a group is named by its smallest doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = written(with_fingerprints(docs, "text"), "prints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = written(fingerprint_groups(prints).join(firsts, "fp"), "roots")
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(roots.join(names, "root").select("fp", "component_id"), "groups")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each near-duplicate group the document with the smallest doc_id stays, nulls last.

    Repeated rows are duplicates too, so exactly one row of each group stays.
    """
    rows = docs.select(packed(docs), "text", F.monotonically_increasing_id().alias("nth"))
    prints = written(with_fingerprints(rows, "text"), "prints")
    place = F.struct(F.col("record.doc_id").isNull().alias("last"), F.col("record.doc_id").alias("id"), "nth")
    firsts = prints.groupBy("fp").agg(F.min(place).alias("first"))
    kept = (fingerprint_groups(prints).join(firsts, "fp").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.nth").alias("nth")))
    return prints.join(written(kept, "kept"), "nth", "left_semi").select("record.*")
