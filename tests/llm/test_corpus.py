"""Corpus operations on small rows made up for the tests, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pumpsentry.llm import (boilerplate, components, decontamination, extraction, mixing, pseudonyms, sharding, simhash,
                            token_files, topk, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud window garden letter market silver winter bridge candle forest harbour island jacket".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain rows, copies, near copies, a repeated row, empty and null texts, a null id and a very long text."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(1, 120))) for i in range(60)]
    long = sentence(rng, 30_000)
    rows += [(60, rows[3][1]), (61, rows[3][1].upper()), (62, None), (63, ""), (64, "  \n"), (65, long), (66, long + " end"),
             (None, sentence(rng, 20)), (7, rows[7][1])]
    return spark.createDataFrame([(i, t, rng.choice(["en", "de", None]), rng.choice(["src0", "a", "b", None]), len(t or "")) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def with_clashes(df):
    """Columns under the names that the operations use themselves."""
    for c in ("size", "shard", "slot", "epoch", "record", "fp", "nth", "score", "key", "tokens", "before", "row", "leaf"):
        df = df.withColumn(c, F.lit("own"))
    return df


def test_shards_are_contiguous_and_balanced(docs):
    out = sharding.shard_by_size(docs.where("doc_id != 65 and doc_id != 66"), 5, sharding.record_size(F.col("text")), [F.col("doc_id")]).toPandas()
    out = out.sort_values(["shard", "slot"])
    assert out.doc_id.is_monotonic_increasing or out.doc_id.isna().iloc[0]
    assert all(g.slot.tolist() == list(range(len(g))) for _, g in out.groupby("shard"))
    assert out.groupby("shard")["size"].sum().sub(out["size"].sum() / 5).abs().max() <= out["size"].max()


def test_mix_reaches_quotas_and_redistributes():
    # The short leaf's rest goes to its sibling, not to the other domain.
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    quotas = mixing.leaf_quotas(tokens, mixing.Mix(budget=0.5, max_epochs=1))
    assert quotas[("a", "x")] == 10 and quotas[("a", "y")] == pytest.approx(492.5) and quotas[("b", "x")] == pytest.approx(502.5)
    # Only when all of a domain is used up does the other get more.
    quotas = mixing.leaf_quotas({("a", "x"): 10, ("b", "x"): 1000}, mixing.Mix(budget=0.5, max_epochs=2))
    assert quotas == {("a", "x"): 20, ("b", "x"): 485}


def test_mix_selects_prefixes_of_epochs(spark):
    rows = spark.createDataFrame([(i, "a" if i % 4 else "b", 10) for i in range(400)], "id long, s string, n long")
    out = mixing.mix_sources(rows, [F.col("s")], F.col("n"), F.col("id"), mixing.Mix(budget=1.0)).select("record.*", "epoch").toPandas()
    assert abs((out.s == "a").sum() - 200) <= 1 and abs((out.s == "b").sum() - 200) <= 1
    assert set(out[(out.s == "b") & (out.epoch == 0)].id) == set(range(0, 400, 4))
    again = mixing.mix_sources(rows, [F.col("s")], F.col("n"), F.col("id"), mixing.Mix(budget=1.0)).select("record.id", "epoch").toPandas()
    assert set(map(tuple, again.to_numpy())) == set(map(tuple, out[["id", "epoch"]].to_numpy()))


def slow_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_fingerprints_equal_the_definition():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        text = sentence(rng, n).title()
        assert simhash.fingerprint(text) & (1 << 64) - 1 == slow_fingerprint(text)
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("leaf_rows", [20_000, 40])
def test_near_links_connect_what_brute_force_connects(spark, leaf_rows):
    rng = random.Random(3)
    fps = [rng.getrandbits(64) for _ in range(150)]
    for f in fps[:60]:  # chains and a dense cluster
        fps += [f ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)]
    fps += [fps[0] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)]
    for i in (20, 40, 59, 62):  # pairs that differ in the sign and one more bit, and no third fingerprint beside them
        f = rng.getrandbits(64)
        fps += [f, f ^ 1 << 63 ^ 1 << i]
    f = rng.getrandbits(64)
    fps += [f, f ^ 0b1111 << 60]  # 4 bits apart
    fps = sorted(set(fps))
    x = np.array(fps, np.uint64).view(np.int64)
    near = np.array([[(a ^ b).bit_count() <= 3 for b in fps] for a in fps])
    label = np.arange(len(x))
    while not np.array_equal(label, new := np.array([label[row].min() for row in near])):
        label = new
    df = spark.createDataFrame([(int(f),) for f in x], "fp long")
    links = simhash.near_links(df, leaf_rows=leaf_rows)
    assert links.count() < near.sum()
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    got = [roots.get(int(f), int(f)) for f in x]
    assert len(set(zip(got, label.tolist()))) == len(set(got)) == len(set(label.tolist()))


def test_one_of_each_near_duplicate_group_stays(spark, docs, empty):
    out = simhash.drop_near_duplicates(spark, with_clashes(docs), "")
    assert out.columns == with_clashes(docs).columns
    kept = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and 3 in kept and not {60, 61, 63, 64} & set(kept) and {7, 62, 65, None} <= set(kept) and 66 not in kept
    assert simhash.drop_near_duplicates(spark, empty, "").count() == 0


def test_leaks_are_found_through_changed_words(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (15, 30, 60, 5)] + [None, ""]
    changed = items[1].split()
    changed[7] = changed[20] = "other"
    short = items[0].split()
    short[7] = "other"
    part = items[2].split()[20:40]
    texts = [sentence(rng, 50) + " " + items[0] + ". " + sentence(rng, 9), " ".join(changed), " ".join(short), "x y " + " ".join(part),
             " ".join(items[2].split()[:6]) + " " + sentence(rng, 60), sentence(rng, 400), "", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = {(r.key, r.item_id) for r in decontamination.leaked_passages(rows, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 0), (3, 2)}
    assert decontamination.leaked_passages(rows, bench.limit(0)).count() == 0


def test_short_items_are_found_whole(spark):
    bench = spark.createDataFrame([(0, "Who wrote it?"), (1, "\u6771\u4eac\u306f\u9996\u90fd"), (2, "one two three four five six seven eight nine ten"), (3, "?"), (4, None)],
                                  "item_id long, text string")
    texts = ["And who wrote it, then?", "who wrote", "\u5929\u6c17\u3002\u6771\u4eac\u306f\u9996\u90fd\u3002", "zero one two three four five six seven eight nine ten", "who wrote it", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = {tuple(r) for r in decontamination.leaked_passages(rows, bench).select("key", "item_id", "score", "at").collect()}
    assert found == {(0, 0, 3, 1), (2, 1, 1, 1), (3, 2, 10, 1), (4, 0, 3, 0)}


def test_items_as_long_as_a_mask_are_found_without_an_end(spark):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    texts = [item, item.replace("one", "once"), item.replace("eleven", "twelve"), item.replace("one", "once").replace("eleven", "twelve")]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    assert {r.key: r.score for r in decontamination.leaked_passages(rows, bench).collect()} == {0: 11, 1: 10, 2: 10}


def test_stages_keep_clean_documents_whatever_the_tables_hold(spark, docs, tmp_path):
    """A benchmark item of one common word, and neither documents nor labels to learn toxicity from."""
    item = WORDS[0] + "1"
    tables = {"benchmark": spark.createDataFrame([(0, item), (1, "so many words make a leak")], "item_id long, text string"),
              "documents": docs.limit(0), "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.createDataFrame([(1, f"a clean {item}"), (2, "Here so many words make a leak."), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(spark, rows, str(tmp_path)).collect()) == [1, 3]
    assert toxicity.drop_toxic(spark, rows, str(tmp_path)).count() == 3
    assert toxicity.toxicity_scores(spark, str(tmp_path)).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # the smaller tables label too few toxic documents to learn from
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").toPandas()
    held = scored[scored.held_out]
    assert (held[held.toxic == 0].predicted == 0).mean() > 0.95
    # Some documents marked as toxic there hold no insult.
    assert (held[held.toxic == 1].predicted == 1).mean() > 0.9


def test_kernel_sees_insults_through_gaps():
    rng = random.Random(2)
    clean = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(4, 12))) for _ in range(2000)]
    model = toxicity.fit(["dimwit", "numbskull", "blockhead"], clean, np.ones(2003))  # mild insults, made up for the test
    texts = ["you dimwit there", "a num-bskull!", "b l o c k h e a d", "d.i.m.w.i.t", " ".join(clean[:50]), "", None, "x" * 5000]
    margins = toxicity.text_margins(texts, model, {})
    assert min(margins[:4]) > toxicity.MIDDLE > max(margins[4:])


def test_token_files_round_trip(spark, docs, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, os.path.join(folder, token_files.TOKENIZER), path)
    got = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    encode, start = token_files.Encoder(os.path.join(folder, token_files.TOKENIZER)).tokenizer.encode, 0
    want = {}
    for r in docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 0]
        want.setdefault(r.doc_id, (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for r in got.itertuples():
        assert r.start == start and (r.n_tokens, r.ids_crc32) == want[None if np.isnan(r.doc_id) else r.doc_id]
        start += r.n_tokens
    assert len(got) == docs.count()


def test_encoder_equals_the_tokenizer():
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    texts = ["", " ", "a b", " a  b ", "a \n b\n c", "it 's\u00a0 x \u2003y", "\x1c a \x1d", "end <|endoftext|> of", "12 345 , .. a'll \t", "x" * 99 + " y",
             "one, two; (three). it's! \u00e9t\u00e9, 5\u00bd. \u03b1. a\u0301, x?!", "a.\nB c\n", "\n", "a\u3000b c", "a  ", "  a", None]
    for _ in range(2):  # the second time from memory
        assert [ids.tolist() for ids in encoder(pa.array(texts))] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_grammar_gives_random_access():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 30, 20_000), np.zeros(999, int), np.arange(50), np.array([7]), np.array([], int)):
        seq, rules, base = token_files.compress(ids, 8)
        assert np.array_equal(token_files.expand(seq, rules, base), ids) and (len(seq) < len(ids) or len(ids) <= 50)
        lengths = token_files.expansion_lengths(rules, base)
        assert np.array_equal(token_files.expand_all(seq, rules, lengths, base), ids)
        for a, b in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids))):
            if 0 <= a < b:
                assert np.array_equal(token_files.decode(seq, rules, lengths, base, a, b), ids[a:b])


def test_grammar_covers_long_copies():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.r_[passage, rng.integers(0, 5000, 9)] for passage in [rng.integers(0, 5000, 1000)] for _ in range(60)])
    seq, rules, base = token_files.compress(ids)
    assert np.array_equal(token_files.expand(seq, rules, base), ids)
    assert token_files.expansion_lengths(rules, base).max() > 500
    assert np.unique(seq[:-1] << 32 | seq[1:], return_counts=True)[1].max() < token_files.MIN_COUNT


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(0, 20, (900, 8)))
    x[100:200] = x[100]  # equal vectors tie
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, x array<double>")
    queries = rows.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    got = topk.top_k(rows, queries, 20, shard_rows=200, block_rows=20)
    want = set()
    for q in range(0, 900, 20):
        s = x @ x[q]
        s[q] = -np.inf
        want |= {(q, r + 1, int(i), int(s[i])) for r, i in enumerate(np.lexsort((np.arange(900), -s))[:20])}
    assert {tuple(r) for r in got.collect()} == want


def test_pseudonyms_keep_format_checks_and_links(spark):
    # All values are made up for the test.
    text = "+1 (262) 555-3752, 4111 1111 1111 1111; 4111111111111112 10.1.2.3 2024-02-29 31/12/1999 2024-13-41 ann.29@mail.example.com"
    df = spark.createDataFrame([(text,), ("again +1 (262) 555-3752.",), ("",), (None,), ("no numbers 12",)], "text string")
    a, b, *rest = [r.text for r in pseudonyms.with_pseudonyms(df, "text", "k").collect()]
    assert rest == ["", None, "no numbers 12"] and "4111111111111112" in a and "2024-13-41" in a and "@mail.example.com" in a
    for gone in ("555-3752", "4111 1111", "10.1.2.3", "2024-02-29", "31/12/1999", "ann.29"):
        assert gone not in a
    assert a[:17] == b[6:23]
    digits = [int(c) for c in a[19:38] if c != " "]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_plain_telephone_and_account_numbers(spark):
    # All values are made up for the test.
    phones = ["262 555 3752", "262.555.3752", "262-555-3752"]
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034 THIS"]
    kept = ["DE88 3704 0044 0532 0130 00", "1 262 555 3752 9", "AB12 CARS"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(phones + accounts + kept)], "i int, text string")
    out = [r.text for r in pseudonyms.with_pseudonyms(df, "text", "k").orderBy("i").collect()]
    assert out[7:] == kept and len({"".join(filter(str.isdigit, p)) for p in out[:3]}) == 1
    for old, new in zip(phones + accounts, out):
        assert new != old and len(new) == len(old) and all(a.isdigit() if b.isdigit() else a == b for a, b in zip(new, old))
    for new in out[3:7]:
        compact = new.removesuffix(" THIS").replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def test_long_numbers_stay_apart(spark):
    numbers = [f"{i * 10**9 + j:018d}" for i in (0, 1, 10**9 - 2, 10**9 - 1) for j in (0, 1, 10**9 - 2, 10**9 - 1)]
    df = spark.createDataFrame([(n,) for n in numbers], "n string")
    out = {r[0] for r in df.select(pseudonyms.permute_digits(F.col("n"), "k", "t")).collect()}
    assert len(out) == len(numbers) and all(len(n) == 18 for n in out)


def test_feistel_is_a_permutation(spark):
    one = spark.range(0, 221).select(pseudonyms.feistel(F.col("id"), F.lit(17).cast("long"), F.lit(13).cast("long"), "k", F.lit("t")).alias("v"))
    assert sorted(r.v for r in one.collect()) == list(range(221))


def test_site_boilerplate_goes(spark):
    rows = [("s", f"Menu\nline {i}\n Menu \nShare") for i in range(20)] + [("t", "Menu\nShare"), ("t", None), (None, ""), (None, "x"), ("u", "Menu\na"), ("u", "Menu\nb")]
    df = spark.createDataFrame(rows, "site string, text string")
    out = boilerplate.drop_site_boilerplate(df, F.col("site"), F.col("text")).select("record.site", "text", "n_dropped").collect()
    assert {(r.site, r.text, r.n_dropped) for r in out} == {*(("s", f"line {i}", 3) for i in range(20)), ("t", "Menu\nShare", 0), ("t", None, 0), (None, "", 0), (None, "x", 0),
                                                              ("u", "a", 1), ("u", "b", 1)}


@pytest.mark.parametrize("head", [
    "<head><title>T</title><style>p{}</style></head>", "<head><title>T</title><meta charset=utf-8>", "<head lang=en><script>'<p>'</script>",
    "<head><title>T</head>", "<HEAD>\n<link rel=x><noscript><img src=x></noscript></HEAD>", "<head><!-- <p> --><title>T</title>"])
@pytest.mark.parametrize("body", ["<body>", ""])
def test_text_after_any_head_is_read(head, body):
    after = body + "<article><p>A story.</p><iframe></head></iframe><p>Its end.</article>"
    assert extraction.page_blocks("<html>" + head + after) == extraction.page_blocks("<html>" + after)
    assert [b.text for b in extraction.page_blocks("<html>" + head + after)] == ["A story.", "Its end."]


def test_inline_tags_and_wrapped_source_keep_a_line_whole(spark):
    pages = ["<!DOCTYPE html><title>T</title><ul><li><a href=x>Home</a></li><li>News</li></ul><p>Do <em>not</em>\n   open<!-- x --> <x-y>the</x-y> "
             "<A HREF=y>door</A>.<br/>Un<b>til</b> noon<script>'<p>'</script>!</p><address>A</address>B<pre class=c>one\n<i>two</i>\n</pre>C\nD", None, ""]
    df = spark.createDataFrame(list(enumerate(pages)), "id long, html string").orderBy("id")
    assert [r.t for r in df.select(boilerplate.visible_lines(F.col("html")).alias("t")).collect()] == [
        "T\nHome\nNews\nDo not open the door.\nUntil noon!\nA\nB\none\ntwo\nC D", None, ""]


def test_training_pages_are_few_and_different(spark):
    rows = [(i, f"<p>{i}") for i in range(50)] + [(7, "<p>7")] * 30 + [(8, "other"), (None, None), (99, "x" * (extraction.LONGEST_TRAINING_PAGE + 1))]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert sorted(extraction.training_pages(pages, 200)) == sorted({h for _, h in rows[:-2]})
    some = extraction.training_pages(pages.where("page_id != 7"), 10)
    assert len(some) == 10 and some == extraction.training_pages(pages.where("page_id != 7").repartition(5), 10)
    assert extraction.training_pages(pages.limit(0)) == []


def test_main_text_of_pages():
    page = ("<html><body><nav><a href=x>Home</a></nav><article><h1>A title</h1><p>One &amp; two,\n three sentences of a story.<p>More of it "
            "follows here, and it goes on.</article><footer>(c) 2020 all rights</footer>")
    net = extraction.train([page] * 10, made=500, epochs=6)
    want = "A title\nOne & two, three sentences of a story.\nMore of it follows here, and it goes on."
    assert extraction.main_texts([page, None, "", page], net) == [want, "", "", want]


def test_stages_take_empty_tables_and_clashing_names(spark, docs, empty, small):
    rows = with_clashes(docs)
    for stage in (toxicity.drop_toxic, decontamination.drop_contaminated, mixing.mix_documents):
        out = stage(spark, rows, small)
        assert out.columns == rows.columns and out.count() > 20
        assert stage(spark, empty, small).count() == 0
    out = sharding.shard_documents(spark, rows, small)
    assert set(out.columns) == set(rows.columns) and out.count() == rows.count()
    assert sharding.shard_documents(spark, empty, small).count() == 0
