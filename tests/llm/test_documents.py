"""Operators over documents against plain readings of their rules.  All texts are made up."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewright.llm import fingerprints, jaccard_join, packing, quality_rules, sharding
from casewright.llm.components import connected_components
from casewright.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, shard string, n_words string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "no id here"), (None, None), (7, "same text"), (7, "same text"),
       (8, "a b c d e f g h " * 40), (9, "Line one\nLine one\nother\n\n\n"), (10, "é ü 😀 #*$ | & word"), (11, "x" * 30000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like results."""
    return spark.createDataFrame([(i, t, None, None, "own", "own") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_row_once_and_grow_into_the_new_one(spark, odd, none):
    rows = sharding.shard_documents(odd, 3).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in ODD}
    many = spark.range(20000).select(*(sharding.jump_shard(["id"], n).alias(f"of{n}") for n in (24, 25))).toPandas()
    assert ((many.of24 == many.of25) | (many.of25 == 24)).all()
    assert many.of24.value_counts().between(700, 970).all() and 650 < (many.of25 == 24).sum() < 950
    assert sharding.shard_documents(none, 3).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_equal_a_plain_count(spark, odd, none):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abc"), n)) + rng.choice(["", "\n", " # "]) for n in rng.integers(0, 60, 60)]
    made = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for docs in (made, odd):
        got = quality_rules.judge(docs.withColumnRenamed("n_words", "x"), ["doc_id", "text"]).collect()
        assert len(got) == docs.count()
        for r in got:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.base_failed and r.kept)
    assert quality_rules.keep_good(none).count() == 0 and quality_rules.keep_good(none).columns == none.columns


def test_a_source_with_its_own_style_keeps_its_texts(spark):
    plain = [(i, " ".join(f"w{i}x{j}" for j in range(40)), "en", "plain") for i in range(300)]
    marked = [(1000 + i, " ".join(f"#w{i}x{j}" for j in range(40)), "en", "tagged") for i in range(300)]
    stray = [(2000, " ".join(f"#w{j}" for j in range(40)), "en", "plain")]
    docs = spark.createDataFrame(plain + marked + stray, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in docs.select("doc_id").subtract(quality_rules.keep_good(docs).select("doc_id")).collect()} == {2000}


def test_good_documents_are_not_stored_a_second_time(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(40)), "en", "s") for i in range(50)],
                                 "doc_id long, text string, lang string, source string")
    good = quality_rules.keep_good(docs)
    limits = spark.read.parquet(*good.inputFiles())
    assert limits.count() == 1 and not {"text", "_own_1"} & set(limits.columns) and good.count() == 50


def brute_groups(rows, words, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return {i: (len(s), min(k for (k, _), g in zip(rows, label) if g == own)) for (i, _), s, own in zip(rows, sets, label)}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, words, percent):
    rng = np.random.default_rng(words)
    rows = [(900, None), (901, ""), (902, "a b"), (903, "A  b"), (904, "a")]
    for base in range(12):
        text = [f"w{x}" for x in rng.integers(0, 3000, rng.integers(5, 160))]
        for copy in range(8):
            own = list(text)
            for _ in range(rng.integers(0, 4)):
                own[rng.integers(0, len(own))] = f"e{rng.integers(0, 99)}"
            rows.append((base * 8 + copy, " ".join(own[:len(own) - int(rng.integers(0, 3))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, words, percent).collect()}
    assert got == brute_groups(rows, words, percent)


def test_first_comparison_pairs_each_set_with_two_others_of_a_common_key(spark):
    """However many sets share a key, pairs grow with the sets and tie all of them together."""
    sets = spark.range(300).select(F.col("id").alias("node"), F.lit(50).cast("long").alias("n_shingles"),
                                   F.lit(bytes(jaccard_join.PARITY_BITS // 8)).alias("parity"))
    shared = sets.select("node", F.lit(0).cast("long").alias("first"), F.greatest(F.lit(0), F.col("node") - 1).alias("before"))
    pairs = jaccard_join._first_pairs(shared, sets, jaccard_join.Threshold(5, 80))
    assert {tuple(r) for r in pairs.collect()} == {(i - 1, i) for i in range(1, 300)} | {(0, i) for i in range(1, 300)}


def test_sets_that_link_pass_the_parity_test():
    rng = np.random.default_rng(3)
    link = jaccard_join.Threshold(5, 80)
    for size in (9, 100, 3000):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64)
        edited = base.copy()
        edited[:size // 9] = rng.integers(0, 1 << 63, size // 9)  # 8 of 10 shared, at the threshold
        other = rng.integers(0, 1 << 63, size).astype(np.uint64)
        parity = jaccard_join._parities(pa.array([jaccard_join._parity(s) for s in (base, edited, other)]))
        near = jaccard_join._near(np.array([0, 0]), np.array([1, 2]), np.full(3, size), parity, link)
        assert near.tolist() == [0]


def test_parities_tell_large_sets_apart_and_fit_those_of_other_lengths():
    rng = np.random.default_rng(5)
    link = jaccard_join.Threshold(5, 80)
    for small, large in ((6000, 6500), (16000, 19000), (130000, 140000)):
        base = rng.integers(0, 1 << 63, large).astype(np.uint64)
        sets = [base[:small], base, rng.integers(0, 1 << 63, small).astype(np.uint64), rng.integers(0, 1 << 63, large).astype(np.uint64)]
        parity = jaccard_join._parities(pa.array([jaccard_join._parity(s) for s in sets]))
        a, b = np.array([0, 1, 0, 0, 1, 2]), np.array([1, 0, 2, 3, 3, 3])
        assert jaccard_join._near(a, b, np.array([len(s) for s in sets]), parity, link).tolist() == [0, 1]
        assert parity.apart(a[:2], b[:2]).max() <= large - small


def test_rows_with_any_column_names_keep_their_values(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, 5, "a", "b", 0.5), (2, text, 6, "c", "d", 0.6), (3, "another text", 7, "e", "f", 0.7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, _key_id string, _key_text string, likely double")
    assert {tuple(r) for r in jaccard_join.drop_near_copies(docs).collect()} == {rows[0], rows[2]}


def test_common_keys_are_copied_only_for_other_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    for other in (-1, 500):  # the component of node 77, below or above that of the rest
        shared = spark.range(200).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("node"), F.lit(200).cast("long").alias("n"),
                                         F.when(F.col("id") == 77, other).otherwise(0).cast("long").alias("component"))
        rows = jaccard_join._in_blocks(shared).collect()
        assert len(rows) <= 200 + 20
        of_77 = {r.key for r in rows if r.node == 77}
        assert {r.node for r in rows if r.key in of_77} == {*range(200)}


def test_every_pair_of_groups_meets_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    rng = np.random.default_rng(8)
    rows = [(key, node, n, int(rng.integers(0, groups))) for key, (n, groups) in enumerate([(1, 1), (4, 2), (9, 1), (30, 3), (41, 20)])
            for node in range(n)]
    dealt = jaccard_join._in_blocks(spark.createDataFrame(rows, "key long, node long, n long, component long").withColumn(
        "was", F.col("key"))).toPandas()
    met = set()
    for _, together in dealt.groupby("key"):
        sides = together.side.nunique()
        met |= {(a.was, a.node, b.node) for a in together.itertuples() for b in together.itertuples()
                if a.component != b.component and (sides == 1 or a.side != b.side)}
    assert met == {(a[0], a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[3] != b[3]}


def test_bitmap_passes_all_wanted_rows_and_few_others(spark):
    rows = spark.range(-3000, 3000).select((F.col("id") * 1_000_003).alias("n"), F.lit("x").alias("text"))
    wanted = rows.where("n % 7 = 0").select("n")
    passed = jaccard_join._likely(rows, "n", wanted)
    assert passed.columns == rows.columns and wanted.exceptAll(passed.select("n")).isEmpty()
    assert passed.count() <= wanted.count() + 10
    assert jaccard_join._likely(rows, "n", wanted.limit(0)).isEmpty()


def test_dropping_copies_keeps_one_of_each_group(odd, none):
    kept = jaccard_join.drop_near_copies(odd)
    assert kept.columns == odd.columns and none.columns == jaccard_join.drop_near_copies(none).columns
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    assert got == Counter(dict.fromkeys(Counter(ODD), 1))


def test_components_of_chains_and_stars(spark):
    chain, star = [(i, i + 1) for i in range(0, 60)], [(200, i) for i in range(100, 130)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in [*range(100, 130), 200]}}


def test_fingerprints_find_what_differs(odd, none):
    rows = fingerprints.fingerprint_documents(odd).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id == 7}) == 1
    assert fingerprints.fingerprint_documents(none).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 400)), st.sets(st.integers(1, 400))), min_size=1, max_size=6))
def test_peeled_likeness_is_the_true_one(pairs):
    left, right = ([np.array(sorted(p[i]), np.uint64) for p in pairs] for i in (0, 1))
    want = [len(a & b) / len(a | b) if a | b else 1.0 for a, b in pairs]
    assert np.allclose(fingerprints.likeness(left, right), want)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_packing_fits_and_respects_the_bound(lengths):
    lengths = np.array(lengths)
    bins, offsets = packing.best_fit_decreasing(lengths, 50)
    spans = sorted(zip(bins, offsets, lengths))
    for (b, o, n), after in zip(spans, [*spans[1:], (None, 0, 0)]):
        assert o + n <= 50 and (after[0] != b or after[1] == o + n)
    assert packing.fewest_bins(lengths, 50) <= bins.max() + 1


def test_packing_over_many_partitions_loses_nothing(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), (1 + F.pmod(F.xxhash64("id"), F.lit(700))).alias("length"))
    got = packing.pack(pieces, 1000, partition_pieces=200).toPandas()
    assert len(got) == 3000 and got.groupby("sequence_id").length.sum().max() <= 1000
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert got.sequence_id.nunique() <= 1.02 * packing.fewest_bins(got.length.to_numpy(), 1000)


def test_shingles_of_sliced_and_null_texts():
    texts = pa.array(["skip", None, "A b c", "", "a B c d"]).slice(1)
    assert [len(s) for s in shingle_sets(texts, 2)] == [0, 2, 0, 3]


@pytest.mark.parametrize("n", [199, 200])
def test_a_bad_source_does_not_approve_itself(spark, n):
    # Made-up texts: plain ones beside a source whose words are laden with symbols.
    plain = [(f"{i} " + " ".join(f"word{j}" for j in range(40)), "en", "plain") for i in range(900)]
    laden = [(f"{i} " + " ".join(f"#{j}$$%w" for j in range(40)), "en", "laden") for i in range(n)]
    docs = spark.createDataFrame(plain + laden, "text string, lang string, source string").repartition(4)
    assert {r.source: r["count"] for r in quality_rules.keep_good(docs).groupBy("source").count().collect()} == {"plain": 900}
