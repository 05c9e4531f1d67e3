"""Packing into training windows.  All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewright.llm.window_packing import END, OpenWindows, pack_windows, run_pack_windows, window_ids
from casewright.llm.word_ids import WordEncoder

PARTS = ["a", "The", " ", "  ", "\n", "\t", "'s", "İ", "Σ", "ß", "é", "1", "²", "中文", "<|endoftext|>", "<|", "\x1c",
         "　", "\xa0", "...", "don't", "😀", "​", "_", "\x85", "\x00", "antidisestablishment"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_the_library(library):
    rng, own = np.random.default_rng(11), WordEncoder(os.environ["TOKENIZER_DIR"])
    for _ in range(4000):
        text = "".join(rng.choice(PARTS, rng.integers(0, 14)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_of_the_vocabulary_is_one_merge_result(library):
    own = WordEncoder(os.environ["TOKENIZER_DIR"])
    texts = [library.decode([i], skip_special_tokens=False) for i in range(library.get_vocab_size() - 2)]
    for text in {t for token in texts for t in (token.replace("</w>", ""), token.replace("</w>", "s"))}:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_open_windows_stay_few_and_leave_full():
    rng, windows = np.random.default_rng(2), OpenWindows(capacity=64, slots=5)
    closed = []
    for i in range(500):
        n = int(rng.integers(1, 150))
        closed += windows.add((i, 0, bytes(4 * n), n))
        assert len(windows.windows) <= 5
    assert all(sum(len(ids) for _, _, ids, _ in window) == 4 * 64 for window in closed)


def check(pieces, texts, library, capacity):
    """Every id lies in one piece, windows have no gaps, and their lengths are powers of two."""
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [END] for i, t in texts.items()}
    got = {i: b"" for i in texts}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) // 4 and len(p.ids) == 4 * p.length and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += bytes(p.ids)
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in got.items()} == want
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    short = [n for n in ends.values() if n != capacity]
    assert all(n < capacity and n & (n - 1) == 0 for n in short) and len(short) == len(set(short))


def test_documents_come_back_from_the_windows(spark, library):
    rng = np.random.default_rng(4)
    texts = {i: "".join(rng.choice(PARTS, rng.integers(0, 90))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "word " * 700}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").selectExpr(
        "*", "1 as length", "'x' as ids", "0 as open", "1 as task").repartition(11)
    pieces = pack_windows(docs, os.environ["TOKENIZER_DIR"], capacity=128, slots=4, merged_tasks=3)
    rows = pieces.collect()
    check(rows, texts, library, 128)
    windows = {r.sequence_id: r for r in window_ids(pieces).collect()}
    assert sum(len(w.ids) for w in windows.values()) == 4 * sum(r.length for r in rows)
    assert all(bytes(windows[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)]) == bytes(r.ids) for r in rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    rows = pack_windows(docs, os.environ["TOKENIZER_DIR"], capacity=8).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 6 and sum(r.length for r in rows) == 7
    assert pack_windows(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_table_query(spark, sf01, library):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    rows = run_pack_windows(spark, sf01).collect()
    want = {d.doc_id: np.array(library.encode(d.text or "", add_special_tokens=False).ids + [END], "<u4") for d in docs}
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    assert all(r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes()) for r in rows)
