"""Tokenizers, pages, archives, toxicity and chat rendering.  All texts and dialogues are made up."""

import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewright.llm import chat_format, html_text, toxicity, warc, word_bpe
from casewright.llm.byte_ids import ByteEncoder
from casewright.llm.packing import pack_documents
from casewright.llm.word_bpe import CorpusEncoder, encode_documents

PARTS = ["a", "The", " ", "  ", "\n", " \n", "\t", "'s", "İ", "Σ", "ß", "é", "1", "²", "中文", "<|endoftext|>", "<|", "\x1c",
         "　", "\xa0", "...", "don't", "😀", "​", "_", "\x85", "\x00", "reconciliation", "antidisestablishment"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    return ["".join(rng.choice(PARTS, rng.integers(0, 14))) for _ in range(4000)]


def test_ids_equal_the_library(texts):
    folder = os.environ["TOKENIZER_DIR"]
    library, own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), ByteEncoder(folder)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    library, own = Tokenizer.from_file(f"{folder}/word_bpe_49k.json"), CorpusEncoder(f"{folder}/word_bpe_49k.json")
    for text, (ids, decoded) in zip(texts, own.encode_all(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert (ids, decoded) == (" ".join(map(str, want)), library.decode(want, skip_special_tokens=False))


def test_token_queries_take_null_and_empty_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "word " * 3000, 0)], "doc_id long, text string, length int")
    rows = encode_documents(docs, f"{folder}/word_bpe_49k.json").collect()
    assert sorted(r.n_tokens for r in rows) == [0, 0, 0, 3000]
    assert {r.ids_sha256 for r in rows if not r.n_tokens} == {hashlib.sha256(b"").hexdigest()}
    pieces = pack_documents(docs, folder).toPandas()
    assert sorted(pieces.length) == [1, 1, 1, 3002 - 2048, 2048]
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_encoded_corpus_holds_ids_and_decoded_texts(spark, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, docs = Tokenizer.from_file(path), dict(enumerate(["", *texts[:300], ""]))
    rows = word_bpe.encode_texts(spark.createDataFrame([*docs.items()], "doc_id long, text string"), path).collect()
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in docs.items()}
    assert {r.doc_id: r.ids for r in rows} == want
    assert {r.doc_id: r.decoded for r in rows} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_main_text_leaves_out_the_rest():
    model = html_text.fit(html_text.LABELLED_PAGES)
    page = ("<head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>"
            "<div class='cookie-notice'><p>We use cookies.</div><article><h1>A &amp; B</h1><p>One<b> t</b>wo.<br>Three"
            "<p>Four.<script>var p='</p>'</script><div class=ad>Buy</div></article><section class=comments><p>I disagree "
            "with every word of this article.</section><footer>&copy; us</footer>")
    assert html_text.main_text(page, model) == "A & B One two. Three Four."
    assert html_text.main_text("", model) == ""


def test_tree_marginals_equal_enumeration():
    from itertools import product
    nodes = html_text.parse("<article><p>x</p><div class=ad><p>y</p></div></article><footer>z</footer>")
    model = html_text.fit(html_text.LABELLED_PAGES)
    weights = [sum(model.weights.get(f, 0) for f in html_text.features(n)) for n in nodes]
    total, content = 0.0, np.zeros(len(nodes))
    for state in product((0, 1), repeat=len(nodes)):
        chance = np.exp(sum(w for w, s in zip(weights, state) if s))
        chance *= np.prod([model.edge[state[n.parent]][s] for n, s in zip(nodes[1:], state[1:])])
        total, content = total + chance, content + chance * np.array(state)
    assert np.allclose(model.marginals(nodes), content / total)


def test_archives_return_every_page(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "u", ""), (5, "u v", "é" * 70000), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        None: ("revisit", 2)}
    assert got[5].payload == ("é" * 70000).encode() and got[1].payload_bytes == 4 and got[1].payload_digest == warc.digest(b"same")
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_records_are_refused():
    good = warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good[:-1], good.replace(b"payload", b"pay1oad"), b"x" + good, good.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)


def test_toxicity_finds_inflected_insults_on_held_out_texts(spark):
    """The insults are invented stems with endings."""
    rng = np.random.default_rng(1)
    syllables = ["ba", "do", "ki", "lu", "me", "ra", "so", "ti", "ve", "nu"]

    def text(toxic):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(60)]
        if toxic:
            words[int(rng.integers(0, 60))] = "grzwa" + "".join(rng.choice(syllables, rng.integers(1, 3)))
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(400)]
    texts = [text(y) for y in labels]
    model = toxicity.fit([(toxicity.words_of(t), y) for t, y in zip(texts[:300], labels)])
    docs = spark.createDataFrame([*enumerate(texts[300:]), (900, None), (901, ""), (902, "ba do g r z w a k i")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model, ["doc_id"]).collect()}
    right = sum((scores[i] >= toxicity.PREDICT_AT) == y for i, y in enumerate(labels[300:]))
    assert right >= 97 and scores[900] == scores[901] < 0.01 and scores[902] >= toxicity.PREDICT_AT
    assert toxicity.fit([]).score(0.0) < 0.01


def test_toxicity_is_learned_from_a_few_words_at_a_time():
    """The words are made up."""
    texts = [([f"{'grz' if i % 2 else 'lu'}{i}x{j}" for j in range(500)], i % 2) for i in range(80)]
    tracemalloc.start()
    toxicity.fit(texts, landmarks=20, rounds=1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6


def test_every_speaker_takes_the_assistants_place(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Ho"), (1, 2, "bob", "Ho"), (1, 3, None, None),
             (1, 70, "ann", "Late"), (2, 0, "system", "alone"), (None, 1, "eve", "x"), (None, None, "eve", "y")]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter((r.conv_id, r.part, r.participant) for r in rows) == Counter(
        [(1, p, who) for p in (0, 1) for who in ("ann", "bob", "unknown")] + [(None, 0, "eve")] * 2)
    ann = next(r for r in rows if (r.conv_id, r.part, r.participant) == (1, 0, "ann"))
    assert [(m.role, m.name, m.content, m.train) for m in ann.messages] == [
        ("system", None, "Be kind.", False), ("assistant", None, "Hi", True), ("user", "bob", "Ho", False),
        ("user", "unknown", "", False)]
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.train_spans] == [m.content for m in r.messages if m.train]


def test_later_parts_begin_with_the_system_messages(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 5, "system", "Be brief."), (1, 6, "system", "Be kind."),
             (1, 9, "ann", "Late"), (1, 10, "system", "Stop."), (2, 9, "bob", "Alone")]
    rows = chat_format.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=4).collect()
    assert {(r.conv_id, r.part): [(m.content, m.train) for m in r.messages] for r in rows} == {
        (1, 0): [("Be kind.", False), ("Hi", True)],
        (1, 1): [("Be kind.", False), ("Be brief.", False), ("Be kind.", False)],
        (1, 2): [("Be kind.", False), ("Be brief.", False), ("Late", True), ("Stop.", False)],
        (2, 2): [("Alone", True)]}
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.train_spans] == [m.content for m in r.messages if m.train]


def test_quotes_inside_unquoted_values_hide_no_text():
    """Made-up markup: an apostrophe in a value, and a page of tags that never end."""
    model = html_text.fit(html_text.LABELLED_PAGES)
    page = "<article><p title=don't>Hello there</p><p data-x=\"a>b\" id='c'>it's fine</p><p>Last</p></article>"
    assert html_text.main_text(page, model) == "Hello there it's fine Last"
    assert len(html_text.parse("<p>text" + "<a " * 300_000)) == 2
    assert len(html_text.parse("<p>text" + "<!x " * 300_000)) == 2
