"""Each corpus operator against a plain version, on small rows that include odd ones.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import sys

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentlake.llm import (
    bpe_trie, components, decontamination, main_text, page_blocks, quality_rules, quality_trees, repeated_passages,
    simhash, token_counts, toxicity, warc,
)

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", "   ", "\n", "one", "  two\t\twords \n", "x<|endoftext|>y  <|endoftext|> z", "İstanbul ΣΑΣ é",
    "a\x1cb . \x1c. \x85  x", "日本語 🙂🙂 don't I'LL 1234", "ab" * 3000, "same words again " * 300,
]


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ba", "ke", "lo", "mi", "tu")) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


def table(spark, texts, first: int = 0):
    """doc_id, text and columns whose names clash with what operators add."""
    rows = [(first + i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int, h string")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_token_counts_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    texts = [*ODD_TEXTS, *map(prose, range(5))]
    for row in token_counts.count_tokens(table(spark, texts), BYTE_FILE).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), text[:40]
        assert row.n_bytes == len(text.encode())


def test_encoding_and_decoding_equal_the_library(spark):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    texts = [*ODD_TEXTS, *map(prose, range(5))]
    for row in bpe_trie.encode_texts(table(spark, texts), WORD_FILE).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)


def test_encoding_in_small_parts_equals_the_library(spark, monkeypatch):
    monkeypatch.setattr(bpe_trie, "TOGETHER", 100)
    monkeypatch.setattr(bpe_trie, "HANDED_ON", 30)
    monkeypatch.setattr(bpe_trie, "_SPLIT", 7)
    test_encoding_and_decoding_equal_the_library(spark)


def test_words_are_encoded_together():
    with open(WORD_FILE, encoding="utf-8") as file:
        trie = bpe_trie.TrieEncoder(json.load(file)["model"])
    draw = random.Random(4)
    words = sorted({"".join(draw.choices("aeinorstlh", k=draw.choice((1, 4, 7, 7, 10, 10)))) for _ in range(5000)}
                   | {"thin" * n + "g" for n in (15, 16, 17, 200)})
    calls = 0

    def count(frame, event, _):
        nonlocal calls
        calls += event == "call" and frame.f_code.co_filename == bpe_trie.__file__

    sys.setprofile(count)
    try:
        encoded = trie.encode(words)
    finally:
        sys.setprofile(None)
    assert calls < len(words) / 5
    library = Tokenizer.from_file(WORD_FILE).encode_batch(words, add_special_tokens=False)
    assert encoded.to_pylist() == [found.ids for found in library]


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(80), draw.randrange(80)) for _ in range(50)] + [(k, k + 1) for k in range(100, 140)]
    lowest = {n: n for e in edges for n in e}
    for _ in lowest:
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = components.connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: lowest[n] for n in linked}
    assert len(found) == len(linked)


def test_near_duplicates_match_brute_force(spark):
    base = [prose(k, 300) for k in range(12)]
    near = [" ".join(["new", *t.split()[1:]]) for t in base]
    texts = [*base, *near, *base[:3], *ODD_TEXTS, "UPPER lower " * 30, "upper LOWER " * 30]
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts, first=5)).collect()}
    assert len(rows) == len(texts)
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group
    assert prints[5 + texts.index("")] == 0
    assert group[5 + 24] == 5  # an exact copy of the first text


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_close_pairs_lose_none(spark, distance):
    draw = random.Random(distance)
    seeds = [draw.getrandbits(64) for _ in range(40)]
    values = {s ^ sum(1 << b for b in draw.sample(range(64), k)) for s in seeds for k in (0, 1, distance, distance + 1)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), distance).collect()
    expected = {(a, b) for a in signed for b in signed
                if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {(r.a, r.b) for r in found} == expected


def test_part_thresholds_add_up():
    assert sum(simhash.part_thresholds([[0, 5, 50, 500]] * 3, 2)) == 2
    assert simhash.part_thresholds([[0, 1, 2], [0, 100, 1000]], 0) == [1, -1]


def test_repeated_passages_match_brute_force(spark):
    shared = [prose(100 + k, 70) for k in range(3)]
    texts = [prose(k, 30) + f" {shared[k % 3]} " + prose(k + 50, 60) for k in range(9)]
    texts += [shared[0], " ".join(shared[1].split()[:49]), *ODD_TEXTS, texts[0]]
    first: dict[tuple, int] = {}
    for i, row in enumerate(repeated_passages.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall("[^\x20\x09-\x0d]+", texts[i] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.kept == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [prose(200 + k, 12 + 3 * k) for k in range(8)]
    altered = [" ".join("other" if j % 7 == 3 else w for j, w in enumerate(t.split())) for t in items]
    texts = [f"{prose(k, 40)} {t.upper()}, {prose(k + 20, 40)}" for k, t in enumerate([*items, *altered])]
    texts += [*map(prose, range(60, 70)), *ODD_TEXTS]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "same words")], "item_id long, text string")
    for limit in (16 << 20, 300):  # one block, then several
        found = decontamination.contaminated(table(spark, texts), bench, block_bytes=limit).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k % 8) for k in range(16)]
    assert all(r.n_matched == r.n_item_words and r.first_word == 40 for r in found if r.doc_id < 8)


def test_passage_ends_are_found_wherever_the_document_stands(spark):
    item = prose(200, 20)
    text = f"{' '.join(item.split()[-10:])} {prose(1, 40)}"
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = decontamination.contaminated(table(spark, [text] * 3).coalesce(1), bench).collect()
    assert sorted((r.doc_id, r.first_word, r.n_matched) for r in found) == [(k, 0, 10) for k in range(3)]


def test_quality_rules_match_plain_counts(spark):
    good = [prose(k, 80) + "." for k in range(40)]
    junk = [" ".join(w + "%%%" for w in prose(k, 80).split()) for k in range(50, 60)]
    texts = [*good, *junk, "a b c a b c a\na b\n\n \na b\n# $", *ODD_TEXTS]
    marks = labels(spark, [(k, 1, 0) for k in range(30)] + [(k, 0, None) for k in range(40, 45)])
    for row in quality_rules.quality_verdicts(table(spark, texts), marks).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        inside = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        if row.doc_id < 50:
            assert row.kept == (row.doc_id < 40)


def test_quality_rules_keep_rare_languages(spark):
    """Clean texts pass however rare their language is, and whether or not any of them is trusted."""
    ids = [r.id for r in spark.range(20_300).orderBy(F.xxhash64("id"), "id").collect()]
    texts = dict.fromkeys(ids, prose(0, 60))
    texts |= {i: prose(i, 60).translate(str.maketrans("bklmt", "cdfgh")) for i in ids[-300:]}
    unknown = prose(1, 60).translate(str.maketrans("bklmt", "vwxyz"))
    docs = spark.createDataFrame([*texts.items(), (-1, unknown), (None, unknown)], "doc_id long, text string")
    judged = quality_rules.quality_verdicts(docs, labels(spark, [(i, 1, 0) for i in ids]))
    assert judged.where("not kept").count() == 0


def test_classifiers_separate_held_out_documents(spark):
    texts, marks = [], []
    for k in range(240):
        toxic, bad = k % 4 == 0, k % 5 == 0
        words = prose(k, 90).split()
        if toxic:
            words[10::20] = ["Nasty", "nas7y", "nasty!", "nasty"]
        texts.append((" | " if bad else " ").join(words))
        marks.append((k, int(not bad), int(toxic)))
    docs, known = table(spark, texts), labels(spark, [*marks, (None, 1, 1), (9999, None, None)])
    for scored, truth in ((toxicity.toxicity_scores(docs, known), 2), (quality_trees.quality_scores(docs, known), 1)):
        rows = scored.collect()
        assert len(rows) == len(texts) and any(r.held_out for r in rows)
        wrong = [r for r in rows if r.held_out and r.predicted != marks[r.doc_id][truth]]
        assert len(wrong) <= 2


def test_disguised_words_fold_to_the_plain_word():
    table = toxicity.Folding()
    assert toxicity.folded("Tr@sh, trаsh! TRASH 7rash", table) == " trash trash trash trash "


def test_main_text_leaves_the_rest_of_the_page(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
            "<div class=cookie-notice>We use cookies.</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text."
            "<p>Second.</p><div class=ad>Buy now.</div></article><form>Search</form><div id=comments><p>I disagree "
            "with all of this.</p></div><script>var a='</p>'</script><footer>&copy; Us</footer>")
    rows = [(1, "u", page, "old"), (2, None, None, None), (3, "u", "", None), (4, "u", "<nav>Only a menu</nav>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert found[1].text == "Head & line\nFirst bold text.\nSecond."
    assert found[1].n_chars == len(found[1].text)
    assert [found[k].text for k in (2, 3, 4)] == ["", "", ""]


def test_drawings_and_formulas_lose_no_text():
    page = ("<article><svg width=1 /><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn><mspace/></math> holds.</p>"
            "<svg><path d=z /><text>Hidden</text></svg><math/><p>The end.</p></article>")
    assert [b.text for b in page_blocks.blocks_of(page)] == ["Here x=2 holds.", "The end."]


def test_archives_round_trip(spark, scratch):
    big = "<p>" + prose(1, 400)
    htmls = [big, "", None, "short", "short", big, "a\r\n\r\nb" * 40, "é" * 60, big]
    rows = [(10 - i, None if i == 3 else f"http://host/{i}\r\n", h, "x") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string")
    manifests = [warc.write_archives(pages, f"{scratch}/{k}", roll_bytes=700) for k in range(2)]
    assert len(manifests[0]) > 1 and manifests[0] == manifests[1]
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/0").collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        data, row = (html or "").encode(), found[page_id]
        copy = html == big and page_id != 2
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if copy else ("response", None))
        assert row.html == (None if copy else html or "")


def test_empty_tables_and_missing_labels(spark, scratch):
    empty, none = table(spark, []), labels(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        token_counts.count_tokens(empty, BYTE_FILE), bpe_trie.encode_texts(empty, WORD_FILE),
        simhash.near_duplicates(empty), repeated_passages.remove_repeated_passages(empty),
        decontamination.contaminated(empty, bench), quality_rules.quality_verdicts(empty, none),
        toxicity.toxicity_scores(empty, none), quality_trees.quality_scores(empty, none),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages, f"{scratch}/none") == []
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    docs = table(spark, [prose(1, 80), None])
    assert toxicity.toxicity_scores(docs, none).agg(F.max("predicted")).first()[0] == 0
    assert quality_rules.quality_verdicts(docs, none).where("kept").count() == 1


def test_repeated_rows_and_missing_ids(spark):
    text = prose(5, 90)
    rows = [(1, text), (1, text), (None, text), (2, text), (2, prose(6, 90)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id == 2].count(1) == 1
    cut = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 0), (2, 90)]
    none = labels(spark, [])
    for result in (quality_rules.quality_verdicts(docs, none), toxicity.toxicity_scores(docs, none),
                   quality_trees.quality_scores(docs, none)):
        assert result.count() == len(rows)
