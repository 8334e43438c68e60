"""Ranked search against scores computed for every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from incidentlake.llm import lexical_search
from tests.llm.test_operators import prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, top=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    full = [c for _, c in counted if c]
    n_docs, n_terms = len(full), sum(c.total() for c in full)
    out = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in full) + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"block_items": 4, "top": 3}])
def test_results_equal_scoring_every_document(spark, monkeypatch, limits):
    draw = random.Random(2)
    rare = [f"{a}{b}é" for a in "xyz" for b in "pqrst"]
    texts = [" ".join([prose(k % 70, draw.randrange(1, 90)), *draw.choices(rare, k=draw.randrange(9))]) for k in range(200)]
    texts += [None, "", "...", "İSTANBUL_straße,42", "ka " * 70_000, "xpé " * 40]
    docs = [*enumerate(texts), (5, texts[5]), (7, "xpé"), (None, "xpé xqé"), *((900 + k, texts[9]) for k in range(30))]
    items = [(k, " ".join(draw.choices(rare, k=3)) + " " + prose(k, 12).upper()) for k in range(6)]
    items += [(6, None), (7, "!"), (8, "istanbul İstanbul straße"), (8, "nowhere"), (9, texts[9])]
    found = lexical_search.search(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, query int, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), **limits)
    assert sorted(map(tuple, found.collect())) == plain(docs, items, limits.get("top", 10))


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "ka lo")], "item_id long, text string")
    assert lexical_search.search(table(spark, []), items).collect() == []
    assert lexical_search.search(table(spark, ["ka lo"]), items.limit(0)).collect() == []
