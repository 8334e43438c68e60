"""Removal of common lines against a plain version; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from incidentlake.llm import common_lines, perfect_hash
from tests.llm.test_operators import prose, table

BLANKS = " \t\n\x0b\f\r"


def plain(rows, min_docs, min_chars):
    """doc_id, n_lines, n_dropped, kept of (doc_id, text) rows, line by line."""
    lower = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(BLANKS).translate(lower)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_docs
                or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_gives_every_key_its_own_place(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
    tables = perfect_hash.build(keys)
    assert sorted(perfect_hash.places(tables, len(keys), keys)) == list(range(len(keys)))
    strangers = perfect_hash.places(tables, len(keys), keys + np.uint64(1))
    assert ((strangers >= -1) & (strangers < max(1, len(keys)))).all()


@pytest.mark.parametrize("limits", [{}, {"shard_lines": 3, "task_lines": 5}])
def test_common_lines_match_a_plain_version(spark, limits):
    draw = random.Random(4)
    pool = [prose(k, 20) for k in range(8)] + ["short line", "é" * 40, "É" * 39, "", "x" * 39, "日本語" * 14, "Z" * 90_000]
    wrap = lambda line: draw.choice(("", " ", "\t\x0b")) + draw.choice((str, str.upper))(line) + draw.choice(("", "\r", "  "))
    texts = ["\n".join(wrap(draw.choice(pool)) for _ in range(draw.randrange(9))) for _ in range(60)]
    texts += [None, "", "\n\n", pool[0], " " + pool[0], pool[0] + "\n" + pool[0]]
    # Repeated and missing ids: rows with one id are one document.
    rows = [*enumerate(texts), (3, texts[3]), (3, pool[1]), (None, pool[0]), (None, pool[0])]
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in rows], "doc_id long, text string, kept string, shard int")
    found = common_lines.drop_common_lines(docs, **limits)
    assert found.columns == ["doc_id", "text", "shard", "n_lines", "n_dropped", "kept"]
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept) for r in found.collect()), key=str)
    assert got == plain(rows, 5, 40)
    assert sum(r[2] for r in got) > 20


def test_no_documents_give_no_rows(spark):
    assert common_lines.drop_common_lines(table(spark, [])).collect() == []
