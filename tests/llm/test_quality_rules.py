"""The n-gram verdict of the quality rules against a plain version; all texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
import xxhash

from incidentlake.llm.quality_rules import PRIOR_BUCKET, PRIOR_NGRAMS, bucket_counts, quality_verdicts
from tests.llm.test_operators import labels, prose, table

BUCKETS = 8192


def ngrams(text):
    return [xxhash.xxh64_intdigest(x.encode(), 42) % BUCKETS for x in re.findall("[^\x20\x09-\x0d]{1,4}", text or "")]


def plain_scores(texts, trusted):
    raw, good = Counter(), Counter()
    for k, text in enumerate(texts):
        raw.update(ngrams(text))
        if k in trusted:
            good.update(ngrams(text))

    def weight(b):
        expected, prior = good.total() * raw[b] / raw.total(), PRIOR_NGRAMS * raw[b] / raw.total() + PRIOR_BUCKET
        return math.log((good[b] + prior) / (expected + prior))

    return [sum(map(weight, found)) / len(found) if (found := ngrams(t)) else 0.0 for t in texts]


def test_every_character_of_a_word_counts(spark):
    """Texts whose words only end like clean ones are rejected; scores equal the plain version."""
    clean = [prose(k, 200) for k in range(60)]
    disguised = [" ".join("#%%|" + w[-3:] for w in text.split()) for text in clean[:20]]
    texts = [*clean, *disguised, None, "", "日本語🙂🙂x " * 60]
    trusted = set(range(10, 50))
    rows = {r.doc_id: r for r in quality_verdicts(table(spark, texts), labels(spark, [(k, 1, 0) for k in trusted])).collect()}
    assert [rows[k].score for k in range(len(texts))] == pytest.approx(plain_scores(texts, trusted), abs=1e-4)
    assert all(rows[k].kept for k in range(60))
    assert not any(rows[k].kept for k in range(60, 80))


def test_bucket_numbers_travel_sorted(spark):
    """The join's shuffle gets each document's numbers in order; null ids, repeated ids and empty texts count as before."""
    texts = [(1, "b a b c"), (1, "a"), (2, "c c"), (3, None), (4, ""), (None, "a b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    trusted = spark.createDataFrame([(1,), (1,), (3,), (9,)], "doc_id long")
    counts = bucket_counts(docs, trusted, 4, BUCKETS)
    assert {r.bucket: (r.raw, r.trusted) for r in counts.collect()} == {
        ngrams("a")[0]: (3, 2), ngrams("b")[0]: (3, 2), ngrams("c")[0]: (3, 1)}

    plan = counts._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange hashpartitioning(doc_id"):]
    assert "sort_array(transform(regexp_extract_all(" in shuffled
