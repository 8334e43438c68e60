"""Quality scores from gradient-boosted trees over document statistics.

Statistics are put into a few dozen bins once, so growing a tree means summing
gradients per bin.  All trees are complete and lie in flat arrays: a batch of
documents descends through every tree at once, one level per numpy step.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.labelled import held_out, training_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of each kind; their shares of a text are statistics.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=+_~^\\/@", b"|", b".,;:", b"!?", b"\n", b" \t")


def statistics(text: str | None) -> list[float]:
    """Figures that describe how a text is written, not what it is about."""
    data = (text or "").encode()
    words = data.split()
    size, n = max(1, len(data)), max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = [float(counts[list(kind)].sum()) / size for kind in BYTE_KINDS]
    lines = [line for line in data.split(b"\n") if line.strip()]
    common = Counter(words)
    pairs = Counter(zip(words, words[1:], strict=False))
    return [
        *kinds,
        float(counts[128:].sum()) / size,
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(common) / n,
        max(common.values(), default=0) / n,
        sum(c for c in pairs.values() if c > 1) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
        sum(not w[-1:].isalpha() and w[-1] < 128 for w in words) / n,
    ]


def statistics_of(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(statistics(t)) for t in texts], dtype=object)

    return of(text)


@dataclass
class Forest:
    """Complete trees of one depth; inner nodes and leaves in level order."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # go right above it
    value: np.ndarray      # trees x leaves
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(rows), len(trees)), np.int64)
        own = np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            right = rows[own, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[trees, node - inner].sum(1))))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48,
         rate: float = 0.2, smoothing: float = 2.0) -> Forest:
    """Fit a forest to 0/1 ``labels`` by gradient boosting on binned ``rows``."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.column_stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T, strict=True)])
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    margin, inner = np.full(len(rows), base), 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)  # a node without a split sends everything left
    value = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, own in enumerate(edges):
                key = (node - first) * bins + binned[:, f]
                left_g, left_w = (np.bincount(key, v, width * bins).reshape(width, bins).cumsum(1)
                                  for v in (gradient, weight))
                all_g, all_w = left_g[:, -1:], left_w[:, -1:]
                gain = (left_g ** 2 / (left_w + smoothing) + (all_g - left_g) ** 2 / (all_w - left_w + smoothing)
                        - all_g ** 2 / (all_w + smoothing))[:, :len(own)]
                if not len(own):
                    continue
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], cut[k] = top[k], at[k]
                    feature[t, first + k], threshold[t, first + k] = f, own[at[k]]
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[t, node]] > cut[node - first])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        margin += value[t][leaf]
    return Forest(feature, threshold, value, base)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   max_labelled: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with trees fitted to ``labels`` (doc_id, quality).

    The trees are fitted on at most ``max_labelled`` labelled documents outside
    the held-out quarter.  Returns one row for each input row: doc_id, held_out,
    score (0 to 1, higher is more likely good) and predicted (1 from
    ``threshold``).

    Null and empty texts are scored by the statistics of a text without words.
    Without any label every score is 0.5.  Other columns are ignored.
    """
    # At most max_labelled rows of some twenty numbers.
    known = (training_rows(docs, labels, "quality", max_labelled)
             .select(statistics_of(F.col("text")).alias("x"), "label").toPandas())
    if len(known):
        forest = grow(np.stack(known["x"].to_numpy()), known["label"].to_numpy(float))
    else:
        width = len(statistics(None))
        forest = grow(np.zeros((2, width)), np.array([0.0, 1.0]), trees=1)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(np.concatenate([forest.probability(rows[k:k + 2000])
                                            for k in range(0, max(1, len(rows)), 2000)]), dtype="float64")

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
