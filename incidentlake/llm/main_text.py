"""Main text of web pages, by a conditional random field over their text blocks.

A page is a chain of blocks, each main text or not.  The elements around a
block and the form of its text speak for or against it, and neighbours tend to
agree.  Weights are learned from labelled pages; a page's best labelling as a
whole is found by Viterbi's algorithm.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.page_blocks import Block, blocks_of
from incidentlake.llm.page_samples import labelled_pages

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LabelledPage = tuple[list[Block], list[int]]


def features(block: Block) -> list[str]:
    """What the model sees of a block: the elements around it and the form of its text."""
    size = len(block.text)
    return [
        "any", *set(block.around) - {"html", "body"},
        f"length {min(6, size.bit_length() // 2)}",
        f"linked {min(3, 4 * block.linked // max(1, size))}",
        "sentence" if block.text[-1:] in ".!?" else "no sentence",
    ]


class ChainModel:
    """A two-label linear chain: a weight per feature for main text, and one per pair of neighbours."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, page: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in features(b)]) for b in page]

    def fit(self, pages: list[LabelledPage], rounds: int = 30, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
        """Maximise the likelihood of the labels by stochastic gradient steps of adapted size."""
        seen: dict = {}

        def move(key, weight: float, gradient: float) -> float:
            gradient -= decay * weight
            seen[key] = seen.get(key, 1e-2) + gradient * gradient
            return weight + rate * gradient / math.sqrt(seen[key])

        chains = [([features(b) for b in blocks], labels) for blocks, labels in pages if blocks]
        for _ in range(rounds):
            for found, labels in chains:
                score = [sum([self.weights.get(f, 0.0) for f in fs]) for fs in found]
                single, double = self._marginals(score)
                for fs, label, p in zip(found, labels, single, strict=True):
                    if abs(label - p) > 1e-3:
                        for f in fs:
                            self.weights[f] = move(f, self.weights.get(f, 0.0), label - p)
                for a in (0, 1):
                    for b in (0, 1):
                        here = sum((x, y) == (a, b) for x, y in zip(labels, labels[1:], strict=False))
                        self.steps[a][b] = move((a, b), self.steps[a][b], here - double[a][b])
        return self

    def _marginals(self, score: list[float]) -> tuple[list[float], list[list[float]]]:
        """Chance of main text for each block, and expected count of each pair of neighbours."""
        step = [[math.exp(x) for x in row] for row in self.steps]
        here = [(1 / (1 + math.exp(min(s, 500))), 1 / (1 + math.exp(max(-s, -500)))) for s in score]
        ahead = [here[0]]
        for x in here[1:]:
            a = ahead[-1]
            raw = [x[b] * (a[0] * step[0][b] + a[1] * step[1][b]) for b in (0, 1)]
            total = sum(raw) or 1e-300
            ahead.append((raw[0] / total, raw[1] / total))
        back, single, double = (1.0, 1.0), [0.0] * len(here), [[0.0, 0.0], [0.0, 0.0]]
        for k in range(len(here) - 1, -1, -1):
            a = ahead[k]
            total = a[0] * back[0] + a[1] * back[1] or 1e-300
            single[k] = a[1] * back[1] / total
            if k:
                x, before = here[k], ahead[k - 1]
                joint = [[before[i] * step[i][j] * x[j] * back[j] for j in (0, 1)] for i in (0, 1)]
                total = sum(map(sum, joint)) or 1e-300
                for i in (0, 1):
                    for j in (0, 1):
                        double[i][j] += joint[i][j] / total
                raw = [sum(step[i][j] * x[j] * back[j] for j in (0, 1)) for i in (0, 1)]
                back = (raw[0] / (sum(raw) or 1e-300), raw[1] / (sum(raw) or 1e-300))
        return single, double

    def labels(self, page: list[Block]) -> list[int]:
        """The most likely labels of all blocks together."""
        best, came = (0.0, 0.0), []
        for k, score in enumerate(self.scores(page)):
            other = [best[a] + (self.steps[a][0] if k else 0.0) for a in (0, 1)]
            main = [best[a] + (self.steps[a][1] if k else 0.0) for a in (0, 1)]
            came.append((int(other[1] > other[0]), int(main[1] > main[0])))
            best = (max(other), max(main) + score)
        label, out = int(best[1] > best[0]), []
        for choice in reversed(came):
            out.append(label)
            label = choice[label]
        return out[::-1]


@functools.cache
def default_model() -> ChainModel:
    """The model learned from the sample pages of this package."""
    return ChainModel().fit(labelled_pages())


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Add text and n_chars, the main text of ``html`` and its length, to every row of ``pages``.

    Blocks of main text stand in page order with a line feed between them;
    white space inside a block is one space and character references are
    decoded.  ``model`` may be one fitted to other labelled pages.

    Null and empty pages, and pages without main text, give an empty text.
    Every input row gives one row; columns named text or n_chars are replaced.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for html in batch:
                blocks = blocks_of(html)
                found.append("\n".join([b.text for b, main in zip(blocks, model.labels(blocks), strict=True) if main]))
            yield pd.Series(found, dtype=object)

    rest = pages.drop("text", "n_chars")
    return (rest.withColumn("text", main_text(F.col("html")))
            .withColumn("n_chars", F.char_length("text").cast("long")))
