"""Benchmark passages inside a corpus, found in spite of replaced words.

Fixed masks choose some positions of a word window and ignore the others.  The
positions form groups; a mask keeps some of the groups, so that with up to
``errors`` replaced words at least one mask sees only equal ones.  Hashes of the
kept words are matched between benchmark and documents, and every match is
verified word by word and followed over the whole passage.

The benchmark is cut into blocks of bounded size.  Each block travels to all
tasks, which match it against all documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUNCTUATION = b".,;:!?\"'()[]{}"
_BLOCK_WORDS = 300_000  # document words matched at a time


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode().translate(None, PUNCTUATION).split()


def masks(width: int, errors: int) -> list[np.ndarray]:
    """Position sets of which one stays untouched by any ``errors`` replaced words."""
    groups = [np.arange(g, width, errors + 2) for g in range(errors + 2)]
    return [np.sort(np.concatenate(kept)) for kept in combinations(groups, 2)]


class PassageIndex:
    """Hashes of every masked window of some benchmark passages."""

    def __init__(self, passages: list[tuple[int, str]], width: int, errors: int, shortest: int):
        self.items = [(i, w) for i, t in passages if len(w := plain_words(t)) >= shortest]
        self.codes = {w: k for k, w in enumerate(sorted({w for _, ws in self.items for w in ws}), start=1)}
        self.random = np.random.default_rng(5).integers(1, 1 << 63, len(self.codes) + 1, np.uint64)
        self.words = np.array([self.codes[w] for _, ws in self.items for w in ws], np.int32)
        lengths = np.array([len(ws) for _, ws in self.items], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        # Passages shorter than a full window are matched whole, with fewer replaced words.
        self.seeds = []
        for size in sorted(set(np.minimum(lengths, width).tolist())):
            allowed = errors * size // width
            own = np.flatnonzero(np.minimum(lengths, width) == size)
            at = np.concatenate([np.arange(self.starts[i], self.starts[i + 1] - size + 1) for i in own])
            for mask in masks(size, allowed):
                hashes = self._hashes(self.words, at, mask)
                order = np.argsort(hashes, kind="stable")
                self.seeds.append((size, allowed, mask, hashes[order], at[order]))

    def _hashes(self, words: np.ndarray, at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for offset in mask:
            total = (total ^ self.random[words[at + offset]]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
        return total

    def overlaps(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(place in ``words`` where the passage would start, passage) of all verified matches."""
        found: set[tuple[int, int]] = set()
        unknown = np.concatenate([[0], np.cumsum(words == 0)])
        near: dict[int, np.ndarray] = {}
        for size, allowed, mask, hashes, at in self.seeds:
            if size not in near:  # only windows with enough benchmark words can match
                near[size] = np.flatnonzero(unknown[size:] - unknown[:-size] <= allowed) if len(words) >= size \
                    else np.empty(0, np.int64)
            own = self._hashes(words, near[size], mask)
            first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            many = last - first
            here = np.repeat(near[size], many)
            there = at[np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
            span = np.arange(size)
            for k in range(0, len(here), 100_000):
                h, t = here[k:k + 100_000], there[k:k + 100_000]
                alike = (words[h[:, None] + span] == self.words[t[:, None] + span]).sum(1)
                h, t = h[alike >= size - allowed], t[alike >= size - allowed]
                passage = np.searchsorted(self.starts, t, "right") - 1
                found.update(zip((h - (t - self.starts[passage])).tolist(), passage.tolist(), strict=True))
        return found

    def matched(self, words: np.ndarray, start: int, passage: int) -> int:
        """Words that agree where the passage lies over the document."""
        own = self.words[self.starts[passage]:self.starts[passage + 1]]
        low = max(0, -start)
        high = max(low, min(len(own), len(words) - start))  # a passage beside the document covers none of it
        return int((words[start + low:start + high] == own[low:high]).sum())


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 12, errors: int = 2,
                 shortest: int = 6, block_bytes: int = 16 << 20) -> DataFrame:
    """Find the passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    A document overlaps a passage if ``width`` words in a row agree but for at
    most ``errors`` replaced ones.  Passages of fewer than ``width`` words must
    be there whole, with proportionally fewer replaced words; those of fewer
    than ``shortest`` words, null and empty ones are common phrases, not leaks,
    and match nothing.  Case and punctuation do not count.

    Returns one row for each document row and passage that overlap: doc_id,
    item_id, first_word (where the passage starts in the document), n_matched
    and n_item_words.  Repeated document rows each give theirs; rows without a
    doc_id, null and empty texts give none; other columns are ignored.
    """
    passages = benchmark.select("item_id", "text").where("text is not null")
    total = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1

    def match(block: int) -> DataFrame:
        rows = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        items = sorted((tuple(r) for r in rows), key=str)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(items, width, errors, shortest)
            gap = np.zeros(width, np.int32)  # no window may run from one document into the next
            code = index.codes.get

            def flush(ids: list, texts: list[np.ndarray]) -> Iterator[tuple]:
                starts = np.cumsum([width] + [len(t) + width for t in texts])
                words = np.concatenate([gap, *[x for t in texts for x in (t, gap)]])
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for start, passage in index.overlaps(words):
                    end = start + index.starts[passage + 1] - index.starts[passage]
                    # The passage may hang over the document's edge: look for the text that holds its matches.
                    for d in range(max(0, np.searchsorted(starts, start, "right") - 1),
                                   min(len(texts), np.searchsorted(starts, end, "left"))):
                        n = index.matched(texts[d], start - int(starts[d]), passage)
                        if n >= min(width, end - start) * (1 - errors / width):
                            best[d, passage] = max(best.get((d, passage), (0, 0)), (n, -(start - int(starts[d]))))
                for (d, passage), (n, at) in best.items():
                    item, own = index.items[passage]
                    yield ids[d], item, max(0, -at), n, len(own)

            for batch in batches:
                out, ids, texts, size = [], [], [], 0
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    found = plain_words(text)
                    ids.append(doc_id)
                    texts.append(np.fromiter((code(w, 0) for w in found), np.int32, len(found)))
                    size += len(found)
                    if size > _BLOCK_WORDS:
                        out += flush(ids, texts)
                        ids, texts, size = [], [], 0
                if index.items and ids:
                    out += flush(ids, texts)
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "n_matched", "n_item_words"])

        types = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
        return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
            scan, f"doc_id {types[0]}, item_id {types[1]}, first_word long, n_matched long, n_item_words long")

    return reduce(DataFrame.union, map(match, range(blocks)))
