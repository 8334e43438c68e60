"""Ranked keyword search over an index of bit-sliced document signatures.

The index holds a Bloom signature for each document, stored by bit and not by
document: a slice is a bitmap that tells which documents of a block have that
bit.  A term's slices, combined by AND, mark every document that holds the term
and a few that don't.  Signatures also record which terms occur at least 2, 4,
8 or 16 times.

For each query, the marks are summed by the weight of their terms.  As marks
can only be too many, each sum is an upper bound of a document's score.  The
best documents by bound are scored exactly, and the last of them sets the bar:
documents whose bound lies below it can't be in the result.  All others are
scored exactly from their texts.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.sources.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Parts terms, puts A-Z in lower case, and keeps all bytes of letters outside ASCII.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

LEVELS = (1, 2, 4, 8, 16)  # a signature tells whether a term occurs at least so often
PROBES = 3                 # bits for each term and level
BITS_PER_ENTRY = 8
BLOCK_BITS = 1 << 28       # most bits (documents times signature) that are laid out at a time

INDEX = "bits long, doc_ids binary, lengths binary, slices binary"


def terms_of(text: bytes | None) -> list[bytes]:
    """A text's terms: runs of letters, digits and characters outside ASCII."""
    return (text or b"").translate(_FOLD).split()


class Queries(NamedTuple):
    """A block of queries with the figures that their scores need."""

    terms: dict[bytes, int]              # term to its number
    weights: np.ndarray                  # by number of the term
    wanted: list[np.ndarray]             # each query's terms, by number
    documents: int                       # with at least one term
    occurrences: int                     # of all terms in all documents

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.documents // max(1, self.occurrences)


def saturated(times: np.ndarray | int, norms: np.ndarray | int) -> np.ndarray | int:
    """What a term counts by how often it occurs, between 0 and 1,000,000."""
    return 1_000_000_000 * times // (1000 * times + 8 * norms)


def _probes(term: bytes, level: int, bits: int) -> list[int]:
    value = xxhash.xxh64_intdigest(term, level)
    return [(value >> 21 * k) % bits for k in range(PROBES)]


def build_index(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of ``docs`` (doc_id, text), in blocks of documents of like size.

    Documents without terms or without an id are left out.
    """
    def block(entries: list[tuple[int, int, np.ndarray]], bits: int) -> tuple[int, bytes, bytes, bytes]:
        marks = np.zeros((bits, -(-len(entries) // 8) * 8), bool)
        for column, (_, _, hashes) in enumerate(entries):
            for k in range(PROBES):
                marks[(hashes >> np.uint64(21 * k)) % np.uint64(bits), column] = True
        ids, lengths = (np.array([e[i] for e in entries], np.int64).tobytes() for i in (0, 1))
        return bits, ids, lengths, np.packbits(marks, axis=1).tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                counts = Counter(terms_of(text))
                if not counts:
                    continue
                hashes = np.array([xxhash.xxh64_intdigest(t, level) for t, n in counts.items()
                                   for level in LEVELS if n >= level], np.uint64)
                bits = 1 << max(6, math.ceil(math.log2(BITS_PER_ENTRY * len(hashes))))
                entries = waiting.setdefault(bits, [])
                entries.append((doc_id, counts.total(), hashes))
                if len(entries) * bits >= BLOCK_BITS // 8:
                    full.append(block(waiting.pop(bits), bits))
            yield pd.DataFrame(full, columns=["bits", "doc_ids", "lengths", "slices"])
        yield pd.DataFrame([block(entries, bits) for bits, entries in sorted(waiting.items())],
                           columns=["bits", "doc_ids", "lengths", "slices"])

    return (docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(blocks, INDEX))


def bounds(block: pd.Series, queries: Queries) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, an upper bound of every document's score in one block of the index."""
    lengths = np.frombuffer(block["lengths"], np.int64)
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["bits"], -1)
    norms = queries.norms(lengths)
    # The most a term can count if it occurs at least LEVELS[k] times but not LEVELS[k + 1].
    most = [saturated(np.minimum(lengths, above - 1), norms) for above in (*LEVELS[1:], 1 << 40)]
    marks: list[np.ndarray | None] = []
    for term in queries.terms:
        counted = np.zeros(len(lengths), np.int64)
        for k, level in enumerate(LEVELS):
            held = np.bitwise_and.reduce(slices[_probes(term, level, block["bits"])])
            if not held.any():
                break
            held = np.unpackbits(held, count=len(lengths)).astype(bool)
            counted[held] = most[k][held] if k == 0 else np.where(counted[held] > 0, most[k][held], 0)
        marks.append(counted if counted.any() else None)
    for number, wanted in enumerate(queries.wanted):
        total = np.zeros(len(lengths), np.int64)
        for term in wanted:
            if marks[term] is not None:
                total += queries.weights[term] * marks[term]
        yield number, total


def corpus_figures(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each of ``terms``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms_of(text)
                held = [terms[t] for t in terms.keys() & set(words)]
                found[held] += 1
                found[-2:] += (len(words) > 0, len(words))
        some = np.flatnonzero(found)
        yield pd.DataFrame({"term": some, "n": found[some]})

    counted = (docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(len(terms) + 2, np.int64)
    for r in counted:
        totals[r["term"]] = r["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def prepare(texts: list[str | None], docs: DataFrame) -> Queries:
    """Number the terms of the query texts and weigh them by the documents that hold them."""
    wanted = [dict.fromkeys(terms_of((t or "").encode())) for t in texts]
    terms = {t: i for i, t in enumerate(dict.fromkeys(t for w in wanted for t in w))}
    documents, occurrences, holders = corpus_figures(docs, terms)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Queries(terms, np.array(weights, np.int64), [np.array([terms[t] for t in w], np.int64) for w in wanted],
                   documents, occurrences)


def likeliest(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """query, doc_id: the ``top`` documents of each query by upper bound, smaller ids first."""
    def best(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [np.empty((2, 0), np.int64)] * len(queries.wanted)
        for batch in blocks:
            for _, block in batch.iterrows():
                ids = np.frombuffer(block["doc_ids"], np.int64)
                for number, bound in bounds(block, queries):
                    rivals = np.hstack([kept[number], np.vstack([-bound, ids])[:, bound > 0]])
                    kept[number] = rivals[:, np.lexsort(rivals[::-1])[:top]]
        yield pd.DataFrame({"query": np.repeat(np.arange(len(kept)), [k.shape[1] for k in kept]),
                            "below": np.hstack([k[0] for k in kept]), "doc_id": np.hstack([k[1] for k in kept])})

    ranked = Window.partitionBy("query").orderBy("below", "doc_id")
    return (index.mapInPandas(best, "query int, below long, doc_id long")
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top).select("query", "doc_id"))


def not_excluded(index: DataFrame, queries: Queries, bars: dict[int, tuple[int, int]]) -> DataFrame:
    """query, doc_id: every document that may score above the query's bar.

    A bar is the score and id of a document that ranks last so far; of equal
    scores, only smaller ids rank above it.
    """
    def possible(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in blocks:
            for _, block in batch.iterrows():
                ids = np.frombuffer(block["doc_ids"], np.int64)
                found = []
                for number, bound in bounds(block, queries):
                    score, last = bars.get(number, (0, -1 << 63))
                    found.append(ids[(bound > score) | ((bound == score) & (ids <= last))])
                yield pd.DataFrame({"query": np.repeat(np.arange(len(found)), list(map(len, found))),
                                    "doc_id": np.concatenate(found)})

    return index.mapInPandas(possible, "query int, doc_id long")


def exact_scores(docs: DataFrame, asked: DataFrame, queries: Queries) -> DataFrame:
    """query, doc_id, score of the pairs ``asked`` (query, doc_id) with a score above 0."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, numbers in zip(batch["doc_id"], batch["text"], batch["queries"], strict=True):
                words = terms_of(text)
                norm = int(queries.norms(len(words)))
                counts = np.zeros(len(queries.terms), np.int64)
                for term, n in Counter(words).items():
                    if term in queries.terms:
                        at = queries.terms[term]
                        counts[at] = queries.weights[at] * saturated(n, norm)
                found += [(q, doc_id, int(counts[queries.wanted[q]].sum())) for q in numbers]
            yield pd.DataFrame(found, columns=["query", "doc_id", "score"])

    grouped = asked.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(grouped, "doc_id")
            .mapInPandas(score, "query int, doc_id long, score long").where("score > 0"))


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_items: int = 1000) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Scores weigh an item's
    distinct terms by rarity and by how often they occur for a document's
    length; documents scoring 0 are never returned, and of equal scores the
    smaller doc_id comes first.

    Null and empty texts have no terms.  Documents without an id count for the
    weights but are not returned.  Rows are documents of their own even if they
    share an id, and items likewise.  Items are searched in blocks of
    ``block_items``; the documents' index is built once.
    """
    folder = RunFolder(docs.sparkSession, "lexical_search")
    index = materialize(build_index(docs), folder("index"))
    numbered = materialize(items.select("item_id", "text", F.monotonically_increasing_id().alias("n")), folder("items"))
    results, last = None, -1
    while block := numbered.where(F.col("n") > last).orderBy("n").limit(block_items).collect():
        last = block[-1]["n"]
        queries = prepare([r["text"] for r in block], docs)
        first = exact_scores(docs, F.broadcast(likeliest(index, queries, top)), queries)
        bars = {r["query"]: (r["score"], r["doc_id"]) for r in _ranked(first, top).where(F.col("rank") == top).collect()}
        asked = materialize(not_excluded(index, queries, bars), folder(f"candidates-{last}"))
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = materialize(_ranked(exact_scores(docs, asked, queries), top).join(F.broadcast(names), "query")
                            .select("item_id", "rank", "doc_id", "score"), folder(f"found-{last}"))
        results = found if results is None else results.unionByName(found)
    return results if results is not None else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
