"""Removal of passages that an earlier document already holds.

Only words inside a window of ``window`` consecutive words that also stands in
a document with a smaller id are removed.  Such windows are found on two
levels, half windows and full ones: a full window can only repeat if the halves
in it do, so just the full windows around repeated halves are exchanged.  The
first level exchanges only locally minimal hashes.  Every full window holds at
least one of these, at the same place wherever the window stands, so nothing is
missed.  One doubling is enough, as it ends at the full length; starting with
shorter windows would only exchange more hashes, most of them of common phrases.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.llm.rolling import WordHashes, local_minima, scrambled, window_hashes
from incidentlake.sources.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _signed(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes).view(np.int64)


def _holds(hashes: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    if wanted is None or not len(wanted):
        return np.zeros(len(hashes), bool)
    return np.isin(hashes.view(np.int64), np.asarray(wanted, np.int64))


def _spread(marks: np.ndarray, length: int) -> np.ndarray:
    """Marks of ``length`` places each, from marks of where they start."""
    edges = np.zeros(len(marks) + length, np.int64)
    edges[:len(marks)] += marks
    edges[length:] -= marks
    return np.cumsum(edges)[:-1] > 0


def _first_level(window: int, half: int) -> Column:
    @F.pandas_udf("array<long>")
    def hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordHashes()

        def of(text: bytes | None) -> np.ndarray:
            words = (text or b"").split()
            if len(words) < window:
                return np.empty(0, np.int64)
            values = scrambled(window_hashes(known.of(words), half))
            return _signed(values[local_minima(values, window - half + 1)])

        for batch in texts:
            yield pd.Series([of(t) for t in batch], dtype=object)

    return hashes(F.col("text").cast("binary"))


def _next_level(window: int, half: int) -> Column:
    """Full windows around the half-length windows listed in ``repeated``."""
    @F.pandas_udf("array<long>")
    def hashes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = WordHashes()

        def of(text: bytes | None, repeated: np.ndarray) -> np.ndarray:
            words = known.of((text or b"").split())
            if len(words) < window:
                return np.empty(0, np.int64)
            halves = _holds(scrambled(window_hashes(words, half)), repeated)
            # A full window starts up to window - half words before a half it holds.
            around = _spread(halves, window - half + 1)[window - half:len(halves)]
            return _signed(scrambled(window_hashes(words, window))[around])

        for texts, repeated in batches:
            yield pd.Series([of(*x) for x in zip(texts, repeated, strict=True)], dtype=object)

    return hashes(F.col("text").cast("binary"), F.col("repeated"))


def _cut(window: int) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()

        def of(text: bytes | None, repeated: np.ndarray | None) -> tuple[int, int, str]:
            words = (text or b"").split()
            if repeated is None or len(words) < window:
                return len(words), 0, b" ".join(words).decode()
            starts = _holds(scrambled(window_hashes(known.of(words), window)), repeated)
            gone = _spread(starts, window)
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            return len(words), len(words) - len(kept), b" ".join(kept).decode()

        for texts, repeated in batches:
            yield pd.DataFrame([of(*x) for x in zip(texts, repeated, strict=True)],
                               columns=["n_words", "n_removed", "kept"])

    return cut(F.col("text").cast("binary"), F.col("repeated"))


def _repeated(rows: DataFrame, later_only: bool) -> DataFrame:
    """Per doc_id, its hashes that stand in several documents.

    With ``later_only``, the document with the smallest id does not count its own.
    """
    owners = (rows.groupBy("h").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last"))
    shared = rows.join(owners, "h")
    if later_only:
        shared = shared.where("doc_id > first")
    return shared.groupBy("doc_id").agg(F.collect_set("h").alias("repeated"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut the passages of ``docs`` (doc_id, text) that an earlier document holds.

    Returns all columns of ``docs`` with n_words, n_removed and kept (the words
    left, joined by one space); columns of these names are replaced.  Words are
    compared as they are and parted by ASCII white space.  Windows are judged on
    the input, not on what is left.

    Null and empty texts have no words.  Documents without an id neither lose
    words nor make others lose any.  Rows with one id count as one document:
    they never remove each other's words.

    Windows are compared by 64-bit hashes, twice for each: a wrong match needs
    two different windows with one hash that also share a half by hash.
    """
    folder = RunFolder(docs.sparkSession, "repeated_passages")
    half = (window + 1) // 2
    own = docs.where("doc_id is not null").select("doc_id", "text")
    short = materialize(own.select("doc_id", F.explode(_first_level(window, half)).alias("h")), folder("short"))
    full = materialize(own.join(_repeated(short, later_only=False), "doc_id")
                       .select("doc_id", F.explode(_next_level(window, half)).alias("h")), folder("full"))
    texts = docs.drop("repeated", "n_words", "n_removed", "kept")
    return (texts.join(_repeated(full, later_only=True), "doc_id", "left")
            .withColumn("cut", _cut(window)).select(*texts.columns, "cut.*"))
