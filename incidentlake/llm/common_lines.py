"""Removal of lines that many documents share: menus, notices, license texts.

Lines are counted by their hash.  Those in two or more documents go into an
index of shards: a minimal perfect hash gives each line its place in plain
arrays of fingerprints, document counts and last holders.  Documents then look
up their lines in the arrays; no table of lines is ever joined.

A shard holds a bounded number of lines and is looked up by several tasks if
its lines are common, so neither many lines nor a very common one fill a task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.llm import perfect_hash
from incidentlake.sources.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD = "shard int, n_lines long, tables binary, fingerprints binary, counts binary, holders binary"


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of a line without outer blanks and with A-Z in lower case; None if it is short."""
    key = line.strip().lower()  # bytes: only ASCII blanks and letters
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh64_intdigest(key, 11)


def _long_lines(min_chars: int) -> Column:
    """Distinct hashes of a text's long lines."""
    @F.pandas_udf("array<long>")
    def hashes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(text: bytes | None) -> np.ndarray:
            found = {line_hash(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
            return np.fromiter(found, np.uint64, len(found)).view(np.int64)

        for batch in texts:
            yield pd.Series([of(t) for t in batch], dtype=object)

    return hashes(F.col("text").cast("binary"))


def _shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard of the index from its lines (shard, h, n_docs, last)."""
    hashes = lines["h"].to_numpy(np.int64).view(np.uint64)
    tables = perfect_hash.build(hashes)
    order = np.argsort(perfect_hash.places(tables, len(hashes), hashes))
    arrays = [hashes[order], lines["n_docs"].to_numpy(np.int64)[order], lines["last"].to_numpy(np.int64)[order]]
    return pd.DataFrame([[lines["shard"].iloc[0], len(hashes), tables, *(a.tobytes() for a in arrays)]],
                        columns=["shard", "n_lines", "tables", "fingerprints", "counts", "holders"])


def _look_up(min_docs: int):
    """Keep the lines (doc_id, h) that a shard says are common and last held elsewhere."""
    def look_up(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        lines = lines[["doc_id", "h"]]
        if shard.empty or lines.empty:
            return lines.iloc[:0]
        index = shard.iloc[0]
        hashes = lines["h"].to_numpy(np.int64).view(np.uint64)
        at = perfect_hash.places(index["tables"], index["n_lines"], hashes)
        known = (at >= 0) & (np.frombuffer(index["fingerprints"], np.uint64)[at] == hashes)
        common = np.frombuffer(index["counts"], np.int64)[at] >= min_docs
        earlier = np.frombuffer(index["holders"], np.int64)[at] != lines["doc_id"].to_numpy()
        return lines[known & common & earlier]

    return look_up


def _cut(min_chars: int) -> Column:
    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        def of(text: bytes | None, dropped: np.ndarray | None) -> tuple[int, int, str]:
            lines = (text or b"").split(b"\n")
            if dropped is None:
                return len(lines), 0, (text or b"").decode()
            gone = set(np.asarray(dropped, np.int64).view(np.uint64).tolist())
            kept = [line for line in lines if line_hash(line, min_chars) not in gone]
            return len(lines), len(lines) - len(kept), b"\n".join(kept).decode()

        for texts, dropped in batches:
            yield pd.DataFrame([of(*x) for x in zip(texts, dropped, strict=True)],
                               columns=["n_lines", "n_dropped", "kept"])

    return cut(F.col("text").cast("binary"), F.col("dropped"))


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                      shard_lines: int = 100_000, task_lines: int = 1_000_000) -> DataFrame:
    """Cut the lines of ``docs`` (doc_id, text) that at least ``min_docs`` documents hold.

    Only lines of ``min_chars`` or more characters count, compared without outer
    blanks and without regard to the case of A-Z.  The document with the largest
    id keeps them.  Returns all columns of ``docs`` with n_lines (before the
    cut), n_dropped and kept (the lines left); columns of these names are
    replaced.

    Null and empty texts have one empty line.  Documents without an id neither
    lose lines nor count.  Rows with one id count as one document.  Lines are
    compared by 64-bit hashes.  ``shard_lines`` bounds a shard of the index and
    ``task_lines`` the lines that one task looks up in it.
    """
    folder = RunFolder(docs.sparkSession, "common_lines")
    named = docs.where("doc_id is not null")
    lines = materialize(named.select("doc_id", F.explode(_long_lines(min_chars)).alias("h")), folder("lines"))
    counts = materialize(lines.distinct().groupBy("h").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last")),
                         folder("counts"))
    shards = 1 + counts.where("n_docs > 1").count() // shard_lines
    sharded = F.pmod(F.col("h"), F.lit(shards)).cast("int").alias("shard")
    # How many tasks look up in each shard: one small row a shard.
    tasks = (counts.groupBy(sharded).agg(F.ceil(F.sum("n_docs") / task_lines).cast("int").alias("tasks")))
    index = (counts.where("n_docs > 1").select(sharded, "h", "n_docs", "last")
             .groupBy("shard").applyInPandas(_shard, SHARD)
             .join(F.broadcast(tasks), "shard").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))))
    asked = (lines.select(sharded, "doc_id", "h").join(F.broadcast(tasks), "shard")
             .withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")))
    dropped = (asked.groupBy("shard", "task").cogroup(index.drop("tasks").groupBy("shard", "task"))
               .applyInPandas(_look_up(min_docs), "doc_id long, h long")
               .groupBy("doc_id").agg(F.collect_set("h").alias("dropped")))
    texts = docs.drop("dropped", "n_lines", "n_dropped", "kept")
    # Merged at every size: what is dropped grows with the corpus, so it isn't broadcast.
    found = texts.where("doc_id is not null").join(
        materialize(dropped, folder("dropped")).hint("merge"), "doc_id", "left")
    return (found.unionByName(texts.where("doc_id is null"), allowMissingColumns=True)
            .withColumn("cut", _cut(min_chars)).select(*texts.columns, "cut.*"))
