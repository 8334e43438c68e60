"""Labelled documents for the classifiers: which to learn from, which to hold out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, by checksum: never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """text and label (0 or 1) of at most ``limit`` labelled documents outside the held-out quarter.

    The limit bounds what a classifier is fitted on.  Rows are picked by a hash
    of their id, so the choice is even and repeatable.  The picked labels are
    few enough to broadcast, so no text is shuffled.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
