"""Connected components of an undirected graph of any size, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Returns node, component.  Loops and repeated edges do no harm; edges with a
    null end are ignored; no edges give no rows.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node and its smaller neighbours on the smallest of those, until the
    graph is a set of stars.  The number of rounds grows with the logarithm of
    the longest path, and no task ever gathers a node's neighbours: minima are
    combined before they are shuffled and then joined back.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        done = pairs.where("a <> b").distinct().checkpoint()
        state = done.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return done, tuple(state)

    # a > b throughout.
    stars, state = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a is not null and b is not null"))
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("a", F.col("low").alias("b"))))
        stars, after = settle(small)
        if after == state:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        state = after
