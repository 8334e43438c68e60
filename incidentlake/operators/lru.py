"""Hits of a least-recently-used cache at every size, from one pass over its requests.

A request is a hit if the cache has room for all keys asked for since the last
request of its own key.  With requests numbered in time order, a request ``at``
whose key was last asked for at ``before`` needs ``at - before`` entries, less
one for each request between the two that repeats another one between them.
Those are the earlier requests with a greater ``before``, so they can be counted
by comparing numbers, without keeping any cache.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir
from incidentlake.operators.ordering import global_ordinal, running_total_before, with_neighbour

_REQUEST = "at long, before long, later long, earlier long, repeats long"


def greater_before(values: np.ndarray) -> np.ndarray:
    """Per value, how many of those before it are greater.

    Neighbouring runs of 1, 2, 4, ... values are compared: each value of a right
    run with the left run beside it.
    """
    found = np.zeros(len(values), dtype=np.int64)
    order = np.argsort(values, kind="stable")
    for level in range(max(len(values) - 1, 0).bit_length()):
        by_pair = order[np.argsort(order >> (level + 1), kind="stable")]  # pair by pair, each in order of value
        pair, left = by_pair >> (level + 1), (by_pair >> level) % 2 == 0
        seen = np.cumsum(left)
        last = np.flatnonzero(np.diff(pair, append=-1))
        greater = seen[last][pair] - seen
        found[by_pair[~left]] += greater[~left]
    return found


def _add_repeats(order: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        return rows.assign(repeats=rows["repeats"] + greater_before(rows["before"].to_numpy()))
    return add


def _repeats_between_blocks(requests: DataFrame, blocks: int) -> DataFrame:
    """Per pair of blocks (later, earlier): requests in blocks before ``later`` whose last one lies beyond ``earlier``."""
    grid = (requests.sparkSession.range(blocks * blocks)
            .selectExpr(f"id div {blocks} as later", f"id % {blocks} as earlier").where("earlier <= later"))
    counted = grid.join(requests.groupBy("later", "earlier").count(), ["later", "earlier"], "left")
    before = Window.partitionBy("earlier").orderBy("later").rowsBetween(Window.unboundedPreceding, -1)
    beyond = Window.partitionBy("later").orderBy(F.desc("earlier")).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("count", F.sum("count").over(before))
            .select("later", "earlier", F.coalesce(F.sum("count").over(beyond), F.lit(0)).alias("far")))


def entries_needed(requests: DataFrame, total: int, block: int) -> DataFrame:
    """entries: the smallest cache that serves a request, for each one that repeats a key.

    ``requests`` has key and ``at``, numbers from 0 to ``total``.  They are
    compared in blocks of ``block`` numbers, by time and by last request, so no
    task holds more than ``block`` rows, however often a key is asked for.
    What lies in other blocks by both is counted per pair of blocks.
    """
    ensure_rdd_checkpoint_dir(requests.sparkSession)
    by_key = global_ordinal(requests, ["key", "at"], name="_place")
    rows = (with_neighbour(by_key, "_place", ["key", "at"], "_last").where("_last.key = key")
            .selectExpr("at", "_last.at as before", f"at div {block} as later", f"_last.at div {block} as earlier",
                        "0L as repeats").checkpoint())
    near = (rows.groupBy("later").applyInPandas(_add_repeats(["at"]), _REQUEST)
            .groupBy("earlier").applyInPandas(_add_repeats(["later", "before"]), _REQUEST))
    far = _repeats_between_blocks(rows, total // block + 1)
    return near.join(far, ["later", "earlier"]).selectExpr("at - before - repeats - far as entries")


def capacity_curve(lookups: DataFrame, block: int = 1_000_000) -> DataFrame:
    """entries, hits and hit_rate (percent) for each cache size up to the number of distinct keys.

    ``lookups`` (key, ms, request_id; none null) are replayed in order of ms and
    request_id against a cache that starts empty.  When it is full, the key whose
    last request is the oldest makes room.  No lookups give no rows.
    """
    numbered = global_ordinal(lookups.select("key", "ms", "request_id"), ["ms", "request_id"], name="at")
    total = numbered.count()
    served = entries_needed(numbered.select("key", "at"), total, block).groupBy("entries").count()
    keys = numbered.agg(F.countDistinct("key")).first()[0]
    sizes = (lookups.sparkSession.range(1, keys + 1).withColumnRenamed("id", "entries")
             .join(served, "entries", "left").na.fill(0, ["count"]))
    hits = F.col("fewer") + F.col("count")
    return running_total_before(sizes, ["entries"], "count", name="fewer").select(
        "entries", hits.alias("hits"), (hits / F.lit(total or None) * 100).alias("hit_rate"))
