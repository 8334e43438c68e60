"""Replaying requests against a cache that fills on a miss.

The first request of a key misses and opens a period of a fixed lifetime;
requests inside it are hits and never extend it; the first one after it misses
again.  So a request depends on the last *miss*, not on the last request.

Requests are sorted by key and time into partitions of like size.  A key inside
one partition is replayed there at once.  For one that spans several, each
partition first works out, for every request it holds, when the cache would
expire behind the partition if that request missed.  The next request from then
on is where the key misses first in a later partition.  These links are
followed from the key's first request by doubling: links over one step are
joined to links over two, four, eight and so on, so even thousands of
partitions take a dozen joins.  Then every partition is replayed on its own,
from the expiry that it is entered with.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir
from incidentlake.operators.ordering import carry_forward, laid_out

# The functions for partitions travel to executors by value, so the workers
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def following(ms: np.ndarray, ttl: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Per request, the index of the first one of its group at least ``ttl`` later, else ``len(ms)``.

    Requests are sorted by group and ms.
    """
    n = len(ms)
    late = np.concatenate([np.zeros(n, bool), np.ones(n, bool)])
    order = np.lexsort((late, np.concatenate([ms + ttl, ms]), np.concatenate([group, group])))
    asks = order < n
    found = np.empty(n, np.int64)
    found[order[asks]] = np.cumsum(~asks)[asks]
    ends = np.searchsorted(group, group, side="right")
    return np.where(found < ends, found, n)


def misses(ms: np.ndarray, ttl: np.ndarray, group: np.ndarray, expiry: np.ndarray) -> np.ndarray:
    """Which requests miss, if ``expiry`` (NaN for none) is in force when their group begins."""
    n = len(ms)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(starts[1:], n)
    after = following(ms, ttl, group)
    at = np.minimum.reduceat(np.where(np.isnan(expiry) | (ms >= expiry), np.arange(n), n), starts)
    missed = np.zeros(n, bool)
    while len(at := at[at < n]):
        missed[at] = True
        at = after[at]
    return missed


def _partition(batches: Iterator[pd.DataFrame], group_cols: list[str]) -> tuple[pd.DataFrame, np.ndarray] | None:
    """A partition's rows as one frame, and the number of each row's group."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    rows = pd.concat(frames, ignore_index=True)
    change = np.zeros(len(rows), bool)
    for column in group_cols:
        values = rows[column]
        change |= (values.ne(values.shift()) & ~(values.isna() & values.shift().isna())).to_numpy()
    change[0] = True
    return rows, np.cumsum(change) - 1


def _expiries_behind(group_cols: list[str]) -> Callable:
    """Per distinct request time: when the cache expires behind the partition if that request misses."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (found := _partition(batches, group_cols)):
            return
        rows, group = found
        ms, ttl = rows["ms"].to_numpy(np.int64), rows["_ttl_ms"].to_numpy(np.int64)
        after = following(ms, ttl, group)
        last = np.where(after < len(ms), after, np.arange(len(ms)))
        while not np.array_equal(last, further := last[last]):
            last = further
        rows["_exit"] = ms[last] + ttl[last]
        yield rows.drop(columns="_ttl_ms").drop_duplicates([*group_cols, "ms"])

    return run


def _flags(group_cols: list[str], columns: list[str]) -> Callable:
    """Flags of a partition's requests from the expiry that each group is entered with."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (found := _partition(batches, group_cols)):
            return
        rows, group = found
        ms, ttl, entered = (rows["ms"].to_numpy(np.int64), rows["_ttl_ms"].to_numpy(np.int64),
                            rows["_entered"].to_numpy(np.float64))
        missed = misses(ms, ttl, group, entered)
        last = np.maximum.accumulate(np.where(missed, np.arange(len(ms)), -1))
        own = (last >= 0) & (group[last] == group)
        rows["hit"] = ~missed
        rows["expires_ms"] = np.where(own, ms[last] + ttl, np.nan_to_num(entered)).astype(np.int64)
        yield rows[columns]

    return run


def _fields(df: DataFrame, columns: list[str], *more: str) -> str:
    return ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns] + list(more))


def entering_expiries(rows: DataFrame, group_cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """The expiry in force where a partition goes on with a group of the one before.

    ``rows`` come from ``laid_out``.  Returns _bucket, _group and _expiry: at
    most one row a partition, as only its first group can have begun earlier.
    """
    whole = Window.partitionBy(*group_cols)
    spans = (rows.groupBy("_bucket", *group_cols).agg(F.min("ms").alias("_first"), F.first("_e0").alias("_e0"))
             .withColumn("_parts", F.count("*").over(whole)).where("_parts > 1").drop("_parts").checkpoint())
    if spans.isEmpty():
        return spans.select("_bucket", F.struct(*group_cols).alias("_group"), F.col("_first").alias("_expiry"))
    key = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group_cols]
    # At most two groups a partition span it and another, so these are few.
    inside = rows.alias("a").join(F.broadcast(spans.alias("b")), [F.col("a._bucket") == F.col("b._bucket"), *key], "left_semi")
    exits = inside.select("_bucket", *group_cols, "ms", "_ttl_ms").mapInPandas(
        _expiries_behind(group_cols), _fields(rows, ["_bucket", *group_cols, "ms"], "_exit long")).checkpoint()

    # The first request at or after each expiry: sorted backwards, the last one so far.
    begins = spans.groupBy(*group_cols).agg(F.coalesce(F.first("_e0"), F.min("_first")).alias("_exit"))
    asks = exits.select(*group_cols, F.col("ms").alias("_from"), (-F.col("_exit")).alias("_back"), F.lit(1).alias("_asks"))
    starts = begins.select(*group_cols, F.lit(None).cast("long").alias("_from"), (-F.col("_exit")).alias("_back"), F.lit(1).alias("_asks"))
    there = exits.select(*group_cols, F.col("ms").alias("_from"), (-F.col("ms")).alias("_back"), F.lit(0).alias("_asks"))
    backwards = laid_out(asks.unionByName(starts).unionByName(there), [*group_cols, "_back", "_asks"], num_partitions)
    links = (carry_forward(backwards, group_cols, F.when(F.col("_asks") == 0, F.col("_from")), "_to")
             .where("_asks = 1 and _to is not null").select(*group_cols, "_from", "_to").checkpoint())

    def follow(a: DataFrame, b: DataFrame) -> DataFrame:
        """From where ``a`` starts to where ``b`` leads from its end."""
        return (a.alias("a").join(b.alias("b"), [F.col("a._to") == F.col("b._from"), *key])
                .select(*[f"a.{c}" for c in group_cols], "a._from", "b._to"))

    reached = links.where("_from is null")
    # Only requests that some link leads to can lie on the way.
    ends = links.select(*group_cols, F.col("_to").alias("_from")).distinct()
    steps = [links.alias("a").join(ends.alias("b"), [F.col("a._from") == F.col("b._from"), *key], "left_semi").checkpoint()]
    while not steps[-1].isEmpty():
        steps.append(follow(steps[-1], steps[-1]).checkpoint())
    for step in reversed(steps[:-1]):
        reached = reached.unionByName(follow(reached, step)).checkpoint()
    landed = (exits.alias("a").join(reached.alias("b"), [F.col("a.ms") == F.col("b._to"), *key], "left_semi")
              .groupBy("_bucket", *group_cols).agg(F.max("_exit").alias("_exit")))
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.alias("a").join(landed.alias("b"), [F.col("a._bucket") == F.col("b._bucket"), *key], "left")
            .select("a._bucket", *[f"a.{c}" for c in group_cols], "a._e0", "b._exit")
            .select("_bucket", F.struct(*group_cols).alias("_group"), F.row_number().over(whole.orderBy("_bucket")).alias("_n"),
                    F.coalesce(F.max("_exit").over(before), "_e0").alias("_expiry"))
            .where("_n > 1").drop("_n"))


def flag_repeats(requests: DataFrame, ttl_s: int | list[int] = 60, group_cols: tuple[str, ...] = ("key",),
                 initial_expiry: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Flag each request as a miss that opens a period, or a hit inside one.

    Per group (by default the key), requests run in (ms, request_id) order.
    A request at or after the current expiry misses and sets the expiry to
    ``ms + ttl``; earlier ones hit and leave it alone.  ``initial_expiry``
    names a column holding the expiry in force before a group's first
    request (null for none).  A list of lifetimes replays each one and adds
    a ``ttl_s`` column.

    Output: the input columns plus ``hit`` and ``expires_ms`` (the expiry of
    the period the request belongs to).
    """
    ensure_rdd_checkpoint_dir(requests.sparkSession)
    ttls = [ttl_s] if isinstance(ttl_s, int) else list(ttl_s)
    groups = [*group_cols, "ttl_s"]
    carried = [c for c in requests.columns if c not in groups]
    timed = (requests.withColumn("ttl_s", F.explode(F.array(*[F.lit(t).cast("long") for t in ttls])))
             .withColumns({"_ttl_ms": F.col("ttl_s") * 1000,
                           "_e0": F.col(initial_expiry).cast("long") if initial_expiry else F.lit(None).cast("long")}))
    rows = laid_out(timed, [*groups, "ms", "request_id"], num_partitions)
    entered = entering_expiries(rows, groups, num_partitions).checkpoint()
    known = (rows.join(F.broadcast(entered), "_bucket", "left").withColumn("_entered", F.when(
        F.col("_group").eqNullSafe(F.struct(*groups)), F.col("_expiry")).otherwise(F.col("_e0"))))
    flags = known.select(*carried, *groups, "_ttl_ms", "_entered").mapInPandas(
        _flags(groups, [*carried, *groups, "hit", "expires_ms"]),
        _fields(timed, [*carried, *groups], "hit boolean", "expires_ms long"))
    return flags.drop("ttl_s") if isinstance(ttl_s, int) else flags
