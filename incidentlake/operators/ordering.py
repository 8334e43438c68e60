"""Global order without a single-task window.

A window with no partition key runs on one task.  These helpers instead
range-partition the rows, number them inside each partition, and add each
partition's offset, which comes from one small row per partition.  The
partitioned rows are checkpointed to the shared checkpoint folder first, so
the counting pass and the numbering pass see exactly the same layout and a
lost executor re-reads the checkpoint instead of re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir

# Offsets are one row per partition, a number bounded by the partition count
# and never by the data, so they are always safe to broadcast.
_BUCKET = "_bucket"
_POS = "_pos"


def _bucketed(df: DataFrame, order_cols: list[str], num_partitions: int | None) -> DataFrame:
    ensure_rdd_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) for c in order_cols]
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    tagged = (ranged.sortWithinPartitions(*cols)
              .withColumn(_BUCKET, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def laid_out(df: DataFrame, order_cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """Rows sorted by ``order_cols`` over partitions of like size, and checkpointed.

    ``_bucket`` and ``_pos`` tell where each row lies.  A key with many rows
    fills several partitions, one after the other.
    """
    return _bucketed(df, order_cols, num_partitions)


def carry_forward(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Add the last non-null ``value`` among each row and those before it of its key.

    ``rows`` come from ``laid_out``, sorted by ``keys`` first.  What a partition
    needs from earlier ones concerns only the key that it begins with, so it is
    one value a partition, however many rows a key has.
    """
    last = F.max(F.when(value.isNotNull(), F.struct(_POS, value.alias("_value"))))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(_BUCKET, *keys).agg(last.alias("_last"))
               .select(_BUCKET, F.struct(*keys).alias("_key"), F.last("_last", ignorenulls=True).over(before).alias("_carried"))
               .where("_carried is not null"))
    upto = Window.partitionBy(_BUCKET, *keys).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.when(F.col("_key").eqNullSafe(F.struct(*keys)), F.col("_carried._value"))
    return (rows.withColumn(name, F.last(value, ignorenulls=True).over(upto))
            .join(F.broadcast(earlier), _BUCKET, "left")
            .withColumn(name, F.coalesce(name, carried)).drop("_key", "_carried"))


def _bucket_offsets(tagged: DataFrame, weight: F.Column) -> DataFrame:
    sizes = tagged.groupBy(_BUCKET).agg(
        F.sum(weight).alias("_size"), F.min(_POS).alias("_first"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _BUCKET, "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("long").alias("_offset"))


def global_ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order_cols`` order, gap-free across the table.

    Ties in ``order_cols`` are numbered in an arbitrary but fixed order; pass
    a unique column last to make the numbering repeatable.
    """
    tagged = _bucketed(df, order_cols, num_partitions)
    offsets = _bucket_offsets(tagged, F.lit(1))
    return (tagged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(name, F.col("_offset") + F.col(_POS) - F.col("_first"))
            .drop(_BUCKET, _POS, "_offset", "_first"))


def running_total_before(df: DataFrame, order_cols: list[str], value: str,
                         name: str = "total_before",
                         num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows strictly earlier in order."""
    tagged = _bucketed(df, order_cols, num_partitions)
    offsets = _bucket_offsets(tagged, F.col(value))
    within = Window.partitionBy(_BUCKET).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(name, F.col("_offset")
                        + F.coalesce(F.sum(value).over(within), F.lit(0)).cast("long"))
            .drop(_BUCKET, _POS, "_offset", "_first"))


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a top-n, per-task heaps)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def _around_rank(df: DataFrame, column: str, rank: int, ranges: int) -> tuple[int, int, int] | None:
    """A small range of ``column`` that holds the row of ``rank`` (from 0), and how many rows lie below it.

    Values are counted in ``ranges`` equal ranges, then only in the one that
    holds the rank, and so on until few rows or a single value are left.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    below = 0
    while low is not None:
        width = (high - low) // ranges + 1
        counts = (df.where(F.col(column).between(low, high)).groupBy(F.floor((F.col(column) - low) / width).alias("at"))
                  .count().orderBy("at").collect())
        for at, rows in counts:
            if below + rows > rank:
                break
            below += rows
        else:
            return None
        low = low + at * width
        high = min(high, low + width - 1)
        if rows <= ranges or low == high:
            return low, high, below
    return None


def rows_at_offset(df: DataFrame, order_col: str, k: int, n: int = 1,
                   tie_col: str | None = None, ranges: int = 1000) -> DataFrame:
    """Skip the first ``k`` rows in ``order_col`` order and return the next ``n``.

    ``order_col`` holds whole numbers, not null.  The place of the rows is found
    from counts over that column alone, so only rows next to them are sorted.
    """
    if n < 1 or not (first := _around_rank(df, order_col, k, ranges)):
        return df.limit(0)
    last = _around_rank(df, order_col, k + n - 1, ranges)
    near = df.where(F.col(order_col) >= first[0])
    if last:
        near = near.where(F.col(order_col) <= last[1])
    return near.orderBy(order_col, *[tie_col] * bool(tie_col)).offset(k - first[2]).limit(n)


def with_neighbour(numbered: DataFrame, ordinal: str, cols: list[str], name: str, step: int = -1,
                   block: int = 100_000) -> DataFrame:
    """Add ``name``, a struct of ``cols`` from the row before (``step`` -1) or after (1).

    ``ordinal`` numbers the rows from 0 without gaps.  Rows are compared in
    blocks of ``block`` ordinals, each joined by the one row it needs from the
    next block, so no key sends all its rows to one task.  The first (last)
    row of the table gets null.
    """
    own = F.floor(F.col(ordinal) / F.lit(block))
    needed_by = F.floor((F.col(ordinal) - F.lit(step)) / F.lit(block))
    rows = numbered.withColumn("_block", F.explode(F.array_distinct(F.array(own, needed_by))))
    order = Window.partitionBy("_block").orderBy(ordinal)
    return (rows.withColumn(name, F.lag(F.struct(*cols), -step).over(order))
            .filter(F.col("_block") == own).drop("_block"))
