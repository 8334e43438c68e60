"""How large an expiring cache grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.time import MILLIS_PER_DAY, ms_utc_date
from incidentlake.operators.cache import DEFAULT_TTL_S, usable_writes
from incidentlake.operators.ordering import global_ordinal, with_neighbour

_HOUR_MS = 3_600_000


def peak_size_by_day(writes: DataFrame, default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Most entries and most bytes alive at one moment of each UTC day.

    An entry lives until it expires or its key is written again.  Births and
    deaths are summed per millisecond, then per hour; the level at any moment
    is the total of the hours before plus the running sum inside its own.  So
    the only window over everything runs on one row per hour.
    """
    sized = usable_writes(writes, default_ttl_s).select(
        "key", "written_ms", "seq", "expires_at",
        (F.octet_length("key") + F.octet_length("value")).cast("long").alias("_size"))
    ordered = global_ordinal(sized, ["key", "written_ms", "seq"], name="_row")
    following = with_neighbour(ordered, "_row", ["key", "written_ms"], "_next", step=1)
    replaced = F.when(F.col("_next.key") == F.col("key"), F.col("_next.written_ms"))
    alive = (following.select("written_ms", F.least("expires_at", replaced).alias("_end"), "_size")
             .filter("_end > written_ms"))
    changes = alive.select(F.inline(F.array(
        F.struct(F.col("written_ms").alias("_ms"), F.lit(1).alias("_n"), F.col("_size").alias("_bytes")),
        F.struct(F.col("_end").alias("_ms"), F.lit(-1).alias("_n"), (-F.col("_size")).alias("_bytes")))))
    # A row without change at every midnight carries the level into days without writes.
    midnights = (changes.agg(F.floor(F.min("_ms") / MILLIS_PER_DAY).alias("a"),
                             F.floor(F.max("_ms") / MILLIS_PER_DAY).alias("b")).filter("a is not null")
                 .select(F.explode(F.sequence("a", "b")).alias("_day"))
                 .select((F.col("_day") * F.lit(MILLIS_PER_DAY)).alias("_ms"),
                         F.lit(0).alias("_n"), F.lit(0).cast("long").alias("_bytes")))
    moments = (changes.union(midnights).groupBy("_ms").agg(F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"))
               .withColumn("_hour", F.floor(F.col("_ms") / F.lit(_HOUR_MS))))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("_hour").agg(F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes")).select(
        "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes0"))
    upto = Window.partitionBy("_hour").orderBy("_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.join(hours, "_hour").select(
        ms_utc_date("_ms").alias("day"), (F.col("_n0") + F.sum("_n").over(upto)).alias("n"),
        (F.col("_bytes0") + F.sum("_bytes").over(upto)).alias("bytes"))
    return (levels.groupBy("day").agg(F.max("n").alias("peak_entries"), F.max("bytes").alias("peak_bytes"))
            .filter("peak_entries > 0"))
