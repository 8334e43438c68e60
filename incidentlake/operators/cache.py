"""Replaying lookup logs against an expiring cache.

Two kinds of question are answered over tables instead of a live cache:

* As-of lookups: each read gets the latest earlier write of its key and is a
  hit when that write is still alive (``lookup_with_ttl``).
* Fill-on-miss replays: the first read of a key misses and fills the cache
  for a lifetime; reads inside it are hits that never extend it
  (``flag_repeats``).  Whether a read hits depends on the last *miss*, not
  the last read, so ``lag`` or session windows give wrong answers.

Both sort their rows into partitions of like size, whatever the keys, so a key
that holds a large share of all requests is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlake.config import ensure_rdd_checkpoint_dir
from incidentlake.functions.time import ms_utc_date
from incidentlake.operators.ordering import carry_forward, laid_out
from incidentlake.operators.replay import flag_repeats

DEFAULT_TTL_S = 60

WRITE_STRUCT = T.StructType([
    T.StructField("written_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("expires_at", T.LongType()),
])


# ---------------------------------------------------------------------------
# Writes and as-of lookups


def usable_writes(writes: DataFrame, default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Writes with a value and a positive lifetime, with their expiry time.

    A null ``ttl_s`` means ``default_ttl_s``; the entry is alive over
    ``[written_ms, written_ms + 1000 * ttl)``.
    """
    life = F.coalesce(F.col("ttl_s"), F.lit(default_ttl_s))
    return (writes.filter(F.col("value").isNotNull() & (life > F.lit(0)))
            .select("key", "written_ms", "seq", "value",
                    (F.col("written_ms") + life * F.lit(1000)).cast("long").alias("expires_at")))


def latest_write_asof(reads: DataFrame, writes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each read with ``w``, the latest usable write of its key at or before its ms.

    Ties go to the larger ``written_ms`` then the larger ``seq``; a write at
    the same ms as the read counts as earlier.  ``reads`` has request_id, key,
    ms; ``writes`` comes from ``usable_writes``.  ``w`` is null when the key
    has no earlier write.

    Reads and writes are sorted together into partitions of like size, each of
    which takes over at most one write from those before it.
    """
    r = reads.select("key", F.col("ms").alias("_t"), F.lit(1).alias("_kind"), F.col("request_id").alias("_tie"),
                     F.lit(None).cast(WRITE_STRUCT).alias("_write"))
    w = writes.select("key", F.col("written_ms").alias("_t"), F.lit(0).alias("_kind"), F.col("seq").alias("_tie"),
                      F.struct("written_ms", "seq", "value", "expires_at").alias("_write"))
    rows = laid_out(r.unionByName(w), ["key", "_t", "_kind", "_tie"], num_partitions)
    return (carry_forward(rows, ["key"], F.col("_write"), "w").where("_kind = 1")
            .select(F.col("_tie").alias("request_id"), "key", F.col("_t").alias("ms"), "w"))


def lookup_with_ttl(reads: DataFrame, writes: DataFrame,
                    default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """request_id, hit, value and written_ms of the serving write (null on a miss)."""
    served = latest_write_asof(reads, usable_writes(writes, default_ttl_s))
    hit = F.coalesce(F.col("ms") < F.col("w.expires_at"), F.lit(False))
    return served.select(
        "request_id", hit.alias("hit"),
        F.when(hit, F.col("w.value")).alias("value"),
        F.when(hit, F.col("w.written_ms")).alias("written_ms"))


def stale_reads(reads: DataFrame, writes: DataFrame,
                default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Reads whose key's latest earlier write had expired, and by how much."""
    served = latest_write_asof(reads, usable_writes(writes, default_ttl_s))
    expired = F.col("w").isNotNull() & (F.col("ms") >= F.col("w.expires_at"))
    return served.filter(expired).select(
        "request_id", "key", "ms", F.col("w.written_ms").alias("written_ms"),
        (F.col("ms") - F.col("w.expires_at")).alias("expired_for_ms"))


def first_fallback(fallback: DataFrame) -> DataFrame:
    """One fallback document per id: the one with the smallest ``seq``."""
    return (fallback.filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min_by("source", "seq").alias("source")))


def lookup_with_fallback(reads: DataFrame, writes: DataFrame, fallback: DataFrame,
                         default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Cache first, then the first matching fallback document, else not found.

    A fallback find is returned with ``hit`` false.
    """
    served = latest_write_asof(reads, usable_writes(writes, default_ttl_s))
    hit = F.coalesce(F.col("ms") < F.col("w.expires_at"), F.lit(False))
    cached = served.select("request_id", "key", hit.alias("hit"),
                           F.when(hit, F.col("w.value")).alias("value"))
    found = cached.join(first_fallback(fallback), cached["key"] == F.col("id"), "left")
    outcome = (F.when(F.col("hit"), F.lit("hit"))
               .when(F.col("source").isNotNull(), F.lit("fallback"))
               .otherwise(F.lit("not_found")))
    return found.select("request_id", outcome.alias("outcome"), F.col("hit"),
                        F.when(F.col("hit"), F.col("value")).otherwise(F.col("source")).alias("value"))


# ---------------------------------------------------------------------------
# Hit rates of fill-on-miss replays


def hit_rate(flags: DataFrame, *group_cols: str) -> DataFrame:
    """requests, misses and hit_rate (percent; null without requests) per group."""
    requests = F.count(F.lit(1))
    misses = F.count_if(~F.col("hit"))
    agg = flags.groupBy(*group_cols).agg(requests.alias("requests"), misses.alias("misses"))
    return agg.withColumn("hit_rate", F.try_divide(
        (F.col("requests") - F.col("misses")).cast("double") * F.lit(100.0), F.col("requests")))


def overall_hit_rate(flags: DataFrame) -> DataFrame:
    """One row over all requests; an empty log gives 0 requests and a null rate."""
    return hit_rate(flags)


def hit_rate_by_day(flags: DataFrame) -> DataFrame:
    """Hit rate per UTC date of the request."""
    return hit_rate(flags.withColumn("day", ms_utc_date("ms")), "day").select(
        "day", "requests", "misses", "hit_rate")


def replay_with_fallback(reads: DataFrame, writes: DataFrame, fallback: DataFrame,
                         fill_ttl_s: int = DEFAULT_TTL_S,
                         default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Replay reads against cache writes plus fills from a fallback index.

    A read hits when the latest entry of its key (a usable write, or a fill
    made by an earlier read) is alive.  Otherwise a fallback document makes
    it a ``fallback`` that fills the cache for ``fill_ttl_s``; without one it
    is ``not_found``.  Each usable write replaces the entry, so the latest
    write before a read starts a segment with a known expiry; inside a
    segment, keys with a fallback document follow the fill-on-miss replay.
    """
    served = latest_write_asof(reads, usable_writes(writes, default_ttl_s))
    fb = first_fallback(fallback)
    seg = (served.join(fb, served["key"] == fb["id"], "left")
           .select("request_id", "key", "ms", "w", "source",
                   F.coalesce(F.col("w.seq"), F.lit(-1)).alias("_seg"),
                   F.col("w.expires_at").alias("seg_expiry")))
    # Both branches and both replay passes read the segments: checkpoint the
    # narrow table once instead of recomputing the as-of join for each.
    ensure_rdd_checkpoint_dir(seg.sparkSession)
    seg = seg.checkpoint(eager=True)
    write_alive = F.coalesce(F.col("ms") < F.col("w.expires_at"), F.lit(False))

    no_fb = seg.filter(F.col("source").isNull()).select(
        "request_id",
        F.when(write_alive, F.lit("hit")).otherwise(F.lit("not_found")).alias("outcome"),
        F.when(write_alive, F.col("w.value")).alias("value"))

    with_fb = seg.filter(F.col("source").isNotNull())
    flags = flag_repeats(with_fb.select("request_id", "key", "ms", "_seg", "seg_expiry", "source",
                                        F.col("w.value").alias("_wv")),
                         fill_ttl_s, group_cols=("key", "_seg"), initial_expiry="seg_expiry")
    # Hits before the segment's first miss are served by the write itself;
    # later periods start at a miss, so their expiry differs from the write's.
    by_write = F.col("hit") & (F.col("expires_ms") == F.col("seg_expiry"))
    filled = flags.select(
        "request_id",
        F.when(F.col("hit"), F.lit("hit")).otherwise(F.lit("fallback")).alias("outcome"),
        F.when(by_write, F.col("_wv")).otherwise(F.col("source")).alias("value"))
    return no_fb.unionByName(filled)


def hot_keys(lookups: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested keys: rank, key, requests (ties by key)."""
    counts = lookups.groupBy("key").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("requests").desc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "requests")


def approx_distinct_keys_by_day(lookups: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC date: exact requests and an HLL estimate of distinct keys."""
    return (lookups.withColumn("day", ms_utc_date("ms")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).alias("keys")))


def write_effectiveness(reads: DataFrame, writes: DataFrame,
                        default_ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Per usable cache write: lookups it served before expiring or being replaced.

    A lookup is served by a write when that write is the latest usable write
    of its key at or before the lookup and still alive (the as-of rule of
    ``lookup_with_ttl``).  Writes that served nothing report 0.  Counts are
    combined map-side per serving write, so a write of a hot key serving
    many lookups ships one partial row per task.
    """
    usable = usable_writes(writes, default_ttl_s)
    served = latest_write_asof(reads, usable)
    hits = served.filter(F.col("ms") < F.col("w.expires_at"))
    per_write = hits.groupBy(F.col("w.seq").alias("seq")).agg(
        F.count(F.lit(1)).alias("lookups_served"),
        F.min("ms").alias("first_served_ms"),
        F.max("ms").alias("last_served_ms"))
    return (usable.join(per_write, "seq", "left")
            .select("seq", "key", "written_ms", F.col("expires_at").alias("expires_ms"),
                    F.coalesce("lookups_served", F.lit(0)).alias("lookups_served"),
                    "first_served_ms", "last_served_ms"))
