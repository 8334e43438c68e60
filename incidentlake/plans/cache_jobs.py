"""Jobs over the lookup log, the cache writes and the fallback index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlake.operators import cache, cache_size, lru
from incidentlake.sources.tables import read_table

REPLAY_TTLS_S = [60, 300, 3_600, 21_600]


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookups").select("request_id", "key", "ms")


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cache_writes")


def _fallback(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fallback_docs")


def flag_repeats_within_ttl(spark: SparkSession, root: str, ttl_s: int = 60) -> DataFrame:
    """Each lookup flagged as a period-opening miss or a hit inside a period."""
    return cache.flag_repeats(_lookups(spark, root), ttl_s).select(
        "request_id", "key", "ms", "hit", "expires_ms")


def cache_hit_rate(spark: SparkSession, root: str, ttl_s: int = 60) -> DataFrame:
    """Requests, misses and hit rate of a fill-on-miss cache replay."""
    return cache.overall_hit_rate(cache.flag_repeats(_lookups(spark, root), ttl_s))


def hit_rate_by_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate of the replay for several entry lifetimes, in one pass."""
    flags = cache.flag_repeats(_lookups(spark, root), REPLAY_TTLS_S)
    return cache.hit_rate(flags, "ttl_s").select("ttl_s", "requests", "misses", "hit_rate")


def hit_rate_by_day(spark: SparkSession, root: str, ttl_s: int = 60) -> DataFrame:
    """Daily hit rate of the 60-second replay (periods run across midnight)."""
    return cache.hit_rate_by_day(cache.flag_repeats(_lookups(spark, root), ttl_s))


def lookup_with_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup answered from the latest earlier live write of its key."""
    return cache.lookup_with_ttl(_lookups(spark, root), _writes(spark, root))


def stale_cache_reads(spark: SparkSession, root: str) -> DataFrame:
    """Lookups that missed only because the latest write had expired."""
    return cache.stale_reads(_lookups(spark, root), _writes(spark, root))


def lookup_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Cache, then first fallback document, else not found."""
    return cache.lookup_with_fallback(_lookups(spark, root), _writes(spark, root),
                                      _fallback(spark, root))


def replay_cache_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Replay with fallback finds cached for 60 seconds."""
    return cache.replay_with_fallback(_lookups(spark, root), _writes(spark, root),
                                      _fallback(spark, root))


def hot_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested keys."""
    return cache.hot_keys(_lookups(spark, root), 10)


def approx_distinct_keys_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests and estimated distinct keys per UTC date."""
    return cache.approx_distinct_keys_by_day(_lookups(spark, root))


def cache_write_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per usable cache write: lookups served, first and last served time."""
    return cache.write_effectiveness(_lookups(spark, root), _writes(spark, root))


def peak_cache_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Most entries and bytes alive at one moment of each UTC day."""
    return cache_size.peak_size_by_day(_writes(spark, root))


def lru_capacity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate at every cache size when the least recently used entry makes room."""
    return lru.capacity_curve(_lookups(spark, root))
