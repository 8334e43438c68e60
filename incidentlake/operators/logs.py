"""Container log lines: enrichment, daily routing, volumes and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.time import daily_index_name

# Container metadata is one row per running container; it is broadcast when
# it has at most this many rows, otherwise joined with a shuffle.
BROADCAST_METADATA_LIMIT = 100_000
METADATA_COLUMNS = ["container_id", "name", "image", "host"]


def _metadata(containers: DataFrame, size_checked: bool = False) -> DataFrame:
    meta = containers.select(*METADATA_COLUMNS)
    if size_checked or meta.count() <= BROADCAST_METADATA_LIMIT:
        return F.broadcast(meta)
    return meta


def enrich_logs(lines: DataFrame, containers: DataFrame, size_checked: bool = False) -> DataFrame:
    """Attach container name, image and host; null for null or unknown ids.

    ``size_checked`` tells the caller has already bounded the metadata size
    (a stream-static join cannot run the count inside a stream).
    """
    return lines.join(_metadata(containers, size_checked), "container_id", "left")


def attach_container_of_file(lines: DataFrame, containers: DataFrame, digits: int = 12) -> DataFrame:
    """Attach the container whose id begins like the name of the line's file (``path``).

    The first ``digits`` characters count; of several such containers, the one
    with the smallest id is taken, and without any all its columns are null.
    """
    short = containers.groupBy(F.substring("container_id", 1, digits).alias("_short")).agg(
        F.min(F.struct(*METADATA_COLUMNS)).alias("_container"))
    if containers.count() <= BROADCAST_METADATA_LIMIT:
        short = F.broadcast(short)
    named = lines.withColumn("_short", F.substring(F.substring_index("path", "/", -1), 1, digits))
    return named.join(short, "_short", "left").select(*lines.columns, "_container.*")


def route_daily(events: DataFrame, prefix: str = "logstash-") -> DataFrame:
    """Add ``index``: ``prefix`` plus the UTC date of ``ts`` as yyyy.MM.dd."""
    return events.withColumn("index", daily_index_name("ts", prefix))


def shipped_events(lines: DataFrame, containers: DataFrame, size_checked: bool = False) -> DataFrame:
    """Events as shipped: index, path, line_no, ts, container_id, message, metadata."""
    events = route_daily(enrich_logs(lines, containers, size_checked))
    return events.select("index", "path", "line_no", "ts", "container_id", "message",
                         "name", "image", "host")


def log_volume_by_index(lines: DataFrame, containers: DataFrame) -> DataFrame:
    """Lines and message bytes per (daily index, container name)."""
    events = route_daily(enrich_logs(lines, containers))
    return events.groupBy("index", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length("message")), F.lit(0)).cast("long").alias("bytes"))


def orphan_lines(lines: DataFrame, containers: DataFrame) -> DataFrame:
    """Lines whose container id is null or unknown, with the reason."""
    # A null id never equals a metadata id, so the anti join keeps it too.
    ids = _metadata(containers).select("container_id")
    unmatched = lines.join(ids, "container_id", "left_anti")
    reason = (F.when(F.col("container_id").isNull(), F.lit("no_container_id"))
              .otherwise(F.lit("unknown_container")))
    return unmatched.select("path", "line_no", "ts", "container_id", "message", reason.alias("reason"))


# Time, level and process number, as the containers' logger writes them.
LOGGER_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z ([A-Z]+) \[[0-9]+\] "
UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def message_patterns(lines: DataFrame, containers: DataFrame) -> DataFrame:
    """Lines per container, level and message pattern.

    A pattern is a message's first line with uuids and numbers replaced by
    ``#``.  Lines shipped twice count once.  Messages without the logger's
    prefix have no level.
    """
    once = lines.groupBy("path", "line_no", "message").agg(
        F.min("ts").alias("ts"), F.min("container_id").alias("container_id"))
    first_line = F.substring_index(F.regexp_replace("message", LOGGER_PREFIX, ""), "\n", 1)
    pattern = F.regexp_replace(F.regexp_replace(first_line, UUID, "#"), "[0-9]+", "#")
    patterned = once.select("container_id", "ts", pattern.alias("pattern"),
                            F.nullif(F.regexp_extract("message", LOGGER_PREFIX, 1), F.lit("")).alias("level"))
    return enrich_logs(patterned, containers).groupBy("name", "level", "pattern").agg(
        F.count("*").alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
