"""Streaming jobs, each drained to completion over its input table.

Every job checkpoints under its run folder.  Pass the same ``folder`` again
to resume: the stream continues from its checkpoint and only new input is
processed.  The returned DataFrame is the job's output table after the
stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlake.config import RunFolder
from incidentlake.operators.cache import overall_hit_rate
from incidentlake.plans.feed_jobs import INGESTED_SCHEMA
from incidentlake.schemas import (
    ALERT_DOCS_SCHEMA, FEED_POLLS_SCHEMA, LOG_LINES_SCHEMA, LOOKUPS_SCHEMA, RAW_SCHEMA,
)
from incidentlake.sources.keyed_table import KeyedTable
from incidentlake.sources.tables import read_table
from incidentlake.streaming import cache as stream_cache
from incidentlake.streaming import ingest, logs, tables
from incidentlake.streaming.runner import run_available, stream_table


def ingest_feed_stream(spark: SparkSession, polls_stream: DataFrame, run: RunFolder) -> DataFrame:
    run_available(ingest.ingest_writer(polls_stream, run("document_store")), run("checkpoint"))
    return spark.read.schema(INGESTED_SCHEMA).parquet(run("document_store")).drop("batch")


def stream_ingest_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Usable polls' alerts, without comments, appended to the document store."""
    run = RunFolder(spark, "stream_ingest_feed", exact=folder)
    polls = stream_table(spark, root, "feed_polls", FEED_POLLS_SCHEMA)
    return ingest_feed_stream(spark, polls, run).select("poll_id", "pos", "doc")


def ship_logs_daily(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Log lines shipped as a stream with metadata, routed to daily indexes."""
    run = RunFolder(spark, "ship_logs_daily", exact=folder)
    lines = stream_table(spark, root, "log_lines", LOG_LINES_SCHEMA)
    containers = read_table(spark, root, "containers")
    run_available(logs.ship_writer(lines, containers, run("events")), run("checkpoint"))
    return spark.read.parquet(run("events")).select(
        "index", "path", "line_no", "ts", "container_id", "message", "name", "image", "host")


def flag_stream(spark: SparkSession, lookups_stream: DataFrame, run: RunFolder,
                ttl_s: int = 60) -> DataFrame:
    """Drain a lookup stream into the table of repeat flags and return its current content."""
    table = stream_cache.flag_table(spark, run("flags"))
    run_available(stream_cache.flag_writer(lookups_stream, table, ttl_s), run("checkpoint"))
    return table.read()


def stream_flag_repeats(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """60-second repeat flags kept current while the lookup log streams in."""
    run = RunFolder(spark, "stream_flag_repeats", exact=folder)
    return flag_stream(spark, stream_table(spark, root, "lookups", LOOKUPS_SCHEMA), run)


def stream_cache_hit_rate(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running hit rate of the 60-second replay over the streamed lookup log."""
    run = RunFolder(spark, "stream_cache_hit_rate", exact=folder)
    return overall_hit_rate(flag_stream(spark, stream_table(spark, root, "lookups", LOOKUPS_SCHEMA), run))


def stream_incident_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The five reports maintained while the flat export streams in."""
    run = RunFolder(spark, "stream_incident_reports", exact=folder)
    table = KeyedTable(spark, run("reports"), tables.REPORT_KEYS)
    raw = stream_table(spark, root, "raw_alerts", RAW_SCHEMA)
    run_available(tables.report_writer(raw, table), run("checkpoint"))
    return table.read().select(*tables.REPORT_KEYS, "total_incidents")


def stream_publish_raw_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Documents published to the raw index as they arrive, keyed by store id."""
    run = RunFolder(spark, "stream_publish_raw_alerts", exact=folder)
    index = KeyedTable(spark, run("index"), ["index", "id"])
    docs = stream_table(spark, root, "alert_docs", ALERT_DOCS_SCHEMA)
    run_available(tables.publish_writer(docs, index), run("checkpoint"))
    return index.read().select("index", "id", "document")


def stream_current_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current row per trimmed uuid maintained from the document stream."""
    run = RunFolder(spark, "stream_current_alerts", exact=folder)
    table = KeyedTable(spark, run("current"), ["uuid"])
    docs = stream_table(spark, root, "alert_docs", ALERT_DOCS_SCHEMA)
    run_available(tables.current_writer(docs, table), run("checkpoint"))
    return table.read().select("uuid", "_id", "_seq", "doc", "versions")
