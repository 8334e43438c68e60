"""Jobs over container log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlake.config import RunFolder
from incidentlake.operators import logs
from incidentlake.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def _containers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "containers")


def log_volume_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes per daily index and container name."""
    return logs.log_volume_by_index(_lines(spark, root), _containers(spark, root))


def orphan_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines from null or unknown containers.

    Orphans are written to their own folder, apart from the events shipped
    for known containers.
    """
    run = RunFolder(spark, "orphan_log_lines")
    lines, containers = _lines(spark, root), _containers(spark, root)
    known = lines.join(containers.select("container_id"), "container_id", "left_semi")
    logs.shipped_events(known, containers).write.partitionBy("index").parquet(run("shipped"))
    logs.orphan_lines(lines, containers).write.parquet(run("orphans"))
    return spark.read.parquet(run("orphans"))


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """What each container logs most: messages that differ only in ids and numbers."""
    return logs.message_patterns(_lines(spark, root), _containers(spark, root))
