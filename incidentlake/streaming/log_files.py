"""Shipping log files as a stream: one event for each line, with its number."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.functions.time import daily_index_name
from incidentlake.operators.logs import attach_container_of_file
from incidentlake.sources.text_lines import count_lines
from incidentlake.streaming.runner import run_available, stream_text_lines


def ship_log_files(spark: SparkSession, folder: str, containers: DataFrame, run: RunFolder,
                   pattern: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """Ship every file below ``folder`` whose name matches ``pattern``, then stop.

    Events go to daily indexes by the UTC date of shipping, with the container
    that the file's name begins with.  ``path`` is the file's path below
    ``folder``.  Files should be complete when they appear, as log rotation
    leaves them.  Called again with the same ``run``, only new files are
    shipped; a micro-batch that broke off is written anew under its own number.

    Returns all events shipped so far.
    """
    root = unquote(urlparse(folder).path).rstrip("/")
    events = run("events")

    def ship(batch: DataFrame, number: int) -> None:
        shipped = attach_container_of_file(count_lines(batch, "line_no").drop("block", "_at"), containers)
        (shipped.withColumn("index", daily_index_name(F.current_timestamp(), "logstash-"))
         .write.mode("overwrite").partitionBy("index").parquet(f"{events}/batch={number}"))

    lines = stream_text_lines(spark, folder, pattern, files_per_batch)
    below = F.expr(f"substring(path, {len(root) + 1})")
    run_available(lines.withColumn("path", below).drop("ts").writeStream.foreachBatch(ship), run("checkpoint"))
    columns = "path string, message string, line_no long, container_id string, name string, image string, host string"
    return spark.read.schema(f"{columns}, batch int, index string").parquet(events).drop("batch")
