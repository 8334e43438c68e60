"""Shipping container log lines as a stream, routed to daily indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from incidentlake.operators import logs


def ship_writer(lines_stream: DataFrame, containers: DataFrame, events_path: str) -> DataStreamWriter:
    """Enrich lines with static container metadata and write them by daily index.

    The metadata is joined to every micro-batch (a stream-static join), and
    broadcast where its size allows.
    """
    events = logs.shipped_events(lines_stream, containers)
    return (events.writeStream.format("parquet").outputMode("append")
            .partitionBy("index").option("path", events_path))
