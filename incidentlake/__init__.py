"""Incident analytics for road-alert feeds on Apache Spark.

The package turns stored feed responses, alert documents, flat alert exports,
cache logs, container logs and saved map pages into cleaned tables and reports.
Everything is expressed with DataFrames so that Catalyst plans the work:

- ``functions``: column expressions (trimming, time parsing, JSON helpers).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, reports,
  documents, feed, boxes, cache replay, ordering, logs, pages, publishing).
- ``sources``: table readers and sinks (CSV, JSON lines, keyed tables).
- ``streaming``: Structured Streaming jobs over the same operators.
- ``plans``: ready-to-run jobs taking ``(spark, root)``, where ``root`` is the
  folder that holds the input tables as ``<name>.parquet``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
