"""Stream sources and a helper that drives a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_files(spark: SparkSession, folder: str, pattern: str, schema,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream over the files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_table(spark: SparkSession, root: str, name: str, schema, **kwargs) -> DataFrame:
    """A stream over the table ``<root>/<name>.parquet``, a single file or a folder of part files.

    The path ends in a pattern that only the table matches: Spark streams from
    patterns and folders, but not from the path of a single file.
    """
    return stream_files(spark, f"{root.rstrip('/')}/{name}.parque[t]", "*.parquet", schema, **kwargs)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available, then stop; re-raises a query failure."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_text_lines(spark: SparkSession, folder: str, pattern: str = "*.log",
                      files_per_batch: int | None = None) -> DataFrame:
    """One event per line of the text files below ``folder`` whose names match ``pattern``.

    Only a line feed ends a line.  Each event carries the file's path, its
    modification time as ``ts``, and ``block``, the first byte of the piece of
    the file that was read by one task.  Files already seen are not re-read, so
    logs should be rotated into the folder rather than appended to in place.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # File paths are URIs; a plus sign in one means itself.
    path = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return reader.load(folder).select(
        F.col("value").alias("message"), path.alias("path"), F.col("_metadata.file_modification_time").alias("ts"),
        F.col("_metadata.file_block_start").alias("block"))
