"""Positions of lines in text files that many tasks read at once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line as ``line``, with its file (``path``) and the piece of it that a task read (``block``).

    Only a line feed ends a line.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"))


def count_lines(lines: DataFrame, name: str, counted: Column | None = None) -> DataFrame:
    """Add ``name``, how many of the file's lines up to and with this one are ``counted`` (all by default).

    ``lines`` come straight from a text reader and carry ``path`` and ``block``,
    the first byte of the piece of the file that a task read.  Each task counts
    its lines as it reads them, holding none; a piece is then raised by the
    total of the pieces before it.
    """
    ensure_rdd_checkpoint_dir(lines.sparkSession)

    @F.pandas_udf("long")
    def running_total(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        total = 0
        for ones in batches:
            totals = ones.cumsum() + total
            total = int(totals.iloc[-1]) if len(totals) else total
            yield totals

    one = (F.lit(True) if counted is None else counted).cast("long")
    placed = (lines.withColumns({"_at": F.monotonically_increasing_id(), "_one": one})
              .withColumn("_upto", running_total("_one")).checkpoint())
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (placed.groupBy("path", "block").agg(F.sum("_one").alias("_one"), F.min(F.col("_upto") - F.col("_one")).alias("_first"))
              .select("path", "block", (F.coalesce(F.sum("_one").over(before), F.lit(0)) - F.col("_first")).alias("_before")))
    # One row for each piece of a file, which is as large as a task's input.
    return (placed.join(F.broadcast(pieces), ["path", "block"])
            .withColumn(name, F.col("_upto") + F.col("_before")).drop("_before", "_one", "_upto"))
