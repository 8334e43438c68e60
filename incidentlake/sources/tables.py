"""Parquet tables: reading inputs and materialising results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlake.config import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    This computes the plan once, cuts its lineage (a lost executor re-reads
    the written files instead of recomputing the whole plan) and lets later
    steps reuse the result without a second computation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; an empty DataFrame writes no data files."""
    df.write.mode("append").parquet(path)
