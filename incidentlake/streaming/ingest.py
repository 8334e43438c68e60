"""Streaming ingest of feed responses into the document store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from incidentlake.operators import feed
from incidentlake.sources.document_store import poll_document_id


def ingest_documents(polls: DataFrame, first: int = 0) -> DataFrame:
    """Store rows for the alerts of usable polls, without comments.

    ``_seq`` follows the order in which the polls are read, from ``first`` on;
    it has gaps where one task's polls end.
    """
    docs = feed.alert_documents(feed.usable_responses(polls))
    return docs.select(
        poll_document_id().alias("_id"),
        (F.monotonically_increasing_id() + F.lit(first)).alias("_seq"),
        "doc", "poll_id", "pos")


def ingest_writer(polls_stream: DataFrame, store_path: str) -> DataStreamWriter:
    """Append each micro-batch's documents to the store, exactly once.

    Every micro-batch has a folder of its own, so one that broke off is written
    anew.  ``_seq`` continues from the micro-batches before.
    """
    free = {0: 0}  # the first unused _seq by micro-batch; read from the store after a restart

    def after(spark: SparkSession, batches: Column) -> int:
        rows = spark.read.schema("_seq long, batch long").parquet(store_path).where(batches)
        return rows.agg(F.coalesce(F.max("_seq") + 1, F.lit(0))).first()[0]

    def append(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        first = free.pop(number) if number in free else after(spark, F.col("batch") < number)
        ingest_documents(batch, first).write.mode("overwrite").parquet(f"{store_path}/batch={number}")
        free[number + 1] = max(first, after(spark, F.col("batch") == number))

    return polls_stream.writeStream.foreachBatch(append)
