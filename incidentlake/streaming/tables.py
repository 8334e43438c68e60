"""Streaming upserts into keyed tables: reports, the raw index, current alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from incidentlake.operators import cleaning, documents, reports
from incidentlake.operators.publish import raw_documents
from incidentlake.schemas import RAW_FIELDS
from incidentlake.sources.keyed_table import KeyedTable

REPORT_KEYS = ["report", "type", "city", "street", "day_epoch"]

# Fold the table's versions into a base every this many micro-batches, so
# reads merge a bounded number of versions.
COMPACT_EVERY = 100


def upsert_each_batch(table: KeyedTable, prepare=None, compact_every: int = COMPACT_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        table.upsert(rows, version=batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch_id)
    return write


def report_writer(raw_stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep the five reports current as raw rows arrive.

    Exact repeats are dropped across micro-batches by the streaming
    de-duplication state; the grouped counts live in aggregation state and
    every micro-batch upserts the groups it changed.
    """
    distinct = raw_stream.select(*RAW_FIELDS).dropDuplicates(RAW_FIELDS)
    clean = cleaning.normalize_alerts(cleaning.valid_alerts(distinct))
    return (reports.incident_reports(clean).writeStream.outputMode("update")
            .foreachBatch(upsert_each_batch(table)))


def publish_writer(docs_stream: DataFrame, index: KeyedTable) -> DataStreamWriter:
    """Upsert each micro-batch of documents into the index under their store id."""
    return (docs_stream.writeStream.outputMode("append")
            .foreachBatch(upsert_each_batch(index, raw_documents)))


def current_writer(docs_stream: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep one current row per trimmed uuid; the largest _seq wins."""
    keyed = docs_stream.select(documents.string_uuid_key("doc").alias("uuid"), "_id", "_seq", "doc")
    keyed = keyed.filter(F.col("uuid").isNotNull() & (F.col("uuid") != F.lit("")))
    latest = keyed.groupBy("uuid").agg(
        F.max_by(F.struct("_id", "_seq", "doc"), "_seq").alias("w"),
        F.count(F.lit(1)).alias("versions"))
    rows = latest.select("uuid", "w._id", "w._seq", "w.doc", "versions")
    return rows.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table))
