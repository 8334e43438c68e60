"""Jobs over the alert document store and the polled bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.operators import cleaning, documents, geo, history, poll_boxes, publish
from incidentlake.operators.ordering import first_rows, rows_at_offset
from incidentlake.operators.sampling import sample_with_replacement
from incidentlake.plans.alert_reports import build_reports
from incidentlake.schemas import RAW_FIELDS
from incidentlake.sources.delimited import write_csv_with_header
from incidentlake.sources.keyed_table import KeyedTable
from incidentlake.sources.tables import materialize, read_table

SAMPLE_SEED = 20260202


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_docs").select("_id", "_seq", "doc")


def _boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bounding_boxes")


def discover_fields(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-level keys of all documents, except the store id."""
    return documents.discover_fields(_docs(spark, root))


def flatten_alert_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents projected onto the 27 raw fields as non-null text."""
    return documents.flatten_documents(_docs(spark, root), RAW_FIELDS, keep=("_id",))


def drop_comments(spark: SparkSession, root: str) -> DataFrame:
    """Documents without their top-level ``comments`` key."""
    return documents.drop_comments(_docs(spark, root))


def fill_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder uuid, reportBy and street for absent keys, by arrival ordinal."""
    return documents.fill_placeholders(_docs(spark, root))


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Latest document per trimmed uuid, merged into a table keyed by uuid."""
    run = RunFolder(spark, "current_alerts")
    table = KeyedTable(spark, run("current_alerts"), ["uuid"])
    table.upsert(documents.current_alerts(_docs(spark, root)), version=0)
    return table.read()


def has_enough_alerts(spark: SparkSession, root: str, minimum: int = 60_000) -> DataFrame:
    """Document count and whether it reaches ``minimum``."""
    return documents.has_enough(_docs(spark, root), minimum)


def first_alerts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` documents in arrival order."""
    return first_rows(_docs(spark, root), "_seq", n)


def alert_at_offset(spark: SparkSession, root: str, k: int = 12_345, n: int = 1) -> DataFrame:
    """The document(s) after skipping ``k`` in arrival order."""
    return rows_at_offset(_docs(spark, root), "_seq", k, n)


def export_alerts_jsonl(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` documents as JSON lines with ``_id`` inside, nulls kept."""
    run = RunFolder(spark, "export_alerts_jsonl")
    first = documents.with_document_line(first_rows(_docs(spark, root), "_seq", n))
    out = materialize(first.select("_id", "_seq", "line"), run("exported_parquet"))
    out.select("line").write.text(run("alerts_jsonl"))
    return out


def export_field_order(fields: list[str]) -> list[str]:
    """Known raw fields in declared order, then any other keys sorted."""
    known = [f for f in RAW_FIELDS if f in fields]
    return known + sorted(f for f in fields if f not in RAW_FIELDS)


def export_alerts_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every document as CSV with a header over all top-level keys found.

    Only the distinct key names reach the driver.  Absent values are empty
    and nested values are JSON text.  The CSV is written in parallel as part
    files that each carry the header.
    """
    run = RunFolder(spark, "export_alerts_csv")
    docs = _docs(spark, root)
    names = [r.field for r in documents.discover_fields(docs).collect()]
    fields = export_field_order(names)
    if not fields:  # no documents, so neither columns nor a file
        return spark.createDataFrame([], "struct<>")
    flat = materialize(documents.flatten_documents(docs, fields, keep=()), run("flat_parquet"))
    write_csv_with_header(flat, run("alerts_csv"))
    return flat


def sample_alerts(spark: SparkSession, root: str, n: int = 10_000,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` uniform draws with replacement over all stored documents."""
    return sample_with_replacement(read_table(spark, root, "alert_docs"), n, seed).select("draw", "_id", "doc")


def alerts_in_boxes(spark: SparkSession, root: str) -> DataFrame:
    """(document, containing box) pairs with the document's coordinates."""
    return geo.alerts_in_boxes(_docs(spark, root), _boxes(spark, root))


def alerts_in_any_box(spark: SparkSession, root: str) -> DataFrame:
    """Documents located in at least one box."""
    return geo.alerts_in_any_box(_docs(spark, root), _boxes(spark, root))


def alerts_outside_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without a usable location or outside every box."""
    return geo.alerts_outside_boxes(_docs(spark, root), _boxes(spark, root))


def box_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per (box, normalised type)."""
    return geo.box_type_counts(_docs(spark, root), _boxes(spark, root))


def plan_poll_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Boxes to poll that don't overlap and hold at most a twentieth of the region's alerts each."""
    return poll_boxes.plan_boxes(_docs(spark, root), _boxes(spark, root))


def documents_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """Flatten documents by field name, clean them and build the five reports.

    Writes the flat export (CSV with header), the cleaned records and the
    five report folders.
    """
    run = RunFolder(spark, "documents_to_reports")
    flat = materialize(documents.flatten_documents(_docs(spark, root), RAW_FIELDS, keep=()),
                       run("flat_export_parquet"))
    write_csv_with_header(flat, run("flat_export"))
    return build_reports(cleaning.clean_alerts(flat), run)


def publish_raw_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every document to the ``raw_alerts`` index keyed by store id.

    The index starts empty unless ``folder`` names the run folder of an earlier
    publication.  That index is then updated: known ids are replaced, new ones
    added and all others kept.
    """
    run = RunFolder(spark, "publish_raw_alerts", exact=folder)
    index = KeyedTable(spark, run("index"), ["index", "id"])
    index.upsert(publish.raw_documents(_docs(spark, root)),
                 version=max(index.versions(), default=-1) + 1)
    return index.read()


def alert_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every successive state of each stored alert and the arrivals it held for."""
    return history.alert_versions(_docs(spark, root))


def publish_alerts_by_uuid(docs: DataFrame, index: KeyedTable) -> DataFrame:
    """Publish each alert's latest document into ``index`` (id, document), which may hold others.

    Returns the index after the run with the action taken per id: created,
    replaced or kept.
    """
    before = index.read().select("id", F.col("document").alias("_old"))
    new = documents.current_alerts(docs).select(F.col("uuid").alias("id"), F.col("doc").alias("document"))
    action = (F.when(F.col("_new").isNull(), "kept").when(F.col("_known").isNull(), "created")
              .otherwise("replaced"))
    outcome = (before.withColumn("_known", F.lit(True)).join(new.withColumn("_new", F.lit(True)), "id", "full")
               .select("id", F.coalesce("document", "_old").alias("document"), action.alias("action")))
    outcome = materialize(outcome, RunFolder(docs.sparkSession, "search_index_changes").path)
    index.upsert(outcome.filter("action <> 'kept'").select("id", "document"),
                 version=max(index.versions(), default=-1) + 1)
    return outcome


def box_hourly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Documents and distinct alerts per box and UTC publish hour."""
    return geo.box_hourly_incidents(_docs(spark, root), _boxes(spark, root))
