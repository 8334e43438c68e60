"""Jobs over the flat alert export: cleaning, quarantine and incident reports.

Reference SQL stating each job's result lives beside this module in
``alert_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.config import RunFolder
from incidentlake.operators import cleaning, history, reports, spells
from incidentlake.operators.documents import string_uuid_key, union_batches
from incidentlake.operators.ordering import global_ordinal
from incidentlake.operators.publish import replace_indexes, report_documents, report_indexes
from incidentlake.operators.sampling import bernoulli_sample
from incidentlake.schemas import RAW_FIELDS, REPORT_COLUMNS, REPORT_LABELS
from incidentlake.sources.delimited import (
    content_fingerprint, read_clean_csv, read_csv_batch, read_delimited, read_raw_csv, write_csv_with_header,
    write_delimited,
)
from incidentlake.sources.tables import materialize, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_alerts").select(*RAW_FIELDS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_alerts(_raw(spark, root))


def clean_alert_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean the flat export and write the records as headerless CSV."""
    run = RunFolder(spark, "clean_alert_records")
    clean = materialize(_clean(spark, root), run("cleaned_records_parquet"))
    write_delimited(clean, run("cleaned_records"))
    return clean


def distinct_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeat rows over all 27 raw columns, kept once."""
    return cleaning.distinct_alerts(_raw(spark, root))


def invalid_alert_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split distinct rows into clean records and quarantined invalid rows.

    The distinct rows are tagged and written once; the clean records and the
    quarantine are then two cheap reads of that table, each written to its
    own folder.
    """
    run = RunFolder(spark, "invalid_alert_quarantine")
    tagged = materialize(
        cleaning.invalid_alerts_tagged(_raw(spark, root)), run("distinct_tagged"))
    clean = cleaning.normalize_alerts(tagged.filter(F.col("reason").isNull()))
    write_delimited(clean, run("cleaned_records"))
    quarantined = tagged.filter(F.col("reason").isNotNull())
    quarantined.write.parquet(run("quarantine"))
    return tagged.sparkSession.read.parquet(run("quarantine"))


def _single_report(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    run = RunFolder(spark, name)
    report = materialize(build(_clean(spark, root)), run(f"{name}_parquet"))
    write_delimited(report.select(*REPORT_COLUMNS[name]), run(name))
    return report


def analysis_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per city, written as headerless CSV."""
    return _single_report(spark, root, "analysis_by_city", reports.analysis_by_city)


def analysis_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per type, written as headerless CSV."""
    return _single_report(spark, root, "analysis_by_type", reports.analysis_by_type)


def analysis_by_type_city(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per (type, city), written as headerless CSV."""
    return _single_report(spark, root, "analysis_by_type_city", reports.analysis_by_type_city)


def analysis_by_street_city(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per (street, city), written as headerless CSV."""
    return _single_report(spark, root, "analysis_by_street_city", reports.analysis_by_street_city)


def analysis_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per UTC day (null day counted 0), written as headerless CSV."""
    return _single_report(spark, root, "analysis_by_day", reports.analysis_by_day)


def write_report_folders(report_table: DataFrame, run: RunFolder) -> None:
    """Write each report of a combined report table to its own CSV folder."""
    for label, name in REPORT_LABELS.items():
        one = report_table.filter(F.col("report") == F.lit(label)).select(*REPORT_COLUMNS[name])
        write_delimited(one, run(name))


def read_report_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The combined report table from the CSV folders that ``write_report_folders`` left in ``folder``."""
    numbers = ("day_epoch", "total_incidents")
    parts = [read_delimited(spark, f"{folder}/{name}", ", ".join(
        f"{c} {'long' if c in numbers else 'string'}" for c in REPORT_COLUMNS[name])).withColumn("report", F.lit(label))
        for label, name in REPORT_LABELS.items()]
    return union_batches(*parts)


def reports_from_batches(spark: SparkSession, batches: list[str], run: RunFolder) -> DataFrame:
    """The five reports over CSV export batches whose columns differ.

    Each batch is a CSV file or folder with its own header.  Batches are united
    by column name; rows equal in all raw columns count once, in however many
    batches they stand.  Null and empty values are the same.
    """
    raw = union_batches(*[read_csv_batch(spark, path, RAW_FIELDS) for path in batches])
    write_delimited(cleaning.clean_alerts(raw), run("cleaned_records"))
    table = materialize(reports.incident_reports(read_clean_csv(spark, run("cleaned_records"))), run("reports_parquet"))
    write_report_folders(table, run)
    return table


def build_reports(clean: DataFrame, run: RunFolder) -> DataFrame:
    """Write cleaned records and the five reports; return the report table."""
    clean = materialize(clean, run("cleaned_records_parquet"))
    write_delimited(clean, run("cleaned_records"))
    table = materialize(reports.incident_reports(clean), run("reports_parquet"))
    write_report_folders(table, run)
    return table


def incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five incident reports from one scan of the flat export."""
    return build_reports(_clean(spark, root), RunFolder(spark, "incident_reports"))


def type_city_span(spark: SparkSession, root: str) -> DataFrame:
    """Per (type, city): count, earliest and latest publish time."""
    return reports.type_city_span(_clean(spark, root))


def daily_type_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean incidents per (UTC day, type, city)."""
    return reports.daily_type_city_counts(_clean(spark, root))


def top_streets_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Top five streets per city by clean incidents."""
    return reports.top_streets_by_city(_clean(spark, root), 5)


def alert_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Per uuid: clean rows, first and last publish time, distinct types."""
    return reports.alert_sightings(_clean(spark, root))


def approx_distinct_alerts_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct uuids per city (HLL sketch)."""
    return reports.approx_distinct_alerts_by_city(_clean(spark, root))


def approx_top_streets(spark: SparkSession, root: str) -> DataFrame:
    """(street, city) pairs holding at least 1% of clean incidents.

    The pair counts are written once; the share threshold reads them back.
    """
    run = RunFolder(spark, "approx_top_streets")
    counts = materialize(reports.analysis_by_street_city(_clean(spark, root)), run("street_city_counts"))
    return reports.heavy_street_cities(counts, 0.01)


def number_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The street-and-city report numbered 0.. in (street, city) order."""
    report = reports.analysis_by_street_city(_clean(spark, root))
    return global_ordinal(report, ["street", "city"], name="ordinal").select(
        "street", "city", "total_incidents", "ordinal")


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Road incidents: alerts of one type on one street within an hour of each other."""
    clean = materialize(_clean(spark, root), RunFolder(spark, "incident_episodes")("cleaned_records"))
    return history.incident_episodes(clean)


def unusual_incident_spells(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the stretch of hours whose number of incidents stands out most from the usual."""
    hourly = materialize(spells.hourly_alerts(_clean(spark, root)),
                         RunFolder(spark, "unusual_incident_spells")("hourly_alerts"))
    return spells.unusual_spells(hourly)


def reconcile_alert_copies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per alert in the document store, the flat export and the search index."""
    return history.reconcile_copies(
        store=read_table(spark, root, "alert_docs").select(string_uuid_key("doc")),
        export=read_table(spark, root, "raw_alerts").select("uuid"),
        index=read_table(spark, root, "fallback_docs").select("id"))


SAMPLE_SEED = 20260202


def sample_alerts_fraction(spark: SparkSession, root: str, fraction: float = 0.01,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample of the flat export: each row kept with ``fraction``."""
    return bernoulli_sample(_raw(spark, root), fraction, seed)


def publish_report_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Index documents for the five reports, each index replaced whole.

    ``folder`` names the run folder of an earlier publication to replace.
    """
    run = RunFolder(spark, "publish_report_documents", exact=folder)
    docs = report_documents(reports.incident_reports(_clean(spark, root)))
    return replace_indexes(docs, report_indexes(spark, run("indexes"))).where("action <> 'deleted'").drop("action")


def verify_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat export as CSV with a header, read it back, compare.

    Rows and UTF-8 bytes of all non-null values are compared; quoting keeps
    commas, quotes, tabs and line breaks intact.
    """
    run = RunFolder(spark, "verify_load")
    source = _raw(spark, root)
    write_csv_with_header(source, run("copy_csv"))
    copy = read_raw_csv(spark, run("copy_csv"), header=True)
    sides = (source.withColumn("_side", F.lit("source"))
             .unionByName(copy.withColumn("_side", F.lit("copy"))))
    per_side = content_fingerprint(sides, RAW_FIELDS, by="_side")
    rows = {side: F.max(F.when(F.col("_side") == F.lit(side), F.col("rows"))) for side in ("source", "copy")}
    size = {side: F.max(F.when(F.col("_side") == F.lit(side), F.col("bytes"))) for side in ("source", "copy")}
    both = per_side.agg(
        F.coalesce(rows["source"], F.lit(0)).alias("source_rows"),
        F.coalesce(rows["copy"], F.lit(0)).alias("copy_rows"),
        F.coalesce(size["source"], F.lit(0)).alias("source_bytes"),
        F.coalesce(size["copy"], F.lit(0)).alias("copy_bytes"))
    return both.select(
        "source_rows", "copy_rows", "source_bytes", "copy_bytes",
        ((F.col("source_rows") == F.col("copy_rows"))
         & (F.col("source_bytes") == F.col("copy_bytes"))).alias("matches"))
