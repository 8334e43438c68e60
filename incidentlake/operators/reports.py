"""Incident count reports over cleaned alerts.

Every report is a grouped count with map-side partial aggregation, so a hot
city or type never funnels raw rows into one task: each task sends at most one
partial count per group to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.text import epoch_day


def with_day(clean: DataFrame) -> DataFrame:
    """Add ``day_epoch``, the UTC day number of ``timestamp``."""
    return clean.withColumn("day_epoch", epoch_day("timestamp"))


def count_incidents(clean: DataFrame, *keys: str) -> DataFrame:
    """Clean rows per group, as ``total_incidents``."""
    return clean.groupBy(*keys).agg(F.count("uuid").alias("total_incidents"))


def analysis_by_city(clean: DataFrame) -> DataFrame:
    return count_incidents(clean, "city")


def analysis_by_type(clean: DataFrame) -> DataFrame:
    return count_incidents(clean, "type")


def analysis_by_type_city(clean: DataFrame) -> DataFrame:
    return count_incidents(clean, "type", "city")


def analysis_by_street_city(clean: DataFrame) -> DataFrame:
    return count_incidents(clean, "street", "city")


def analysis_by_day(clean: DataFrame) -> DataFrame:
    """Clean rows per UTC day.

    The count skips null days, so rows without a timestamp form the single
    row ``(NULL, 0)``.
    """
    return (with_day(clean).groupBy("day_epoch")
            .agg(F.count("day_epoch").alias("total_incidents")))


# grouping_id() bit patterns over (type, city, street, day_epoch): a set bit
# marks a column that is not grouped.
_REPORT_BY_GROUPING_ID = {
    0b1011: "by_city",
    0b0111: "by_type",
    0b0011: "by_type_city",
    0b1001: "by_street_city",
    0b1110: "by_day",
}


def incident_reports(clean: DataFrame) -> DataFrame:
    """All five reports from one scan, as one table.

    Columns: report, type, city, street, day_epoch, total_incidents; columns
    outside a report's group are null.  Grouping sets expand each row once per
    report before the partial aggregation, so the clean data is read once.
    """
    grouped = with_day(clean).groupingSets(
        [["city"], ["type"], ["type", "city"], ["street", "city"], ["day_epoch"]],
        "type", "city", "street", "day_epoch",
    ).agg(
        F.count("uuid").alias("_rows"),
        F.count("day_epoch").alias("_days"),
        F.grouping_id().alias("_gid"),
    )
    report = None
    for gid, name in _REPORT_BY_GROUPING_ID.items():
        cond = F.col("_gid") == F.lit(gid)
        report = F.when(cond, F.lit(name)) if report is None else report.when(cond, F.lit(name))
    return grouped.select(
        report.alias("report"), "type", "city", "street", "day_epoch",
        F.when(F.col("_gid") == F.lit(0b1110), F.col("_days"))
        .otherwise(F.col("_rows")).alias("total_incidents"),
    )


def type_city_span(clean: DataFrame) -> DataFrame:
    """Per (type, city): count and earliest/latest non-null timestamp."""
    return clean.groupBy("type", "city").agg(
        F.count("uuid").alias("count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def daily_type_city_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per (UTC day, type, city); a null day is its own group."""
    return (with_day(clean).groupBy("day_epoch", "type", "city")
            .agg(F.count("uuid").alias("total_incidents")))


def top_streets_by_city(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` streets with the most clean rows in each city.

    Ranked by count descending, then street ascending.  Spark applies the
    rank limit per task before the window's shuffle (window group limit), so
    a city with very many streets ships only its local top ``n``.
    """
    counts = count_incidents(clean, "city", "street")
    w = Window.partitionBy("city").orderBy(F.col("total_incidents").desc(), F.col("street").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(n))
            .select("city", F.col("rank").cast("int").alias("rank"), "street", "total_incidents"))


def alert_sightings(clean: DataFrame) -> DataFrame:
    """Per emitted uuid: clean rows, first/last timestamp, distinct types."""
    return clean.groupBy("uuid").agg(
        F.count("uuid").alias("sightings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("type").alias("types"),
    )


def approx_distinct_alerts_by_city(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct uuids per city with an HLL sketch.

    With ``lg_config_k=14`` the relative standard error is about 0.8%, and
    small groups are counted exactly while the sketch is still in list mode.
    """
    return clean.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uuid", lg_config_k)).alias("alerts"))


def heavy_street_cities(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """(street, city) pairs holding at least ``share`` of all clean rows.

    ``counts`` is ``analysis_by_street_city``: its rows come from a map-side
    combined aggregation, so only per-task partial counts were shuffled.  The
    total is a scalar subquery summing the counts; pass materialised counts
    so the subquery reads them instead of recomputing the cleaning.
    """
    total = counts.select(F.sum("total_incidents")).scalar()
    return counts.filter(F.col("total_incidents") >= F.lit(share) * total)
