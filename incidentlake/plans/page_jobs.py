"""Jobs over saved live-map pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlake.operators import pages
from incidentlake.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "map_pages")


def count_page_alert_icons(spark: SparkSession, root: str) -> DataFrame:
    """Alert icons on each page."""
    return pages.count_alert_icons(_pages(spark, root))


def extract_geocoding_labels(spark: SparkSession, root: str) -> DataFrame:
    """The reverse-geocoding label of each page that shows one."""
    return pages.geocoding_labels(_pages(spark, root))


def extract_page_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Complete alert popups on each page."""
    return pages.page_alerts(_pages(spark, root))
