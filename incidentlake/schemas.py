"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 raw alert fields of the flat export, in their declared order.
RAW_FIELDS = [
    "uuid", "type", "city", "street", "speed", "reliability", "confidence",
    "country", "reportRating", "pubMillis", "additionalInfo", "fromNodeId", "id",
    "inscale", "magvar", "nComments", "nThumbsUp", "nearBy", "provider",
    "providerId", "reportBy", "reportByMunicipalityUser", "reportDescription",
    "reportMood", "roadType", "subtype", "toNodeId",
]

# Fields that must be present and non-blank for an alert to be kept, in the
# order in which validation reports the first failure.
KEY_FIELDS = ["uuid", "type", "city", "street", "pubMillis"]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

CLEAN_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("street", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
])

FEED_POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType(), True),
    T.StructField("box_id", T.IntegerType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("polled_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

ALERT_DOCS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType(), True),
    T.StructField("_seq", T.LongType(), True),
    T.StructField("doc", T.StringType(), True),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("ms", T.LongType(), True),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("container_id", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
])

# Report name -> its columns, in output order (group columns first).
REPORT_COLUMNS = {
    "analysis_by_city": ["city", "total_incidents"],
    "analysis_by_type": ["type", "total_incidents"],
    "analysis_by_type_city": ["type", "city", "total_incidents"],
    "analysis_by_street_city": ["street", "city", "total_incidents"],
    "analysis_by_day": ["day_epoch", "total_incidents"],
}

# Short report labels used in the combined report table.
REPORT_LABELS = {
    "by_city": "analysis_by_city",
    "by_type": "analysis_by_type",
    "by_type_city": "analysis_by_type_city",
    "by_street_city": "analysis_by_street_city",
    "by_day": "analysis_by_day",
}
