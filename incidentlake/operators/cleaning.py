"""Cleaning the flat alert export.

The order matters: exact repeats are removed on all 27 raw columns first (an
alert seen again with new thumbs-up counts twice), validity is tested on the
raw text, and only then are labels normalised and times parsed.  Catalyst
moves the validity filter below the de-duplication, so invalid rows are
dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.text import is_blank, normalize_label, parse_millis, texts_digest, trim_text
from incidentlake.schemas import KEY_FIELDS, RAW_FIELDS


def distinct_alerts(raw: DataFrame, fields: list[str] = RAW_FIELDS) -> DataFrame:
    """One row per distinct combination of the 27 raw columns (nulls equal), with the columns ``fields``.

    Columns that aren't asked for are compared by a digest of their texts, so
    that long descriptions need not travel to where equal rows meet.
    """
    others = [f for f in RAW_FIELDS if f not in fields]
    if not others:
        return raw.select(*fields).distinct()
    return raw.select(*fields, texts_digest(*others).alias("_others")).distinct().select(*fields)


def valid_alerts(df: DataFrame) -> DataFrame:
    """Rows whose uuid, type, city, street and pubMillis are all non-blank."""
    cond = None
    for f in KEY_FIELDS:
        ok = ~is_blank(f)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def normalize_alerts(df: DataFrame) -> DataFrame:
    """Project to the five clean columns.

    ``uuid`` stays as it is; type, city and street are trimmed and
    upper-cased; ``pubMillis`` becomes the long ``timestamp``.
    """
    return df.select(
        F.col("uuid"),
        normalize_label("type").alias("type"),
        normalize_label("city").alias("city"),
        normalize_label("street").alias("street"),
        parse_millis("pubMillis").alias("timestamp"),
    )


def clean_alerts(raw: DataFrame) -> DataFrame:
    """De-duplicate, validate and normalise a flat alert export."""
    return raw.transform(distinct_alerts, KEY_FIELDS).transform(valid_alerts).transform(normalize_alerts)


def invalid_alerts(raw: DataFrame) -> DataFrame:
    """Distinct rows that fail validation, with the first failing field."""
    return invalid_alerts_tagged(raw).filter(F.col("reason").isNotNull())


def invalid_alerts_tagged(raw: DataFrame) -> DataFrame:
    """Distinct rows with ``reason`` and ``kind`` (both null for valid rows).

    ``reason`` names the first of uuid, type, city, street, pubMillis that is
    null or blank, and ``kind`` says which.  A pubMillis that is present but
    not a number is valid.
    """
    distinct = distinct_alerts(raw)
    reason = None
    kind = None
    for f in reversed(KEY_FIELDS):
        c = F.col(f)
        failing = c.isNull() | (trim_text(c) == F.lit(""))
        reason = F.when(failing, F.lit(f)) if reason is None else F.when(failing, F.lit(f)).otherwise(reason)
        this_kind = F.when(c.isNull(), F.lit("null")).otherwise(F.lit("blank"))
        kind = F.when(failing, this_kind) if kind is None else F.when(failing, this_kind).otherwise(kind)
    return distinct.withColumn("reason", reason).withColumn("kind", kind)
