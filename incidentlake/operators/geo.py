"""Matching alert locations to bounding boxes.

Boxes are few (the polled regions), so the match is a broadcast join with a
range condition.  The box table's size is checked first; above the limit the
match becomes an equi-join on latitude grid cells, which scales with both
sides instead of copying the boxes to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.json import json_text_fields, location_xy
from incidentlake.functions.text import is_blank, normalize_label, parse_millis, trim_text

BROADCAST_BOX_LIMIT = 10_000
GRID_DEGREES = 0.1


def located_documents(docs: DataFrame) -> DataFrame:
    """Documents with ``lat`` (location.y) and ``lon`` (location.x) as doubles."""
    loc = location_xy("doc")
    return docs.withColumn("lat", loc.getField("y")).withColumn("lon", loc.getField("x"))


def _inside(lat: str = "lat", lon: str = "lon") -> F.Column:
    return (F.col(lat).between(F.col("bottom"), F.col("top"))
            & F.col(lon).between(F.col("left"), F.col("right")))


def _box_columns(boxes: DataFrame) -> DataFrame:
    return boxes.select("box_id", "top", "bottom", "left", "right")


def match_boxes(located: DataFrame, boxes: DataFrame, how: str = "inner",
                lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Join located rows with every box containing them (edges inclusive).

    ``lat`` and ``lon`` name the coordinate columns.  ``how`` may be
    ``inner`` (one row per containing box), ``left_semi`` (rows inside any
    box) or ``left_anti`` (rows inside none).
    """
    boxes = _box_columns(boxes)
    if how != "left_anti":
        # Rows without coordinates match no box; only the anti join keeps them.
        located = located.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    if boxes.count() <= BROADCAST_BOX_LIMIT:
        return located.join(F.broadcast(boxes), _inside(lat, lon), how)
    cell = F.floor(F.col(lat) / F.lit(GRID_DEGREES)).cast("long")
    cells = boxes.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("bottom") / F.lit(GRID_DEGREES)).cast("long"),
        F.floor(F.col("top") / F.lit(GRID_DEGREES)).cast("long"))))
    keyed = located.withColumn("_cell", cell)
    matched = keyed.join(cells, (keyed["_cell"] == cells["_cell"]) & _inside(lat, lon), how)
    return matched.drop("_cell")


def alerts_in_boxes(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """One row per (document, containing box): _id, box_id, lat, lon."""
    return match_boxes(located_documents(docs), boxes).select("_id", "box_id", "lat", "lon")


def alerts_in_any_box(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Documents inside at least one box, once each: _id, doc."""
    return match_boxes(located_documents(docs), boxes, "left_semi").select("_id", "doc")


def alerts_outside_boxes(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Documents with no usable location, or located in no box."""
    located = located_documents(docs).select("_id", "lat", "lon")
    unmatched = match_boxes(located, boxes, "left_anti")
    reason = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_location"))
              .otherwise(F.lit("outside")))
    return unmatched.withColumn("reason", reason)


def box_type_counts(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Documents per (box, normalised type); blank types and types that are no text count under null."""
    kind = F.from_json("doc", "type variant").getField("type")
    typed = located_documents(docs).withColumn(
        "_t", F.when(F.schema_of_variant(kind) == "STRING", kind.cast("string")))
    typed = typed.withColumn("type", F.when(is_blank("_t"), F.lit(None).cast("string"))
                             .otherwise(normalize_label("_t")))
    matched = match_boxes(typed.select("_id", "lat", "lon", "type"), boxes)
    return matched.groupBy("box_id", "type").agg(F.count(F.lit(1)).alias("alerts"))


def box_hourly_incidents(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Documents and distinct alerts per (box, UTC hour of the publish time).

    The publish time is the document's ``pubMillis`` read like the flat
    export's (whole number, decimals truncated, other text dropped); the
    alert key is the trimmed ``uuid`` text.  Documents without a numeric
    location or a publish time are left out.
    """
    fields = json_text_fields("doc", ["pubMillis", "uuid"])
    typed = (located_documents(docs)
             .withColumn("_ms", parse_millis(fields.getField("pubMillis")))
             .withColumn("_uuid", trim_text(fields.getField("uuid")))
             .filter(F.col("_ms").isNotNull()))
    hour_ms = F.floor(F.col("_ms") / F.lit(3_600_000)) * F.lit(3_600_000)
    typed = typed.withColumn("hour", F.timestamp_millis(hour_ms.cast("long")))
    matched = match_boxes(typed.select("_id", "lat", "lon", "hour", "_uuid"), boxes)
    return matched.groupBy("box_id", "hour").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(F.when(F.col("_uuid") != F.lit(""), F.col("_uuid"))).alias("alerts"))
