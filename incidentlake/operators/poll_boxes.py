"""Planning the boxes to poll: small where alerts are dense, large elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir
from incidentlake.functions.json import location_xy
from incidentlake.operators.documents import string_uuid_key

SIDES = ("bottom", "top", "left", "right")


def _quarter(box: Column, digit: Column) -> Column:
    """One quarter of a box: 0 south-west, 1 south-east, 2 north-west, 3 north-east."""
    y, x = (box["bottom"] + box["top"]) / 2, (box["left"] + box["right"]) / 2
    north, east = digit >= 2, digit % 2 == 1
    return F.struct(F.when(north, y).otherwise(box["bottom"]).alias("bottom"), F.when(north, box["top"]).otherwise(y).alias("top"),
                    F.when(east, x).otherwise(box["left"]).alias("left"), F.when(east, box["right"]).otherwise(x).alias("right"))


def _path(region: Column, depth: int) -> Column:
    """The quarters that hold the point (lat, lon), from the region down, one digit each."""
    def descend(state: Column, _: Column) -> Column:
        box = state["box"]
        digit = (2 * (F.col("lat") >= (box["bottom"] + box["top"]) / 2).cast("int")
                 + (F.col("lon") >= (box["left"] + box["right"]) / 2).cast("int"))
        return F.struct(_quarter(box, digit).alias("box"), F.concat(state["path"], digit.cast("string")).alias("path"))

    start = F.struct(region.alias("box"), F.lit("").alias("path"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), start, descend, lambda state: state["path"])


def last_places(docs: DataFrame) -> DataFrame:
    """lat and lon of each alert (trimmed uuid) in its latest document that has both."""
    placed = docs.select(string_uuid_key("doc").alias("uuid"), "_seq", location_xy("doc").alias("at"))
    return (placed.where("uuid <> '' and at.x is not null and at.y is not null").groupBy("uuid")
            .agg(F.max_by("at", "_seq").alias("at")).select(F.col("at.y").alias("lat"), F.col("at.x").alias("lon")))


def plan_boxes(docs: DataFrame, boxes: DataFrame, share: float = 0.05, depth: int = 12) -> DataFrame:
    """Divide the region around ``boxes`` until no box holds more than ``share`` of its alerts.

    A box is divided into four quarters, at most ``depth`` times.  Returns box
    (the quarters from the region down, one digit each), its sides and alerts;
    empty boxes are included.  Without boxes there is no region and no row.

    Alerts are counted once, in the smallest cells; all larger boxes are sums of
    these, and boxes that get divided are few by the limit itself.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    extent = boxes.agg(F.min("bottom"), F.max("top"), F.min("left"), F.max("right")).first()
    if None in extent:
        return docs.sparkSession.createDataFrame([], "box string, top double, bottom double, left double, right double, alerts long")
    region = F.struct(*[F.lit(value).alias(side) for value, side in zip(extent, SIDES, strict=True)])
    inside = F.col("lat").between(*extent[:2]) & F.col("lon").between(*extent[2:])
    cells = last_places(docs).where(inside).groupBy(_path(region, depth).alias("cell")).agg(F.count("*").alias("alerts"))
    counts = (cells.select("alerts", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"), "cell")
              .groupBy(F.expr("substring(cell, 1, depth)").alias("box")).agg(F.sum("alerts").alias("alerts")).checkpoint())
    total = counts.where("box = ''").select(F.col("alerts").alias("total"))  # one row, or none without alerts
    divided = (counts.join(F.broadcast(total), F.col("alerts") / F.col("total") > share)
               .where(F.length("box") < depth).select("box").checkpoint())
    quarters = divided.select(F.explode(F.array(*[F.concat("box", F.lit(digit)) for digit in "0123"])).alias("box"))
    whole = docs.sparkSession.createDataFrame([("",)], "box string")
    sides = F.aggregate(F.filter(F.split("box", ""), lambda digit: digit != ""), region,
                        lambda box, digit: _quarter(box, digit.cast("int")))
    return (whole.unionByName(quarters).join(divided, "box", "left_anti").join(counts, "box", "left")
            .select("box", sides.alias("at"), F.coalesce("alerts", F.lit(0)).alias("alerts"))
            .select("box", "at.top", "at.bottom", "at.left", "at.right", "alerts"))
