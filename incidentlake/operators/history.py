"""How alerts change over time, and which of them report one road incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.json import json_text_fields
from incidentlake.functions.text import trim_text, upper_text
from incidentlake.operators.documents import string_uuid_key
from incidentlake.operators.ordering import global_ordinal, with_neighbour

LABELS = ("type", "city", "street")
STATE_FIELDS = [*LABELS, "subtype", "reliability", "nThumbsUp"]


def alert_versions(docs: DataFrame) -> DataFrame:
    """One row per unbroken run of documents of an alert that show the same state.

    Documents without a text ``uuid`` are left out; absent, null and blank
    values are the same.  ``to_seq`` is where the next version begins, null
    for the current one.  Runs are found between neighbours in (uuid, _seq)
    order, so an alert stored very often is spread over many tasks.
    """
    parsed = docs.select("_seq", string_uuid_key("doc").alias("uuid"),
                         json_text_fields("doc", STATE_FIELDS).alias("_j")).filter("uuid <> ''")

    def value(field: str) -> F.Column:
        text = trim_text(F.col("_j").getField(field))
        return F.nullif(upper_text(text) if field in LABELS else text, F.lit("")).alias(field)

    rows = global_ordinal(parsed.select("uuid", "_seq", F.struct(*map(value, STATE_FIELDS)).alias("state")),
                          ["uuid", "_seq"], name="_row")
    compared = with_neighbour(rows, "_row", ["uuid", "state"], "_before")
    same = F.col("uuid").eqNullSafe(F.col("_before.uuid")) & F.col("state").eqNullSafe(F.col("_before.state"))
    starts = global_ordinal(compared.filter(~same).drop("_before"), ["_row"], name="_start")
    spans = with_neighbour(starts, "_start", ["uuid", "_seq", "_row"], "_next", step=1)
    first = starts.groupBy("uuid").agg(F.min("_start").alias("_first"))
    total = rows.agg(F.count("*").alias("_total"))
    return spans.join(first, "uuid").join(F.broadcast(total)).select(
        "uuid", (F.col("_start") - F.col("_first") + 1).alias("version"),
        F.col("_seq").alias("from_seq"),
        F.when(F.col("_next.uuid") == F.col("uuid"), F.col("_next._seq")).alias("to_seq"),
        (F.coalesce("_next._row", "_total") - F.col("_row")).alias("documents"), "state.*")


def incident_episodes(clean: DataFrame, gap_ms: int = 3_600_000) -> DataFrame:
    """Merge cleaned alerts of one type and street that follow within ``gap_ms``.

    Alerts in one time cell of that width always belong together.  So each
    street is first reduced to a row per cell, and only these are chained.
    Each alert is reduced to a row per cell too, which then learns its episode.
    Rows without a timestamp are left out.
    """
    place = ["type", "city", "street"]
    timed = clean.filter("timestamp is not null").withColumn("_cell", F.floor(F.col("timestamp") / F.lit(gap_ms)))
    cells = timed.groupBy(*place, "_cell").agg(F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"))
    order = Window.partitionBy(*place).orderBy("_cell")
    opens = F.coalesce(F.col("_from") - F.lag("_to").over(order) > gap_ms, F.lit(True))
    chained = (cells.withColumn("_opened", F.when(opens, F.col("_from")))
               .select(*place, "_cell", F.last("_opened", ignorenulls=True).over(order).alias("started_ms")))
    alerts = timed.groupBy(*place, "_cell", "uuid").agg(F.max("timestamp").alias("_to"), F.count("*").alias("_rows"))
    return alerts.join(chained, [*place, "_cell"]).groupBy(*place, "started_ms").agg(
        F.max("_to").alias("ended_ms"), F.count_distinct("uuid").alias("alerts"), F.sum("_rows").alias("rows"))


def reconcile_copies(**ids: DataFrame) -> DataFrame:
    """Rows per alert id in each named copy, and the copies that lack it.

    Each DataFrame has one column of ids, which are trimmed; blank and null
    ones are left out.
    """
    both = None
    for name, copy in ids.items():
        rows = copy.toDF("uuid").select(trim_text("uuid").alias("uuid"), F.lit(name).alias("_copy"))
        both = rows if both is None else both.union(rows)
    counted = both.filter("uuid <> ''").groupBy("uuid").agg(
        *[F.count_if(F.col("_copy") == F.lit(name)).alias(name) for name in ids])
    absent = F.array(*[F.when(F.col(name) == 0, F.lit(name)) for name in ids])
    return counted.withColumn("missing", F.array_compact(absent))
