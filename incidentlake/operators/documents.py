"""Operators over stored alert documents (``_id``, ``_seq``, ``doc`` JSON text).

Documents keep their JSON text and are parsed where needed, with one parse
per document per operator.  A corrupt-record column tells invalid or
non-object text apart from an empty object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlake.functions.json import doc_keys, drop_top_level_key, numbers_as_text, numbers_restored
from incidentlake.functions.text import trim_text
from incidentlake.operators.ordering import global_ordinal
from incidentlake.schemas import RAW_FIELDS

_CORRUPT = "_corrupt_doc"


def parse_text_fields(doc: Column | str, fields: list[str]) -> Column:
    """Parse named top-level fields as text plus a corrupt-record marker.

    The struct's ``_corrupt_doc`` field holds the input when it is not a
    JSON object.  Read the others with ``text_field``.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields]
                          + [T.StructField(_CORRUPT, T.StringType(), True)])
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.from_json(numbers_as_text(c), schema, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})


def text_field(parsed: str, field: str) -> Column:
    """A parsed field: strings unchanged, other JSON values as their JSON text, digits kept."""
    return numbers_restored(F.col(parsed).getField(field))


def discover_fields(docs: DataFrame, exclude: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Every distinct top-level key over all documents, except ``exclude``.

    Only the distinct names leave the executors; partial aggregation keeps
    the shuffle to one row per key per task.
    """
    keys = docs.select(F.explode(doc_keys("doc")).alias("field"))
    return keys.filter(~F.col("field").isin(*exclude)).distinct()


def flatten_documents(docs: DataFrame, fields: list[str] | None = None,
                      keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """Project each JSON-object document onto ``fields`` as non-null text.

    Strings stay as they are; numbers, booleans, objects and arrays become
    JSON text; absent keys and JSON nulls become the empty string.  Documents
    that are not JSON objects are dropped.
    """
    fields = RAW_FIELDS if fields is None else fields
    parsed = docs.select(*keep, "doc", parse_text_fields("doc", fields).alias("_j"))
    # Blank text parses without an error but has no keys.
    valid = parsed.filter(doc_keys("doc").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull())
    return valid.select(*keep, *[F.coalesce(text_field("_j", f), F.lit("")).alias(f)
                                 for f in fields])


def drop_comments(docs: DataFrame, key: str = "comments") -> DataFrame:
    """Documents without their top-level ``comments`` key; non-objects dropped."""
    out = docs.select("_id", drop_top_level_key("doc", key).alias("doc"))
    return out.filter(F.col("doc").isNotNull())


PLACEHOLDER_FIELDS = ("uuid", "reportBy", "street")


def fill_placeholders(docs: DataFrame, fields: tuple[str, ...] = PLACEHOLDER_FIELDS) -> DataFrame:
    """Placeholder values ``sin-<field>-<ordinal>`` for absent keys.

    Documents are numbered by ``_seq`` from 0.  Present keys keep their value
    (JSON null stays null, numbers become JSON text); non-object documents
    get every placeholder.  Documents are parsed first, so only the narrow
    parsed columns are range-partitioned and numbered.
    """
    parsed = docs.select("_id", "_seq", doc_keys("doc").alias("_keys"),
                         parse_text_fields("doc", list(fields)).alias("_j"))
    numbered = global_ordinal(parsed, ["_seq", "_id"], name="ordinal")
    cols = []
    for f in fields:
        present = F.coalesce(F.array_contains("_keys", F.lit(f)), F.lit(False))
        placeholder = F.concat(F.lit(f"sin-{f}-"), F.col("ordinal").cast("string"))
        cols.append(F.when(present, text_field("_j", f)).otherwise(placeholder).alias(f))
    return numbered.select("_id", "ordinal", *cols)


def string_uuid_key(doc: Column | str) -> Column:
    """The document's ``uuid`` when it is a JSON string, trimmed; else null."""
    v = F.from_json(F.col(doc) if isinstance(doc, str) else doc, "uuid variant").getField("uuid")
    as_text = F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    return trim_text(as_text)


def current_alerts(docs: DataFrame) -> DataFrame:
    """One row per trimmed uuid: the latest-arriving document and its version count.

    ``max_by`` and ``count`` combine map-side, so one long-lived alert holding
    a large share of all documents still ships one partial row per task.
    """
    keyed = docs.select(string_uuid_key("doc").alias("uuid"), "_id", "_seq", "doc")
    keyed = keyed.filter(F.col("uuid").isNotNull() & (F.col("uuid") != F.lit("")))
    latest = keyed.groupBy("uuid").agg(
        F.max_by(F.struct("_id", "_seq", "doc"), "_seq").alias("w"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select("uuid", "w._id", "w._seq", "w.doc", "versions")


def has_enough(docs: DataFrame, minimum: int) -> DataFrame:
    """One row: document count, the minimum, and whether the count reaches it."""
    return docs.agg(F.count(F.lit(1)).alias("documents")).select(
        "documents", F.lit(minimum).cast("long").alias("minimum"),
        (F.col("documents") >= F.lit(minimum)).alias("enough"))


def with_document_line(docs: DataFrame) -> DataFrame:
    """Add ``line``: the document with ``_id`` set to the store id, nulls kept."""
    m = F.map_filter(F.from_json("doc", "map<string,variant>"), lambda k, v: k != F.lit("_id"))
    id_entry = F.create_map(F.lit("_id"), F.col("_id").cast("variant"))
    return docs.withColumn("line", F.to_json(F.map_concat(id_entry, m)))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of batches whose columns differ; missing columns become null.

    Repeats are kept: two batches holding the same alert give two rows.
    """
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
