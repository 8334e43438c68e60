"""Reading document dumps into the (_id, _seq, doc) store layout."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.sources.document_store import DocumentStore
from incidentlake.sources.text_lines import count_lines, read_lines


def place_id(path: str, position: str) -> Column:
    """A 24-digit id from a document's place, so equal documents differ and a second reading repeats it."""
    return F.substring(F.sha2(F.concat_ws(":", path, position).cast("binary"), 256), 1, 24)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One document per non-blank line of JSON-lines files.

    ``doc`` keeps each line's JSON text untouched (absent keys and explicit
    nulls stay distinguishable).  ``_id`` is the document's own ``_id`` text
    (or its ``$oid``) when present, else made from its file and line; ``_seq``
    follows the file and line order.
    """
    lines = count_lines(read_lines(spark, path), "_line").where(F.trim("line") != "")
    own_id = F.coalesce(F.get_json_object("line", "$._id.$oid"), F.get_json_object("line", "$._id"))
    return lines.select(F.coalesce(own_id, place_id("path", "_line")).alias("_id"), F.col("_at").alias("_seq"),
                        F.col("line").alias("doc"))


def read_json_array_dump(spark: SparkSession, path: str) -> DataFrame:
    """Documents from files each holding one JSON array of objects.

    Each file is parsed whole into variants, so every document keeps its
    keys, explicit nulls and value types without schema inference.  A file is
    never split; ``read_indented_array`` splits large dumps.  ``_id`` is the
    document's own if it has one, else made from its file and position.
    """
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("path"))
    elements = files.select("path", F.posexplode(F.from_json("value", "array<variant>")).alias("_pos", "v"))
    own_id = F.coalesce(F.try_variant_get("v", "$._id.$oid", "string"),
                        F.try_variant_get("v", "$._id", "string"))
    return elements.select(F.coalesce(own_id, place_id("path", "_pos")).alias("_id"),
                           F.monotonically_increasing_id().alias("_seq"), F.to_json("v").alias("doc"))


def read_indented_array(spark: SparkSession, path: str, indent: int = 2) -> DataFrame:
    """Elements of a JSON array that was written with an indent, as pos, _id and doc.

    Many tasks read one file.  JSON text has no line breaks inside strings, so
    the layout alone tells where an element begins: on a line indented once
    that doesn't close anything.  ``doc`` keeps the element's text, digits
    included, without the line breaks and indents.  ``pos`` counts from 0 and
    ``_id`` is made from the file and ``pos``.
    """
    begins = F.col("line").rlike(f"^ {{{indent}}}[^ \\]}}]")
    lines = read_lines(spark, path).where(F.col("line").startswith(" " * indent)).select(
        "path", "block", begins.alias("begins"), F.btrim("line", F.lit(" \r")).alias("text"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Join the lines of each element, as far as they lie in one batch and one piece of a file."""
        for batch in batches:
            place = batch[["path", "block"]]
            first = (batch["begins"] | (place != place.shift()).any(axis=1)).to_numpy().nonzero()[0]
            text = batch["text"].tolist()
            yield batch.iloc[first].assign(text=["".join(text[a:b]) for a, b in zip(first, [*first[1:], len(text)])])

    parts = count_lines(lines.mapInPandas(gather, lines.schema), "_element", F.col("begins"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "_at", "text")))
    text = F.array_join(F.transform(ordered, lambda part: part["text"]), "")
    return (parts.groupBy("path", (F.col("_element") - 1).alias("pos")).agg(text.alias("text"))
            .select("pos", place_id("path", "pos").alias("_id"), F.regexp_replace("text", ",$", "").alias("doc")))


def import_dump(documents: DataFrame, store: DocumentStore) -> bool:
    """Append the ``documents`` (pos, _id, doc) of a dump that the store lacks; tells whether there were any."""
    known = store.read().select("_id")
    first = store.next_seq()
    return store.append(documents.join(known, "_id", "left_anti").select("_id", (F.col("pos") + first).alias("_seq"), "doc"))
