"""JSON helpers for documents whose keys vary from row to row.

Documents stay JSON text and are parsed on demand: a Spark struct cannot tell
an absent key from an explicit null, which several operators need, while
``json_object_keys`` and a ``map<string, variant>`` view can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def doc_keys(doc: Column | str) -> Column:
    """Top-level keys of a JSON object; null when the text is not an object."""
    return F.json_object_keys(_col(doc))


def doc_as_map(doc: Column | str) -> Column:
    """A JSON object as ``map<string, variant>``; keeps every value's JSON type."""
    return F.from_json(_col(doc), "map<string,variant>")


def drop_top_level_key(doc: Column | str, key: str) -> Column:
    """JSON text of an object without one top-level key; null for non-objects."""
    return F.to_json(F.map_filter(doc_as_map(doc), lambda k, v: k != F.lit(key)))


# Marks text that was a bare number; no valid text contains this code point.
_NUMBER = "\ufdd0"
_BEFORE_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_JSON_NUMBER = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?![\w.+-])"


def numbers_as_text(doc: Column | str) -> Column:
    """JSON text whose numbers became marked strings, so that parsing keeps their every digit."""
    return F.regexp_replace(_col(doc), f"(?s){_BEFORE_NUMBER}{_JSON_NUMBER}", f'$1"{_NUMBER}$2"')


def numbers_restored(value: Column) -> Column:
    """A value parsed from ``numbers_as_text``, with its own and all inner numbers as they were."""
    return F.regexp_replace(value, f'^{_NUMBER}|"{_NUMBER}([^"]*+)"', "$1")


def json_text_fields(doc: Column | str, fields: list[str]) -> Column:
    """Parse named top-level fields as text.

    Strings come back unchanged; numbers, booleans, objects and arrays come
    back as their JSON text; absent keys and JSON nulls come back null.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    return F.from_json(_col(doc), schema)


def location_xy(doc: Column | str) -> Column:
    """``location.x`` (longitude) and ``location.y`` (latitude) as doubles.

    Only JSON numbers parse; strings (also "NaN"), booleans and absent values
    give null.
    """
    location = F.from_json(_col(doc), "location struct<x: double, y: double>").getField("location")

    def finite(name: str) -> Column:
        value = location.getField(name)
        return F.when(F.abs(value) < F.lit(float("inf")), value).alias(name)

    return F.struct(finite("x"), finite("y"))


def alerts_array(body: Column | str) -> Column:
    """Elements of a response body's top-level ``alerts`` array, as variants.

    Null for a null body, invalid JSON, a non-object body or a missing,
    null or non-array ``alerts`` key.
    """
    return F.from_json(_col(body), "alerts array<variant>").getField("alerts")
