"""Text and number expressions used when cleaning alerts.

All are native Spark expressions, so they run inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point from U+0000 to U+0020,
# i.e. the ASCII control characters and the space.  Plain ``trim`` only strips
# spaces and would leave tabs and line breaks behind.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming."""
    c = _col(c)
    return c.isNull() | (trim_text(c) == F.lit(""))


def upper_text(c: Column | str) -> Column:
    """Upper-case, keeping accents (``ñ`` becomes ``Ñ``)."""
    return F.upper(_col(c))


def normalize_label(c: Column | str) -> Column:
    """Trim and upper-case a label such as a type, city or street."""
    return upper_text(trim_text(c))


def parse_millis(c: Column | str) -> Column:
    """Read text as a whole number of milliseconds.

    Only digits with an optional sign and decimal part count, with white space
    around them ignored.  Decimals are cut off, so large values stay exact;
    anything else (``n/a``, ``1e3``, empty text) gives null.
    """
    return F.regexp_extract(trim_text(c), r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1).try_cast("long")


def epoch_day(ms: Column | str) -> Column:
    """UTC day number of epoch milliseconds, dividing toward zero (-1 gives 0)."""
    ms = _col(ms)
    # Java-style remainder keeps the sign of the dividend, so subtracting it
    # leaves an exact multiple of a day rounded toward zero.
    return ((ms - ms % F.lit(MILLIS_PER_DAY)) / F.lit(MILLIS_PER_DAY)).cast("long")


def texts_digest(*columns: str) -> Column:
    """SHA-256 over several text columns, equal for two rows only if all their texts are.

    Lengths come first, so no text can pass for the end of another.  Null, with
    length -1, differs from empty text.
    """
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split a delimited line on every separator, keeping empty fields."""
    return F.split(_col(line), _escape_regex(separator), -1)


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in text)
