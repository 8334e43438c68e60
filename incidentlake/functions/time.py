"""Time zone independent date expressions.

Dates are computed from epoch arithmetic, so the result is the UTC date
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_utc_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def ts_utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def daily_index_name(ts: Column | str, prefix: str = "logstash-") -> Column:
    """Destination named after the event's UTC date, e.g. ``logstash-2026.02.03``."""
    return F.concat(F.lit(prefix), F.date_format(ts_utc_date(ts), "yyyy.MM.dd"))
