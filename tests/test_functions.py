"""Column functions on hand-made values."""

import datetime

from pyspark.sql import functions as F

from incidentlake.functions.text import epoch_day, is_blank, normalize_label, parse_millis, trim_text
from incidentlake.functions.time import daily_index_name, ms_utc_date


def test_trim_strips_controls_and_spaces(spark):
    df = spark.createDataFrame([("\t x y \n\x00",), ("  ",), (None,)], "s string")
    got = [tuple(r) for r in df.select(trim_text("s"), is_blank("s")).collect()]
    assert got == [("x y", False), ("", True), (None, True)]


def test_normalize_label_keeps_accents(spark):
    df = spark.createDataFrame([(" ñuñoa\t",), ("Nunoa",)], "s string")
    assert [r[0] for r in df.select(normalize_label("s")).collect()] == ["ÑUÑOA", "NUNOA"]


def test_parse_millis(spark):
    values = [" 1700000000000", "1700000000000.0", "12.7", "-12.7", "n/a", "", None, "+5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_millis("s")).collect()]
    assert got == [1700000000000, 1700000000000, 12, -12, None, None, None, 5]


def test_epoch_day_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-1,), (0,), (86_399_999,), (86_400_000,), (-86_400_001,), (None,)], "ms long")
    assert [r[0] for r in df.select(epoch_day("ms")).collect()] == [0, 0, 0, 1, -1, None]


def test_dates_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame([(1_770_000_000_000,)], "ms long").withColumn(
            "ts", F.timestamp_millis("ms"))
        row = df.select(ms_utc_date("ms"), daily_index_name("ts")).first()
        assert row[0] == datetime.date(2026, 2, 2)
        assert row[1] == "logstash-2026.02.02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
