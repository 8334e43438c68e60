"""The golden alert rows and the report laws."""

import pytest
from pyspark.sql import functions as F

from incidentlake.operators import cleaning, reports
from incidentlake.schemas import RAW_FIELDS

# Made-up alerts: columns uuid, type, city, street, pubMillis, nThumbsUp.
GOLDEN = [
    ["a1", "jam", "Santiago", "Alameda", "1700000000000", "0"],
    ["a1", "jam", "Santiago", "Alameda", "1700000000000", "0"],
    ["a1", "jam", "Santiago", "Alameda", "1700000000000", "1"],
    [" a2", " Jam ", "\tsantiago", "alameda ", "1700006399999", "0"],
    ["a3", "hazard", "Ñuñoa", "Irarrázaval", "1700006400000", "0"],
    ["a4", "hazard", "Nunoa", "Av. Grecia, Norte", "1700006400001", "0"],
    ["a5", "police", "Santiago", "Alameda", "n/a", "0"],
    [None, "jam", "Santiago", "Alameda", "1700000000000", "0"],
    ["a6", "", "Santiago", "Alameda", "1700000000000", "0"],
    ["a7", "jam", None, "Alameda", "1700000000000", "0"],
    ["a8", "jam", "Santiago", "\t", "1700000000000", "0"],
    ["a9", "jam", "Santiago", "Alameda", "", "0"],
]


def _raw(spark, rows):
    cols = ["uuid", "type", "city", "street", "pubMillis", "nThumbsUp"]
    full = [{f: dict(zip(cols, r)).get(f) for f in RAW_FIELDS} for r in rows]
    return spark.createDataFrame([tuple(d[f] for f in RAW_FIELDS) for d in full],
                                 ", ".join(f"{f} string" for f in RAW_FIELDS))


@pytest.fixture()
def clean(spark):
    return cleaning.clean_alerts(_raw(spark, GOLDEN))


def _set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_row_counts(spark, clean):
    raw = _raw(spark, GOLDEN)
    assert cleaning.distinct_alerts(raw).count() == 11
    assert clean.count() == 6
    uuids = sorted(r.uuid for r in clean.collect())
    assert uuids == [" a2", "a1", "a1", "a3", "a4", "a5"]


def test_rows_that_differ_anywhere_count_apart(spark):
    """Nulls, empty texts and texts that only join to the same one are told apart; the alerts are made up."""
    others = [("a", "bc"), ("ab", "c"), ("a,b", "c"), ("a", "b,c"), ("", None), (None, ""), (None, None), ("", "")]
    raw = spark.createDataFrame(
        [("u", "jam", "X", "S", "1", *pair) for pair in others * 2],
        "uuid string, type string, city string, street string, pubMillis string, subtype string, toNodeId string")
    raw = raw.select(*[F.col(f) if f in raw.columns else F.lit(None).cast("string").alias(f) for f in RAW_FIELDS])
    assert cleaning.distinct_alerts(raw).count() == len(others)
    assert [tuple(r) for r in cleaning.clean_alerts(raw).collect()] == [("u", "JAM", "X", "S", 1)] * len(others)


def test_reports(clean):
    assert set(_set(reports.analysis_by_city(clean))) == {("SANTIAGO", 4), ("ÑUÑOA", 1), ("NUNOA", 1)}
    assert set(_set(reports.analysis_by_type(clean))) == {("JAM", 3), ("HAZARD", 2), ("POLICE", 1)}
    assert set(_set(reports.analysis_by_type_city(clean))) == {
        ("JAM", "SANTIAGO", 3), ("HAZARD", "ÑUÑOA", 1), ("HAZARD", "NUNOA", 1), ("POLICE", "SANTIAGO", 1)}
    assert set(_set(reports.analysis_by_street_city(clean))) == {
        ("ALAMEDA", "SANTIAGO", 4), ("IRARRÁZAVAL", "ÑUÑOA", 1), ("AV. GRECIA, NORTE", "NUNOA", 1)}
    day = {r[0]: r[1] for r in reports.analysis_by_day(clean).collect()}
    assert day == {19675: 3, 19676: 2, None: 0}


def test_type_city_span(clean):
    span = {(r.type, r.city): r for r in reports.type_city_span(clean).collect()}
    assert (span[("JAM", "SANTIAGO")].first_timestamp, span[("JAM", "SANTIAGO")].last_timestamp) == (
        1700000000000, 1700006399999)
    assert span[("POLICE", "SANTIAGO")].first_timestamp is None


def test_combined_reports_equal_single_reports(clean):
    table = reports.incident_reports(clean)
    by_city = _set(table.filter("report = 'by_city'").select("city", "total_incidents"))
    assert by_city == _set(reports.analysis_by_city(clean))
    by_day = _set(table.filter("report = 'by_day'").select("day_epoch", "total_incidents"))
    assert by_day == _set(reports.analysis_by_day(clean))


def test_invalid_rows_name_first_failing_field(spark):
    bad = {r.uuid: (r.reason, r.kind) for r in cleaning.invalid_alerts(_raw(spark, GOLDEN)).collect()}
    assert bad == {None: ("uuid", "null"), "a6": ("type", "blank"), "a7": ("city", "null"),
                   "a8": ("street", "blank"), "a9": ("pubMillis", "blank")}


def test_doubling_the_input_changes_nothing(spark, clean):
    doubled = cleaning.clean_alerts(_raw(spark, GOLDEN + GOLDEN))
    assert _set(reports.incident_reports(doubled)) == _set(reports.incident_reports(clean))


def test_first_four_reports_sum_to_clean_rows(clean):
    n = clean.count()
    table = reports.incident_reports(clean)
    for name in ("by_city", "by_type", "by_type_city", "by_street_city"):
        assert table.filter(f"report = '{name}'").agg({"total_incidents": "sum"}).first()[0] == n
