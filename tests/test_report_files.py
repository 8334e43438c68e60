"""Hand-worked cases for CSV batches, report indexes and shipped log files; all rows are made up."""

from __future__ import annotations

import pytest

from incidentlake.config import RunFolder
from incidentlake.operators import documents
from incidentlake.plans import alert_reports, document_jobs
from incidentlake.streaming.log_files import ship_log_files


def test_numbers_keep_their_text(spark):
    doc = ('{"a": 12345678901234567890.123, "b": 1.5e3, "c": [1.50, {"d": -0.10, "e": "2.0 \\\\\\" 3"}], "f": "7, 8", '
           '"g": true, "h": 0}')
    docs = spark.createDataFrame([(doc,), ('{"a": 01}',), ("{1: 2}",), ("5",), ('{"a": 1',)], "doc string")
    (row,) = documents.flatten_documents(docs, list("abcfghi"), keep=()).collect()
    assert tuple(row) == ("12345678901234567890.123", "1.5e3", '[1.50,{"d":-0.10,"e":"2.0 \\\\\\" 3"}]', "7, 8", "true", "0", "")


def test_an_empty_store_exports_no_columns(spark, scratch):
    spark.createDataFrame([], "_id string, _seq long, doc string").write.parquet(f"{scratch}/alert_docs.parquet")
    assert document_jobs.export_alerts_csv(spark, scratch).columns == []


def test_batches_with_their_own_headers(spark, scratch):
    files = {
        "a.csv": 'uuid,type,city,street,pubMillis\n1, jam ,Ávila,"Main, ""East""",86400000\n2,JAM,Rome,Via,x\n',
        "b.csv": 'extra,UUID,street,pubMillis,city,type,uuid\n0,9,"Main, ""East""",86400000,Ávila, jam ,1\n,,"Via\nSud",5,Rome,jam,3\n',
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text)
    paths = [f"{scratch}/{name}" for name in files]

    def reports(batches):
        table = alert_reports.reports_from_batches(spark, batches, RunFolder(spark, "test_batches"))
        return sorted((r.report, r.type, r.city, r.street, r.day_epoch, r.total_incidents) for r in table.collect()
                      if r.report in ("by_city", "by_street_city"))

    found = reports(paths)
    assert found == [("by_city", None, "ROME", None, None, 2), ("by_city", None, "ÁVILA", None, None, 1),
                     ("by_street_city", None, "ROME", "VIA", None, 1), ("by_street_city", None, "ROME", "VIA\nSUD", None, 1),
                     ("by_street_city", None, "ÁVILA", 'MAIN, "EAST"', None, 1)]
    assert reports([*reversed(paths), paths[0]]) == found


def test_report_folders_read_back(spark, scratch):
    rows = [("by_city", None, 'A, "B"\nC', None, None, 2), ("by_day", None, None, None, None, 0), ("by_day", None, None, None, 7, 2)]
    columns = "report string, type string, city string, street string, day_epoch long, total_incidents long"
    table = spark.createDataFrame(rows, columns)
    run = RunFolder(spark, "test_folders")
    alert_reports.write_report_folders(table, run)
    read = alert_reports.read_report_folders(spark, run.path).select(*table.columns)
    assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)


@pytest.fixture()
def small_pieces(spark):
    """Files are read in pieces of 64 bytes, so lines of one file come from many tasks."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_log_files_are_shipped_once_across_restarts(spark, tmp_path, small_pieces):
    folder, run = tmp_path / "logs", RunFolder(spark, "test_log_files")
    containers = spark.createDataFrame([("abcdefghijkl9", "late", None, "h"), ("abcdefghijkl1", "first", "i", "h")],
                                       "container_id string, name string, image string, host string")
    texts = {"/a+b c/abcdefghijkl-json.log": "".join(f"line {i}\r\n\n" for i in range(40)) + "\tno end é",
             "/other.log": "one\n  \n"}

    def ship():
        shipped = ship_log_files(spark, str(folder), containers, run, pattern="*.log")
        return sorted((r.path, r.line_no, r.message, r.name) for r in shipped.collect())

    expected = []
    for path, text in texts.items():
        (folder / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (folder / path[1:]).write_bytes(text.encode())
        lines = text.removesuffix("\n").split("\n")
        expected += [(path, i, m, "first" if "abc" in path else None) for i, m in enumerate(lines, 1)]
        assert ship() == sorted(expected)
    assert ship() == sorted(expected)
