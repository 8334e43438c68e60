"""CSV readers and writers keep values intact."""

import os


def test_json_lines_dump(spark, scratch):
    from incidentlake.sources.documents import read_json_lines

    path = os.path.join(scratch, "dump.jsonl")
    # A made-up dump with a blank line between documents.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"_id": {"$oid": "abc"}, "uuid": "a", "x": null}\n\n{"uuid": "b"}\n')
    rows = read_json_lines(spark, path).orderBy("_seq").collect()
    assert [r._id for r in rows][0] == "abc" and len(rows[1]._id) == 24
    assert rows[0].doc == '{"_id": {"$oid": "abc"}, "uuid": "a", "x": null}'


def test_split_fields_keeps_empty_fields(spark):
    from incidentlake.functions.text import split_fields

    df = spark.createDataFrame([("a,,b,",), ("x",)], "line string")
    assert [r[0] for r in df.select(split_fields("line")).collect()] == [["a", "", "b", ""], ["x"]]


def test_union_batches_keeps_repeats_and_fills_missing(spark):
    from incidentlake.operators.documents import union_batches

    a = spark.createDataFrame([("u1", "jam")], "uuid string, type string")
    b = spark.createDataFrame([("u1", "x")], "uuid string, street string")
    rows = sorted(map(tuple, union_batches(a, b, a).select("uuid", "type", "street").collect()), key=str)
    assert rows == sorted([("u1", "jam", None), ("u1", None, "x"), ("u1", "jam", None)], key=str)


def test_text_log_stream(spark, scratch):
    from incidentlake.streaming.runner import run_available, stream_text_lines

    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.log"), "w") as f:
        f.write("2026-02-02T00:00:00Z INFO one\n2026-02-02T00:00:01Z INFO two\n")
    with open(os.path.join(logs, "skip.txt"), "w") as f:
        f.write("not a log\n")
    out = os.path.join(scratch, "events")
    run_available(stream_text_lines(spark, logs).writeStream.format("parquet").option("path", out),
                  os.path.join(scratch, "cp"))
    rows = spark.read.parquet(out).collect()
    assert sorted(r.message for r in rows) == ["2026-02-02T00:00:00Z INFO one", "2026-02-02T00:00:01Z INFO two"]
    assert all(r.path.endswith("a.log") for r in rows)


def test_json_array_dump(spark, scratch):
    import json

    from incidentlake.sources.documents import read_json_array_dump

    path = os.path.join(scratch, "dump.json")
    # A made-up pretty-printed dump: one JSON array of alert objects.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"_id": {"$oid": "a1"}, "uuid": "u1", "type": "JAM"},
                   {"_id": "b2", "uuid": "u2", "location": {"x": -70.1, "y": -33.4}}], f, indent=2)
    rows = {r._id: json.loads(r.doc) for r in read_json_array_dump(spark, path).collect()}
    assert set(rows) == {"a1", "b2"}
    assert rows["a1"]["uuid"] == "u1" and rows["b2"]["location"] == {"x": -70.1, "y": -33.4}
