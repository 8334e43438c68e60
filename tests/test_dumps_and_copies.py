"""Hand-worked and plain-Python cases for dumps, table copies and planned boxes; all rows are made up."""

from __future__ import annotations

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from incidentlake.operators.compare import differing_rows
from incidentlake.operators.poll_boxes import plan_boxes
from incidentlake.sources.documents import  read_json_lines
from incidentlake.sources.text_lines import count_lines, read_lines
from tests.test_report_files import small_pieces


def test_lines_are_counted_where_they_are_read(spark, tmp_path, small_pieces):
    (tmp_path / "lines.txt").write_text("".join(f"line {i}\n" for i in range(100)))
    counted = count_lines(read_lines(spark, str(tmp_path / "lines.txt")), "number")
    rows = counted.select("line", "number", F.shiftright("_at", 33).alias("read_by"), F.spark_partition_id().alias("held_by")).collect()
    assert sorted((r.number, r.line) for r in rows) == [(i + 1, f"line {i}") for i in range(100)]
    assert len({r.read_by for r in rows}) > 5 and all(r.read_by == r.held_by for r in rows)


def test_equal_lines_get_their_own_repeatable_ids(spark, tmp_path):
    (tmp_path / "docs.jsonl").write_text('{"a": 1}\n{"a": 1}\n\n{"_id": "own"}\n')
    first, again = (sorted(r._id for r in read_json_lines(spark, str(tmp_path / "docs.jsonl")).collect()) for _ in range(2))
    assert first == again and len(set(first)) == 3 and "own" in first


def test_differing_rows_are_named(spark):
    draw = random.Random(1)
    rows = [(draw.choice(("a", "b", "", None)), draw.choice(("x", "y", None))) for _ in range(80)]
    copy = [*rows[3:], rows[50], ("", None), (None, "")]
    draw.shuffle(copy)
    frames = [spark.createDataFrame(side, "p string, q string") for side in (rows, copy)]
    for ranges in (1, 1 << 17):
        found = {(r.p, r.q): (r.in_source, r.in_copy) for r in differing_rows(*frames, ["p", "q"], ranges).collect()}
        a, b = Counter(rows), Counter(copy)
        assert found == {k: (a[k], b[k]) for k in a | b if a[k] != b[k]}
    assert differing_rows(frames[0], frames[0], ["p", "q"]).isEmpty()


def test_boxes_are_divided_where_alerts_are_dense(spark):
    draw = random.Random(3)
    places = [(draw.choice((0.5, 1.0, draw.random(), draw.random() / 50)), draw.choice((0.5, draw.random() / 40, 2.0))) for _ in range(300)]
    docs = [json.dumps({"uuid": f" u{i} ", "location": {"y": y, "x": x}}) for i, (y, x) in enumerate(places)]
    docs = [json.dumps({"uuid": "u5", "location": {"y": 0.9, "x": 1.9}}), *docs, '{"uuid": "u7"}', '{"uuid": " ", "location": {"x": 0, "y": 0}}',
            '{"uuid": "far", "location": {"x": 9, "y": 9}}']
    boxes = spark.createDataFrame([(1, 1.0, 0.3, 0.0, 1.0), (2, 0.5, 0.0, 0.5, 2.0)],
                                  "box_id int, top double, bottom double, left double, right double")
    found = {r.box: (r.top, r.bottom, r.left, r.right, r.alerts) for r in plan_boxes(
        spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "_seq long, doc string"), boxes, depth=5).collect()}
    expected = {}

    def divide(path, top, bottom, left, right, inside):
        if 20 * len(inside) <= len(places) or len(path) == 5:
            expected[path] = (top, bottom, left, right, len(inside))
            return
        y, x = (bottom + top) / 2, (left + right) / 2
        for digit in range(4):
            north, east = digit > 1, digit % 2 == 1
            divide(f"{path}{digit}", top if north else y, y if north else bottom, x if east else left, right if east else x,
                   [p for p in inside if (p[0] >= y) == north and (p[1] >= x) == east])

    divide("", 1.0, 0.0, 0.0, 2.0, places)
    assert found == expected and len(expected) > 10
