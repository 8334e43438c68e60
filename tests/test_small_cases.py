"""Hand-worked cases for feed, documents, boxes, cache replay and publishing."""

import json

import pytest
from pyspark.sql import functions as F

from incidentlake.functions.text import parse_millis
from incidentlake.operators import cache, documents, geo, pages
from incidentlake.plans import document_jobs

S = 1000  # milliseconds per second


def _lookups(spark, rows):
    return spark.createDataFrame(rows, "request_id long, key string, ms long")


def _writes(spark, rows):
    return spark.createDataFrame(rows, "seq long, key string, value string, written_ms long, ttl_s long")


def test_repeat_flags_follow_the_last_miss(spark):
    reads = _lookups(spark, [(i, "k", t * S) for i, t in enumerate([0, 40, 80, 100, 140])])
    flags = cache.flag_repeats(reads, 60).orderBy("request_id").collect()
    assert [r.hit for r in flags] == [False, True, False, True, False]
    assert [r.expires_ms for r in flags] == [60 * S, 60 * S, 140 * S, 140 * S, 200 * S]
    rate = cache.overall_hit_rate(cache.flag_repeats(reads, 60)).first()
    assert (rate.requests, rate.misses, rate.hit_rate) == (5, 3, 40.0)


def test_repeat_flags_across_buckets_and_ties(spark):
    # A steady request every 40 s across many one-hour buckets, plus a tie.
    times = [t * 40 * S for t in range(400)]
    rows = [(i, "k", t) for i, t in enumerate(times)] + [(10_000, "k", 0)]
    got = {r.request_id: r.hit for r in cache.flag_repeats(_lookups(spark, rows), 60).collect()}
    assert got[0] is False and got[10_000] is True
    assert [got[i] for i in range(1, 400)] == [i % 2 == 1 for i in range(1, 400)]


def test_empty_log_gives_null_rate(spark):
    rate = cache.overall_hit_rate(cache.flag_repeats(_lookups(spark, []), 60)).first()
    assert rate.requests == 0 and rate.hit_rate is None


def test_lookup_picks_latest_write_before_expiry(spark):
    writes = _writes(spark, [(1, "k", "x", 0, 100), (2, "k", "y", 10 * S, 5)])
    reads = _lookups(spark, [(1, "k", 5 * S), (2, "k", 12 * S), (3, "k", 20 * S)])
    got = {r.request_id: (r.hit, r.value) for r in cache.lookup_with_ttl(reads, writes).collect()}
    assert got == {1: (True, "x"), 2: (True, "y"), 3: (False, None)}


def test_lookup_default_ttl_and_rejected_write(spark):
    writes = _writes(spark, [(1, "k", "x", 0, None), (2, "k", None, 10 * S, None)])
    reads = _lookups(spark, [(1, "k", 59 * S), (2, "k", 60 * S)])
    got = {r.request_id: (r.hit, r.value) for r in cache.lookup_with_ttl(reads, writes).collect()}
    assert got == {1: (True, "x"), 2: (False, None)}


def test_lookup_with_fallback(spark):
    writes = _writes(spark, [(1, "a", "cached-a", 0, 3600)])
    fallback = spark.createDataFrame([(1, "a", "fb-a"), (2, "b", "fb-b1"), (3, "b", "fb-b2"), (4, None, "x")],
                                     "seq long, id string, source string")
    reads = _lookups(spark, [(1, "a", 10 * S), (2, "b", 10 * S), (3, "c", 10 * S)])
    got = {r.request_id: (r.outcome, r.hit, r.value)
           for r in cache.lookup_with_fallback(reads, writes, fallback).collect()}
    assert got == {1: ("hit", True, "cached-a"), 2: ("fallback", False, "fb-b1"), 3: ("not_found", False, None)}


def test_replay_with_fallback_fills_and_writes_replace(spark):
    writes = _writes(spark, [(1, "k", "w", 0, 10), (2, "k", "v", 90 * S, 5)])
    fallback = spark.createDataFrame([(1, "k", "src")], "seq long, id string, source string")
    times = [5, 12, 50, 80, 91, 96]
    reads = _lookups(spark, [(i, "k", t * S) for i, t in enumerate(times)]
                     + [(100, "other", 0)])
    got = {r.request_id: (r.outcome, r.value)
           for r in cache.replay_with_fallback(reads, writes, fallback).collect()}
    assert got == {0: ("hit", "w"), 1: ("fallback", "src"), 2: ("hit", "src"), 3: ("fallback", "src"),
                   4: ("hit", "v"), 5: ("fallback", "src"), 100: ("not_found", None)}


def test_stale_reads(spark):
    writes = _writes(spark, [(1, "k", "x", 0, 10)])
    reads = _lookups(spark, [(1, "k", 5 * S), (2, "k", 25 * S), (3, "z", 1)])
    got = [(r.request_id, r.expired_for_ms) for r in cache.stale_reads(reads, writes).collect()]
    assert got == [(2, 15 * S)]


def _polls(spark, rows):
    return spark.createDataFrame(rows, "poll_id long, box_id int, url string, status int, body string")


def _docs(spark, docs):
    return spark.createDataFrame([(f"id{i}", i, d) for i, d in enumerate(docs)], "_id string, _seq long, doc string")


def test_discover_and_flatten(spark):
    # Made-up documents; the last two are deliberately not JSON objects.
    docs = _docs(spark, ['{"_id":"1","a":1}', '{"_id":"2","b":{"x":1},"c":null}', "[1]", "{bad"])
    fields = sorted(r.field for r in documents.discover_fields(docs).collect())
    assert fields == ["a", "b", "c"]
    flat = documents.flatten_documents(docs, fields, keep=("_id",)).orderBy("_id").collect()
    assert [tuple(r)[1:] for r in flat] == [("1", "", ""), ("", '{"x":1}', "")]


def test_placeholders_only_for_absent_keys(spark):
    docs = [f'{{"uuid":"u{i}","reportBy":"r","street":"s"}}' for i in range(7)]
    docs.append('{"uuid":null,"street":""}')
    out = documents.fill_placeholders(_docs(spark, docs)).filter(F.col("ordinal") == 7).first()
    assert (out.uuid, out.street, out.reportBy) == (None, "", "sin-reportBy-7")


def test_current_alerts_latest_wins(spark):
    docs = _docs(spark, ['{"uuid":" a "}', '{"uuid":"a","v":2}', '{"uuid":5}', '{"uuid":"  "}', '{"uuid":"b"}'])
    got = {r.uuid: (r._seq, r.versions) for r in documents.current_alerts(docs).collect()}
    assert got == {"a": (1, 2), "b": (4, 1)}


# Four invented regions as (top, bottom, left, right); the first three share a part.
POLLED_BOXES = [
    (10.60, 10.40, 20.10, 20.30),
    (10.60, 10.40, 20.00, 20.20),
    (10.70, 10.50, 20.05, 20.25),
    (10.70, 10.50, 20.40, 20.60),
]


def test_points_in_polled_boxes(spark):
    boxes = spark.createDataFrame([(i, *b) for i, b in enumerate(POLLED_BOXES)],
                                  "box_id int, top double, bottom double, left double, right double")
    points = [(10.55, 20.15), (10.65, 20.50), (11.00, 21.00)]
    docs = _docs(spark, [json.dumps({"location": {"x": lon, "y": lat}}) for lat, lon in points]
                 + ['{"location":{"x":"NaN","y":10.5}}', "{}"])
    pairs = sorted((r._id, r.box_id) for r in geo.alerts_in_boxes(docs, boxes).collect())
    assert pairs == [("id0", 0), ("id0", 1), ("id0", 2), ("id1", 3)]
    outside = {r._id: r.reason for r in geo.alerts_outside_boxes(docs, boxes).collect()}
    assert outside == {"id2": "outside", "id3": "no_location", "id4": "no_location"}
    inside_any = sorted(r._id for r in geo.alerts_in_any_box(docs, boxes).collect())
    assert inside_any == ["id0", "id1"]


def test_box_edges_are_inside(spark):
    boxes = spark.createDataFrame([(0, 1.0, 0.0, 0.0, 1.0)],
                                  "box_id int, top double, bottom double, left double, right double")
    docs = _docs(spark, ['{"location":{"x":1,"y":0}}', '{"location":{"x":1.0000001,"y":0}}'])
    assert [r._id for r in geo.alerts_in_any_box(docs, boxes).collect()] == ["id0"]


def test_grid_join_matches_broadcast_join(spark, monkeypatch):
    boxes = spark.createDataFrame([(i, *b) for i, b in enumerate(POLLED_BOXES)],
                                  "box_id int, top double, bottom double, left double, right double")
    points = [(f"p{i}", 10.75 - (i % 40) * 0.01, 20.65 - (i % 70) * 0.01) for i in range(200)]
    located = spark.createDataFrame(points, "_id string, y double, x double")
    wide = sorted(map(tuple, geo.match_boxes(located, boxes, lat="y", lon="x").select("_id", "box_id").collect()))
    monkeypatch.setattr(geo, "BROADCAST_BOX_LIMIT", 0)
    grid = sorted(map(tuple, geo.match_boxes(located, boxes, lat="y", lon="x").select("_id", "box_id").collect()))
    assert grid == wide and len(wide) > 0
    anti = {r._id for r in geo.match_boxes(located, boxes, "left_anti", lat="y", lon="x").collect()}
    assert anti == {p[0] for p in points} - {r[0] for r in wide}


def test_index_is_updated_when_published_again(spark, scratch):
    for k, docs in enumerate((['{"a":1}', '{"b":1}'], ['{"a":2}'], [])):
        _docs(spark, docs).write.parquet(f"{scratch}/run{k}/alert_docs.parquet")
        index = document_jobs.publish_raw_alerts(spark, f"{scratch}/run{k}", folder=f"{scratch}/index")
        expected = {"id0": '{"a":1}' if k == 0 else '{"a":2}', "id1": '{"b":1}'}
        assert {r.id: r.document for r in index.collect()} == expected


def test_types_that_are_no_text_count_under_null(spark):
    boxes = spark.createDataFrame([(0, *POLLED_BOXES[0])], "box_id int, top double, bottom double, left double, right double")
    place = '"location":{"x":20.2,"y":10.5}'
    docs = _docs(spark, [f'{{"type":5,{place}}}', f'{{"type":" jam ",{place}}}', "  "])
    assert {(r.type, r.alerts) for r in geo.box_type_counts(docs, boxes).collect()} == {(None, 1), ("JAM", 1)}
    assert documents.flatten_documents(docs).count() == 2


@pytest.mark.parametrize("text, expected", [
    ("1770000000000d", None), ("0x1p3", None), ("1e3", None), (" -12.9 ", -12), ("9007199254740993.5", 9007199254740993)])
def test_only_plain_numbers_are_times(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_millis("t")).first()[0] == expected


def test_cut_off_label_and_nested_fields_on_a_page():
    facts = pages.parse_page('<div class="wm-alert-details"><p class="wm-alert-details__title">outer '
                             '<b class="wm-alert-details__title">inner</b></p></div><div class="wm-rgeocoding">Some pla')
    assert (facts.popups[0]["fields"]["title"], facts.label) == ("outer inner", "Some pla")


def test_a_key_that_is_never_idle_is_replayed_by_several_tasks(spark):
    """One key with six hours of lifetime over two days: the partitions are far shorter than a period."""
    from incidentlake.operators.ordering import laid_out
    from tests.test_properties import replay

    times = [i * 7_919 for i in range(22_000)]
    requests = spark.createDataFrame([(i, "hot", t) for i, t in enumerate(times)], "request_id long, key string, ms long")
    held = laid_out(requests, ["key", "ms"], 24).groupBy("_bucket").count().collect()
    assert len(held) > 16 and max(r["count"] for r in held) < len(times) / 8
    for ttl_s in (60, 21_600):
        flags = cache.flag_repeats(requests, ttl_s, num_partitions=24).orderBy("request_id")
        assert [(r.hit, r.expires_ms) for r in flags.collect()] == replay(times, ttl_s * 1000)
