"""Hand-worked and brute-force cases for histories, episodes, cache size, log patterns and boxes."""

import datetime
import json
import random
from itertools import groupby

from incidentlake.operators import cache_size, history, logs
from incidentlake.operators.documents import current_alerts
from incidentlake.operators.ordering import with_neighbour

HOUR = 3_600_000


def _docs(spark, docs):
    rows = [(f"id{i}", i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "_id string, _seq long, doc string")


def test_neighbours_across_blocks(spark):
    rows = spark.range(10).withColumnRenamed("id", "n")
    before = {r.n: r.p and r.p.n for r in with_neighbour(rows, "n", ["n"], "p", block=3).collect()}
    after = {r.n: r.p and r.p.n for r in with_neighbour(rows, "n", ["n"], "p", step=1, block=3).collect()}
    assert before == {0: None} | {i: i - 1 for i in range(1, 10)}
    assert after == {9: None} | {i: i + 1 for i in range(9)}


def test_alert_versions_follow_arrival_order(spark):
    jam, hazard = {"uuid": " a ", "type": "jam"}, {"uuid": "a", "type": "HAZARD", "nThumbsUp": 2}
    docs = _docs(spark, [jam, {"uuid": "b"}, {"uuid": "a", "type": "JAM ", "city": " "}, hazard, jam,
                         {"uuid": 5}, {"type": "JAM"}, {"uuid": " "}, "broken"])
    got = sorted((r.uuid, r.version, r.from_seq, r.to_seq, r.documents, r.type, r.nThumbsUp)
                 for r in history.alert_versions(docs).collect())
    assert got == [("a", 1, 0, 3, 2, "JAM", None), ("a", 2, 3, 4, 1, "HAZARD", "2"),
                   ("a", 3, 4, None, 1, "JAM", None), ("b", 1, 1, None, 1, None, None)]
    assert history.alert_versions(docs.limit(0)).count() == 0


def test_episodes_match_a_walk_over_sorted_rows(spark):
    rnd = random.Random(4)
    rows = [(f"u{rnd.randrange(9)}", "JAM", "X", f"S{rnd.randrange(2)}", rnd.randrange(40) * HOUR // 2 + rnd.randrange(2))
            for _ in range(30)] + [("u1", "JAM", "X", "S0", None), ("u1", "JAM", "X", "S0", -1)]
    expected = []
    for street in ("S0", "S1"):
        run = []
        for ms, uuid in [*sorted((r[4], r[0]) for r in rows if r[3] == street and r[4] is not None), (10**12, "")]:
            if run and ms - run[-1][0] > HOUR:
                expected.append((street, run[0][0], run[-1][0], len({u for _, u in run}), len(run)))
                run = []
            run.append((ms, uuid))
    clean = spark.createDataFrame(rows, "uuid string, type string, city string, street string, timestamp long")
    got = sorted((r.street, r.started_ms, r.ended_ms, r.alerts, r["rows"])
                 for r in history.incident_episodes(clean).collect())
    assert got == sorted(expected)


def test_episodes_of_odd_rows(spark):
    """Null uuids count as rows only, rows with a null label or time give no episode, repeats count."""
    clean = spark.createDataFrame(
        [("u", "JAM", "X", "S", HOUR - 1), ("u", "JAM", "X", "S", HOUR), ("u", "JAM", "X", "S", HOUR),
         (None, "JAM", "X", "S", HOUR), (None, "JAM", "X", "S", 9 * HOUR), ("u", None, "X", "S", HOUR),
         ("u", "JAM", "X", "T", None)], "uuid string, type string, city string, street string, timestamp long")
    assert sorted(map(tuple, history.incident_episodes(clean).collect())) == [
        ("JAM", "X", "S", HOUR - 1, HOUR, 1, 4), ("JAM", "X", "S", 9 * HOUR, 9 * HOUR, 0, 1)]
    assert history.incident_episodes(clean.limit(0)).count() == 0


def test_copies_that_lack_an_alert(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "x string")

    got = history.reconcile_copies(store=ids("a", " a", "b", None), index=ids("a", "B", " "))
    assert sorted(map(tuple, got.collect())) == [
        ("B", 0, 1, ["store"]), ("a", 2, 1, []), ("b", 1, 0, ["index"])]


def test_peak_cache_size_matches_a_replay(spark):
    rnd = random.Random(7)
    day = 24 * HOUR
    writes = [(i, f"k{rnd.randrange(4)}", rnd.choice([None, "v", "é" * 5]), rnd.randrange(60) * HOUR,
               rnd.choice([None, 0, 3600, 40_000, 200_000])) for i in range(60)]
    alive = []
    usable = sorted((k, ms, i, v, 60 if ttl is None else ttl) for i, k, v, ms, ttl in writes if v and ttl != 0)
    for _, group in groupby(usable, key=lambda w: w[0]):
        own = list(group)
        for w, after in zip(own, [*own[1:], None], strict=True):
            end = min(w[1] + 1000 * w[4], after[1] if after else 10**15)
            alive.append((w[1], end, len((w[0] + w[3]).encode())))
    expected = {}
    moments = {a for a, _, _ in alive} | {d * day for d in range(10)}
    for ms in moments:
        now = [size for a, b, size in alive if a <= ms < b]
        if now:
            n, size = expected.get(ms // day, (0, 0))
            expected[ms // day] = max(n, len(now)), max(size, sum(now))
    table = spark.createDataFrame(writes, "seq long, key string, value string, written_ms long, ttl_s long")
    got = {(r.day - datetime.date(1970, 1, 1)).days: (r.peak_entries, r.peak_bytes)
           for r in cache_size.peak_size_by_day(table).collect()}
    assert got == expected
    assert cache_size.peak_size_by_day(table.limit(0)).count() == 0


def test_log_messages_that_differ_in_numbers(spark):
    at = datetime.datetime(2026, 2, 2)
    prefix = "2026-02-02T00:47:21.289Z WARN [12] "
    uuid = "0A1b2c3d-0000-1111-2222-333344445555"
    lines = spark.createDataFrame([
        ("p", 1, at, "c", prefix + f"lost {uuid} after 15 ms\n at x"), ("p", 1, at, None, prefix + f"lost {uuid} after 15 ms\n at x"),
        ("p", 2, at, "c", prefix + "lost 7 after 1 ms"), ("p", 3, at, "z", "plain 5"), ("p", 4, at, None, "")],
        "path string, line_no long, ts timestamp, container_id string, message string")
    containers = spark.createDataFrame([("c", "web", "i", "h")], "container_id string, name string, image string, host string")
    got = {(r.name, r.level, r.pattern): r["lines"] for r in logs.message_patterns(lines, containers).collect()}
    assert got == {("web", "WARN", "lost # after # ms"): 2, (None, None, "plain #"): 1, (None, None, ""): 1}


def _polls(spark, polls):
    at = datetime.datetime(2026, 2, 2, 5)
    rows = [(i, box, "https://example.org/georss", status, at, body if isinstance(body, str) else json.dumps(body))
            for i, (box, status, body) in enumerate(polls)]
    return spark.createDataFrame(rows, "poll_id long, box_id int, url string, status int, polled_at timestamp, body string")
