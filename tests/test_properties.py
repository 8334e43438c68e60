"""Random inputs checked against plain-Python versions of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from incidentlake.operators import cache, cleaning, reports
from incidentlake.schemas import RAW_FIELDS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def replay(times, ttl, start=None):
    """Sequential fill-on-miss replay of one key's sorted request times."""
    expiry, out = start, []
    for t in times:
        if expiry is not None and t < expiry:
            out.append((True, expiry))
        else:
            expiry = t + ttl
            out.append((False, expiry))
    return out


requests_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5_000)), min_size=1, max_size=60)


@SETTINGS
@given(rows=requests_strategy, ttl_s=st.sampled_from([1, 2, 7]), parts=st.sampled_from([None, 3, 7]),
       starts=st.dictionaries(st.sampled_from(["a", "b", "c"]), st.integers(0, 9_000)))
def test_spread_replay_equals_sequential(spark, rows, ttl_s, parts, starts):
    data = [(i, k, t, starts.get(k)) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "request_id long, key string, ms long, start long")
    got = {r.request_id: (r.hit, r.expires_ms) for r in cache.flag_repeats(
        df, ttl_s, initial_expiry="start", num_partitions=parts).collect()}
    expected = {}
    for key in {k for _, k, _, _ in data}:
        mine = sorted((t, i) for i, k, t, _ in data if k == key)
        for (t, i), flag in zip(mine, replay([t for t, _ in mine], ttl_s * 1000, starts.get(key))):
            expected[i] = flag
    assert got == expected


def asof(reads, writes, default_ttl_s=60):
    out = {}
    for rid, key, ms in reads:
        usable = [w for w in writes if w[1] == key and w[2] is not None
                  and (w[4] if w[4] is not None else default_ttl_s) > 0 and w[3] <= ms]
        if not usable:
            out[rid] = (False, None)
            continue
        seq, _, value, written, ttl = max(usable, key=lambda w: (w[3], w[0]))
        life = ttl if ttl is not None else default_ttl_s
        out[rid] = (True, value) if ms < written + life * 1000 else (False, None)
    return out


@SETTINGS
@given(reads=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000)), max_size=40),
       writes=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", None]),
                                 st.integers(0, 20_000), st.sampled_from([None, 0, 1, 3, 30])), max_size=25),
       parts=st.sampled_from([None, 5]))
def test_asof_lookup_equals_scan(spark, reads, writes, parts):
    r = [(i, k, t) for i, (k, t) in enumerate(reads)]
    w = [(i, k, v, t, ttl) for i, (k, v, t, ttl) in enumerate(writes)]
    rdf = spark.createDataFrame(r, "request_id long, key string, ms long")
    wdf = spark.createDataFrame(w, "seq long, key string, value string, written_ms long, ttl_s long")
    served = cache.latest_write_asof(rdf, cache.usable_writes(wdf), num_partitions=parts)
    got = {row.request_id: ((row.ms < row.w.expires_at), row.w.value) if row.w is not None else (False, None)
           for row in served.collect()}
    got = {k: (hit, value if hit else None) for k, (hit, value) in got.items()}
    assert got == asof(r, w)


def _clean_python(rows):
    def trim(s):
        return s.strip("".join(chr(c) for c in range(33)))

    def millis(s):
        t = trim(s)
        if re.fullmatch(r"[+-]?[0-9]+", t):
            return int(t)
        try:
            return math.trunc(float(t))
        except ValueError:
            return None

    out = []
    for row in set(rows):
        rec = dict(zip(RAW_FIELDS, row))
        if any(rec[f] is None or trim(rec[f]) == "" for f in ("uuid", "type", "city", "street", "pubMillis")):
            continue
        out.append((rec["uuid"], trim(rec["type"]).upper(), trim(rec["city"]).upper(),
                    trim(rec["street"]).upper(), millis(rec["pubMillis"])))
    return out


label = st.sampled_from([None, "", " ", "\t", "jam", " Jam ", "JAM", "ñuñoa", "Ñuñoa\n", "a, b"])
millis_text = st.sampled_from([None, "", " ", "n/a", "1700000000000", " 1700000000000", "1700000000000.0",
                               "-1", "86400000", "12.7", "-12.7"])
raw_row = st.tuples(st.sampled_from([None, "", "u1", " u1", "u2"]), label, label, label, millis_text,
                    st.sampled_from(["0", "1"]))


@SETTINGS
@given(rows=st.lists(raw_row, max_size=40))
def test_cleaning_and_reports_equal_python(spark, rows):
    full = [tuple({"uuid": r[0], "type": r[1], "city": r[2], "street": r[3], "pubMillis": r[4],
                   "nThumbsUp": r[5]}.get(f) for f in RAW_FIELDS) for r in rows]
    raw = spark.createDataFrame(full, ", ".join(f"{f} string" for f in RAW_FIELDS))
    clean = cleaning.clean_alerts(raw)
    expected = _clean_python(full)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(expected, key=str)
    by_city = {r.city: r.total_incidents for r in reports.analysis_by_city(clean).collect()}
    python_city = {}
    for rec in expected:
        python_city[rec[2]] = python_city.get(rec[2], 0) + 1
    assert by_city == python_city
    days = {r.day_epoch: r.total_incidents for r in reports.analysis_by_day(clean).collect()}
    assert sum(days.values()) == sum(1 for rec in expected if rec[4] is not None)
    if any(rec[4] is None for rec in expected):
        assert days[None] == 0
    table = reports.incident_reports(clean)
    sums = {r.report: r.total for r in table.groupBy("report").agg({"total_incidents": "sum"})
            .withColumnRenamed("sum(total_incidents)", "total").collect()}
    for name in ("by_city", "by_type", "by_type_city", "by_street_city"):
        assert sums.get(name, 0) == len(expected)
    reshuffled = reports.incident_reports(cleaning.clean_alerts(raw.repartition(3)))
    assert sorted(map(tuple, reshuffled.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 50), st.integers(0, 9)), min_size=0, max_size=60),
       parts=st.sampled_from([1, 3, 7]))
def test_global_ordinal_and_running_total(spark, values, parts):
    from incidentlake.operators.ordering import global_ordinal, running_total_before

    rows = [(i, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    numbered = global_ordinal(df, ["k", "id"], name="ordinal", num_partitions=parts).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r.id, r.ordinal) for r in numbered) == sorted((r[0], i) for i, r in enumerate(order))
    totals = {r.id: r.total_before for r in running_total_before(df, ["k", "id"], "v", num_partitions=parts).collect()}
    running, expected = 0, {}
    for r in order:
        expected[r[0]] = running
        running += r[2]
    assert totals == expected


def test_offset_is_found_by_counting_ranges(spark):
    from incidentlake.operators import ordering

    df = spark.createDataFrame([(f"id{i}", 100 - i, "d") for i in range(40)], "_id string, _seq long, doc string")
    got = [r._seq for r in ordering.rows_at_offset(df, "_seq", 10, 3).collect()]
    assert sorted(got) == [71, 72, 73]
    assert ordering.rows_at_offset(df, "_seq", 40, 1).count() == 0
    for k, n in ((0, 1), (10, 3), (38, 5), (39, 1), (41, 2)):
        got = [r._seq for r in ordering.rows_at_offset(df, "_seq", k, n, ranges=3).collect()]
        assert sorted(got) == list(range(61, 101))[k:k + n]


def replay_fallback(reads, writes, fallback, fill_ms=60_000, default_ttl_s=60):
    """Direct simulation: per key, events in (time, writes first, seq / request id)."""
    fb = {}
    for seq, key, source in sorted(fallback):
        if key is not None and key not in fb:
            fb[key] = source
    events = [(t, 0, seq, key, value, ttl) for seq, key, value, t, ttl in writes]
    events += [(t, 1, rid, key, None, None) for rid, key, t in reads]
    state, out = {}, {}
    for t, kind, tie, key, value, ttl in sorted(events, key=lambda e: (e[3], e[0], e[1], e[2])):
        life = default_ttl_s if ttl is None else ttl
        if kind == 0:
            if value is not None and life > 0:
                state[key] = (t + life * 1000, value)
            continue
        expiry, current = state.get(key, (None, None))
        if expiry is not None and t < expiry:
            out[tie] = ("hit", current)
        elif key in fb:
            out[tie] = ("fallback", fb[key])
            state[key] = (t + fill_ms, fb[key])
        else:
            out[tie] = ("not_found", None)
    return out


@SETTINGS
@given(reads=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200_000)), max_size=40),
       writes=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", None]),
                                 st.integers(0, 200_000), st.sampled_from([None, 0, 5, 90])), max_size=15),
       fallback=st.lists(st.tuples(st.sampled_from(["a", "c", None]), st.sampled_from(["f1", "f2"])), max_size=4))
def test_replay_with_fallback_equals_simulation(spark, reads, writes, fallback):
    r = [(i, k, t) for i, (k, t) in enumerate(reads)]
    w = [(i, k, v, t, ttl) for i, (k, v, t, ttl) in enumerate(writes)]
    f = [(i, k, s) for i, (k, s) in enumerate(fallback)]
    rdf = spark.createDataFrame(r, "request_id long, key string, ms long")
    wdf = spark.createDataFrame(w, "seq long, key string, value string, written_ms long, ttl_s long")
    fdf = spark.createDataFrame(f, "seq long, id string, source string")
    got = {row.request_id: (row.outcome, row.value) for row in cache.replay_with_fallback(rdf, wdf, fdf).collect()}
    assert got == replay_fallback(r, w, f)
