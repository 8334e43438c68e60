"""Estimates within their error bounds; samples with the right shape."""

import json
import math
import os

from incidentlake.operators.sampling import sample_with_replacement
from incidentlake.plans import alert_reports, alert_sql, cache_jobs, cache_sql, document_jobs
from tests.helpers import duck


def test_distinct_alerts_by_city_estimate(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.city: r.alerts for r in alert_reports.approx_distinct_alerts_by_city(spark, root).collect()}
    exact = dict(duck(root).execute(alert_sql.EXACT_DISTINCT_ALERTS_BY_CITY_SQL).fetchall())
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] == n if n < 100 else abs(got[city] - n) <= 0.05 * n


def test_distinct_keys_by_day_estimate(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.day: (r.requests, r.keys) for r in cache_jobs.approx_distinct_keys_by_day(spark, root).collect()}
    exact = {d: (req, k) for d, req, k in duck(root).execute(cache_sql.EXACT_DISTINCT_KEYS_BY_DAY_SQL).fetchall()}
    assert set(got) == set(exact)
    for day, (requests, keys) in exact.items():
        assert got[day][0] == requests
        assert got[day][1] == keys if keys < 100 else abs(got[day][1] - keys) <= 0.05 * keys


def test_heavy_street_cities(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.street, r.city): r.total_incidents for r in alert_reports.approx_top_streets(spark, root).collect()}
    rows = duck(root).execute(alert_sql.EXACT_STREET_CITY_SHARES_SQL).fetchall()
    n = rows[0][3]
    exact = {(s, c): k for s, c, k, _ in rows}
    for pair, k in exact.items():
        if k >= 0.01 * n:
            assert pair in got
        if k < 0.005 * n:
            assert pair not in got
    for pair, k in got.items():
        assert abs(k - exact[pair]) <= 0.001 * n


def test_bernoulli_sample_size_and_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sample = alert_reports.sample_alerts_fraction(spark, root)
    again = alert_reports.sample_alerts_fraction(spark, root)
    n = duck(root).execute("SELECT count(*) FROM raw_alerts").fetchone()[0]
    k = sample.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    raw = spark.read.parquet(f"{root}/raw_alerts.parquet")
    assert sample.exceptAll(raw).count() == 0


def test_draws_are_uniform_over_stored_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    draws = document_jobs.sample_alerts(spark, root).collect()
    assert sorted(r.draw for r in draws) == list(range(10_000))
    stored = dict(duck(root).execute("SELECT _id, doc FROM alert_docs").fetchall())
    assert all(stored[r._id] == r.doc for r in draws)

    def uuid_of(doc):
        try:
            return json.loads(doc).get("uuid")
        except (ValueError, AttributeError):
            return None

    share = {}
    for doc in stored.values():
        share[uuid_of(doc)] = share.get(uuid_of(doc), 0) + 1
    drawn = {}
    for r in draws:
        drawn[uuid_of(r.doc)] = drawn.get(uuid_of(r.doc), 0) + 1
    total, n = len(stored), len(draws)
    for u, c in share.items():
        p = c / total
        se = math.sqrt(p * (1 - p) / n)
        assert abs(drawn.get(u, 0) / n - p) <= 4 * se + 1e-12
    same_seed = [(r.draw, r._id) for r in document_jobs.sample_alerts(spark, root).collect()]
    assert sorted(same_seed) == sorted((r.draw, r._id) for r in draws)


def test_empty_inputs(spark, tmp_path):
    spark.createDataFrame([], "_id string, _seq long, doc string").write.parquet(f"{tmp_path}/empty")
    assert sample_with_replacement(spark.read.parquet(f"{tmp_path}/empty"), 10, 1).count() == 0


def test_draws_over_many_files_with_repeated_rows(spark, tmp_path):
    # Seven files of unequal size; all rows but the first are the same.
    rows = spark.range(1000).selectExpr("if(id = 0, 'one', 'many') as _id", "id % 7 * id % 7 as part")
    rows.repartition(7, "part").write.parquet(f"{tmp_path}/rows")
    table = spark.read.parquet(f"{tmp_path}/rows")
    draws = sample_with_replacement(table, 20_000, 5).collect()
    assert sorted(r.draw for r in draws) == list(range(20_000))
    assert 2 <= sum(r._id == "one" for r in draws) <= 40  # 20 expected
