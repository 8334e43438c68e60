"""Physical plan properties of the cleaning and report path."""

import os
import re

from incidentlake.operators import cleaning, history, reports
from incidentlake.schemas import CLEAN_SCHEMA, KEY_FIELDS


def _plan(df) -> str:
    """The final executed plan (after adaptive re-planning)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_reports_run_without_python_and_scan_once(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_alerts.parquet"))
    plan = _plan(reports.incident_reports(cleaning.clean_alerts(raw)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("FileScan parquet") == 1


def test_validity_filter_reaches_the_scan(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_alerts.parquet"))
    plan = cleaning.clean_alerts(raw)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uuid), IsNotNull(type), IsNotNull(city), IsNotNull(street)" in plan


def test_cleaning_shuffles_no_text_it_does_not_need(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_alerts.parquet"))
    plan = cleaning.clean_alerts(raw)._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"Exchange hashpartitioning\((.*?), \d+\)", plan)[1]
    assert {re.sub("#.*", "", key) for key in keys.split(", ")} == {*KEY_FIELDS, "_others"}


def test_episodes_are_chained_once(spark):
    clean = spark.createDataFrame([("u", "JAM", "X", "S", 1)], CLEAN_SCHEMA)
    plan = history.incident_episodes(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 2 and plan.count("Join ") == 1
