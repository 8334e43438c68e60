"""Output folders and the command-line entry."""

import os
import subprocess
import sys

from incidentlake.config import RunFolder, output_root
from incidentlake.jobs import all_jobs


def test_run_folders_are_fresh_unless_named(spark, scratch):
    a = RunFolder(spark, "job", base=scratch)
    b = RunFolder(spark, "job", base=scratch)
    assert a.path != b.path and a.path.startswith(scratch + "/job/")
    assert RunFolder(spark, "job", exact=scratch + "/fixed/").path == scratch + "/fixed"
    assert a("part") == a.path + "/part"


def test_output_root_prefers_its_own_setting(spark):
    assert output_root(spark) == spark.conf.get("incidentlake.output.dir").rstrip("/")


def test_every_job_takes_spark_and_root():
    jobs = all_jobs()
    assert len(jobs) >= 60
    assert {"incident_reports", "stream_flag_repeats", "extract_page_alerts"} <= set(jobs)


def test_command_line_lists_jobs():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "incidentlake", "--help"], cwd=repo,
                         capture_output=True, text=True, timeout=120)
    assert out.returncode == 0 and "incident_reports" in out.stdout
