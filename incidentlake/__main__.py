"""Run one job: ``python -m incidentlake JOB ROOT [--show N] [--out DIR]``.

ROOT is the folder holding the input tables as ``<name>.parquet``.  Outputs go
under ``--out`` (or the session's ``incidentlake.output.dir`` /
``spark.checkpoint.dir``); the job's result is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from incidentlake.jobs import all_jobs


def main() -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="incidentlake")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder with the input tables (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="shared folder for job outputs")
    args = parser.parse_args()
    spark = (SparkSession.builder.appName(f"incidentlake-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.out:
        spark.conf.set("incidentlake.output.dir", args.out)
    jobs[args.job](spark, args.root).show(args.show, truncate=80)


if __name__ == "__main__":
    main()
