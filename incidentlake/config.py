"""Where jobs put their outputs and how sessions are tuned.

Jobs write their results under a shared folder so that every executor can read
them back: the ``incidentlake.output.dir`` setting when present, otherwise a
sub-folder of the cluster's ``spark.checkpoint.dir``.  Each run gets a fresh
sub-folder, so concurrent or repeated runs never overwrite one another.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "incidentlake.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or "
        f"{OUTPUT_DIR_KEY}) to a location every executor can reach."
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/incidentlake"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark) + "/rdd")


class RunFolder:
    """The output folder of one run of one job.

    By default a fresh folder under the output root; ``exact`` names an
    existing folder instead, which lets a streaming job resume from the
    checkpoint and outputs it left there.
    """

    def __init__(self, spark: SparkSession, job: str, base: str | None = None,
                 exact: str | None = None):
        if exact:
            self.path = exact.rstrip("/")
            return
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        root = (base or output_root(spark)).rstrip("/")
        self.path = f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"

    def __call__(self, name: str) -> str:
        return f"{self.path}/{name}"


def table_path(root: str, name: str) -> str:
    """Location of an input table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
