"""Sampling stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Draw tables up to this many rows are broadcast; the draw count is a caller
# parameter, never derived from the data.
BROADCAST_DRAWS_LIMIT = 2_000_000
# Ranges of row numbers by which draws find their file.
_RANGES = 1000


def sample_with_replacement(table: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` independent uniform draws over all rows: draw, then the row's columns.

    ``table`` is read straight from Parquet files.  A row's number follows from
    the rows in earlier files and its place in its own, so nothing is sorted:
    rows are counted per file, and draw ``i`` picks row ``xxhash64(seed, i) mod N``.
    Repeated rows are drawn as often as they are stored.  Empty input gives no
    rows, and the same seed gives the same rows while the files stay the same.
    """
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    total = files.agg(F.sum("_rows")).first()[0]
    if not total:
        return table.select(F.lit(None).cast("long").alias("draw"), "*").limit(0)
    width = total // _RANGES + 1
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (files.withColumn("_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
             .withColumn("_range", F.expr(f"explode(sequence(_first div {width}, (_first + _rows - 1) div {width}))")))
    draws = table.sparkSession.range(n).select(
        F.col("id").alias("draw"), F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_at"))
    picked = (draws.withColumn("_range", F.expr(f"_at div {width}")).join(files, "_range")
              .where("_at >= _first and _at < _first + _rows")
              .select("draw", "_file", (F.col("_at") - F.col("_first")).alias("_row")))
    if n <= BROADCAST_DRAWS_LIMIT:
        picked = F.broadcast(picked)
    return placed.join(picked, ["_file", "_row"]).select("draw", *table.columns)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
