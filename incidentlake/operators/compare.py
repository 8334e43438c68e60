"""Finding the rows in which two copies of a table differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(source: DataFrame, copy: DataFrame, columns: list[str], ranges: int = 1 << 17) -> DataFrame:
    """Distinct rows that ``source`` and ``copy`` hold in different numbers.

    Returns ``columns`` with in_source and in_copy, how often each side holds
    the row.  Null equals null but not empty text.

    Rows fall into ``ranges`` by hash.  A sum of all hashes, added for the source
    and taken away for the copy, is zero where both hold the same rows.  So only
    rows of the other ranges are compared in full, which are few if few differ.
    """
    blanks = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    sides = [df.select(*columns, F.lit(sign).alias("_side"), F.xxhash64(blanks, *columns).alias("_hash"))
             for df, sign in ((source, 1), (copy, -1))]
    rows = sides[0].unionByName(sides[1]).withColumn("_range", F.pmod("_hash", F.lit(ranges)))
    unequal = (rows.groupBy("_range").agg(F.sum("_side").alias("_n"), F.sum(F.col("_hash").cast("decimal(38,0)") * F.col("_side"))
                                          .alias("_sum")).where("_n <> 0 or _sum <> 0").select("_range"))
    return (rows.join(F.broadcast(unequal), "_range").groupBy(*columns)
            .agg(F.count_if(F.col("_side") == 1).alias("in_source"), F.count_if(F.col("_side") == -1).alias("in_copy"))
            .where("in_source <> in_copy"))
