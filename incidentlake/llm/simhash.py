"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints of equal texts are equal, so linking works on distinct
fingerprints only.  Close pairs are found by the general pigeonhole principle:
the 64 bits are cut into parts, each part gets its own threshold, and as long
as the thresholds add up to ``distance - parts + 1``, two fingerprints within
``distance`` bits agree to within the threshold in at least one part.  Bits
that tend to be equal together share a part, and a dynamic program gives low
thresholds to the parts whose values repeat most, by their measured number of
equal pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlake.config import ensure_rdd_checkpoint_dir
from incidentlake.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
_BLOCK = 50_000  # shingles turned into bit counts at a time, which bounds memory


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Majority vote, bit by bit, over the hashes of a text's word shingles."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII blanks part words
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, last, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                           for i in range(start, min(last, start + _BLOCK))], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of a text as a long; null and empty texts have 0."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return of(text.cast("binary"))


def bit_groups(fingerprints: DataFrame, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` equal groups of bits that tend to agree.

    Correlations come from all fingerprints: each batch adds its 64 x 64 table
    of joint counts, and only their sum reaches the driver.
    """
    def joint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fp"].to_numpy(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        if rows:
            yield pd.DataFrame({"i": np.arange(BITS * BITS), "n": total.ravel(), "rows": float(rows)})

    counted = (fingerprints.select("fp").mapInPandas(joint, "i int, n double, rows double")
               .groupBy("i").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")).collect())
    together = np.zeros(BITS * BITS)
    rows = 1.0
    for r in counted:
        together[r["i"]], rows = r["n"], r["rows"]
    share = together.reshape(BITS, BITS) / rows
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        width = BITS // parts + (k < BITS % parts)
        group = [min(free, key=lambda b: (abs(p[b] - 0.5) * -1, b))]  # the most lopsided bit first
        free.discard(group[0])
        while len(group) < width:
            best = max(free, key=lambda b: (round(float(likeness[b, group].sum()), 9), -b))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def part_thresholds(pairs: list[list[float]], total: int) -> list[int]:
    """Thresholds, -1 (part unused) upwards, of the least total cost that add up to ``total``.

    ``pairs[k][t + 1]`` is the estimated cost of threshold ``t`` in part ``k``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in pairs:
        step: dict[int, tuple[float, list[int]]] = {}
        for have, (cost, chosen) in best.items():
            for t, extra in enumerate(costs, start=-1):
                option = (cost + extra, [*chosen, t])
                if have + t not in step or option < step[have + t]:
                    step[have + t] = option
        best = step
    return best[total][1]


def _value(fp: Column, bits: list[int]) -> Column:
    """The bits of one part: the others set to zero."""
    mask = sum(1 << b for b in bits)
    return fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _ball(bits: list[int], radius: int) -> list[int]:
    """Every pattern of at most ``radius`` flipped bits of a part, as signed longs."""
    flips = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(bits, r)]
    return [x - (1 << BITS) if x >> (BITS - 1) else x for x in flips]


def close_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """All pairs a < b of distinct ``fingerprints`` (fp) within ``distance`` bits."""
    n = max(2, fingerprints.count())
    # More parts mean fewer probes but more chance matches; take the cheapest for this many rows.
    def expected(parts: int) -> float:
        width, left = BITS / parts, distance - parts + 1
        radius, wider = divmod(max(left, 0), parts)
        ball = lambda r: sum(math.comb(math.ceil(width), i) for i in range(r + 1))
        probes = wider * ball(radius + 1) + (parts - wider) * ball(radius)
        return n * probes * (20 + n / 2 ** width)

    parts = min(range(1, distance + 2), key=expected)
    groups = bit_groups(fingerprints, parts)
    valued = fingerprints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), _value(F.col("fp"), g).alias("value"))
        for k, g in enumerate(groups)])).alias("v")).select("fp", "v.*")
    equal = {r["part"]: float(r["pairs"]) for r in
             valued.groupBy("part", "value").agg(F.count("*").cast("double").alias("n"))
             .groupBy("part").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()}
    costs = [[0.0] + [sum(math.comb(len(g), i) for i in range(t + 1)) * (20 * n + equal.get(k, 0.0))
                      for t in range(distance + 1) if t <= 3 or parts == 1]
             for k, g in enumerate(groups)]
    chosen = part_thresholds(costs, distance - parts + 1)

    def probes_of(part: int) -> Column:
        home = _value(F.col("fp"), groups[part])
        flips = F.array(*[F.lit(x) for x in _ball(groups[part], chosen[part])])
        return F.transform(flips, lambda flip: F.struct(
            F.lit(part).alias("part"), home.bitwiseXOR(flip).alias("value")))

    used = [k for k in range(parts) if chosen[k] >= 0]
    probes = fingerprints.select(
        F.col("fp").alias("a"), F.explode(F.flatten(F.array(*map(probes_of, used)))).alias("v")).select("a", "v.*")
    index = valued.where(F.col("part").isin(used)).withColumnRenamed("fp", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probes.join(index, ["part", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns one row for each input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most
    ``distance`` bits.

    Null and empty texts have fingerprint zero and are linked like any other.
    A null doc_id joins its group but never names it, unless the group has no
    other.  Repeated rows each get a row; other columns are ignored.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = close_pairs(distinct.select("fp"), distance)
    groups = connected_components(links).withColumnRenamed("node", "fp")
    # Only linked fingerprints have a group; the others stand alone.
    members = distinct.join(groups, "fp").checkpoint()
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(lowest, "component").select("fp", "component_id")
    named = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
