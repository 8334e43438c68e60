"""Unusual spells: the hours in which a city had the most incidents beyond what is usual there.

Alerts are first counted per city and hour, so what a city sends to one task is
bounded by the hours of the calendar, however many alerts it has.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
_SPELL = "city string, hour long, hours long, alerts long, usual double, score double"


def hourly_alerts(clean: DataFrame) -> DataFrame:
    """city, hour (whole hours since 1970, UTC) and alerts, its distinct uuids; rows without a time don't count."""
    timed = clean.where("timestamp is not null")
    hour = F.expr(f"(timestamp - pmod(timestamp, {HOUR_MS})) div {HOUR_MS}")
    return timed.groupBy("city", hour.alias("hour")).agg(F.countDistinct("uuid").alias("alerts"))


def _corners(points: list[tuple[int, int]], first: int, last: int, side: int) -> list[int]:
    """Corners of the upper (``side`` 1) or lower (-1) hull of some points, which are sorted."""
    found: list[int] = []
    for k in range(first, last):
        while len(found) > 1:
            (x0, y0), (x1, y1), (x2, y2) = points[found[-2]], points[found[-1]], points[k]
            if side * ((y1 - y0) * (x2 - x1) - (y2 - y1) * (x1 - x0)) > 0:
                break
            found.pop()
        found.append(k)
    return found


def best_run(slots: list[int], alerts: list[int], days: int) -> tuple[int, int, int, float, float] | None:
    """First slot, hours, alerts, usual alerts and score of the run that stands out most.

    ``slots`` number the hours with alerts in a calendar of ``days`` whole days.
    The best run begins and ends at such hours.  Runs are differences between an
    end and a start, both points (usual, alerts) of running totals.  The score
    is a convex function of that difference, so its maximum lies at corners of
    the hulls of the starts and the ends.  Halving the hours over and over
    covers all pairs in m log m steps.
    """
    by_hour = [0] * 24
    for slot, n in zip(slots, alerts):
        by_hour[slot % 24] += n
    until = [sum(by_hour[:h]) for h in range(25)]

    def usual_before(slot: int) -> int:  # times ``days``, to stay a whole number
        return slot // 24 * until[24] + until[slot % 24]

    starts, ends, total = [], [], 0
    for slot, n in zip(slots, alerts):
        starts.append((usual_before(slot), total))
        total += n
        ends.append((usual_before(slot + 1), total))

    best = (0.0, 0, 0, 0, 0, 0.0)

    def consider(i: int, j: int) -> None:
        nonlocal best
        n, scaled = ends[j][1] - starts[i][1], ends[j][0] - starts[i][0]
        if n * days > scaled:
            usual = scaled / days
            score = n * math.log(n / usual) - n + usual
            best = max(best, (score, slots[i] - slots[j] - 1, -slots[i], i, n, usual))

    parts = [(0, len(slots))]
    while parts:
        first, last = parts.pop()
        if last - first == 1:
            consider(first, first)
            continue
        middle = (first + last) // 2
        parts += [(first, middle), (middle, last)]
        left, right = _corners(starts, first, middle, -1), _corners(ends, middle, last, 1)
        # From the steepest direction to the flattest: ends move forward, starts move back.
        i, j = len(left) - 1, 0
        consider(left[i], right[j])
        while i or j < len(right) - 1:
            if i and j < len(right) - 1:
                (x0, y0), (x1, y1) = starts[left[i - 1]], starts[left[i]]
                (x2, y2), (x3, y3) = ends[right[j]], ends[right[j + 1]]
                forward = (y3 - y2) * (x1 - x0) >= (y1 - y0) * (x3 - x2)
            else:
                forward = not i
            if forward:
                j += 1
            else:
                i -= 1
            consider(left[i], right[j])
    score, hours, _, i, n, usual = best
    return (slots[i], -hours, n, usual, score) if score > 0 else None


def _city_spell(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("slot")
    found = best_run(rows["slot"].tolist(), rows["alerts"].tolist(), int(rows["days"].iloc[0]))
    if found is None:
        return pd.DataFrame(columns=["city", "hour", "hours", "alerts", "usual", "score"])
    hour = rows.loc[rows["slot"] == found[0], "hour"].iloc[0]
    return pd.DataFrame([(rows["city"].iloc[0], hour, *found[1:])],
                        columns=["city", "hour", "hours", "alerts", "usual", "score"])


def unusual_spells(hourly: DataFrame) -> DataFrame:
    """The run of successive hours in which each city's alerts exceed their usual number most.

    ``hourly`` comes from ``hourly_alerts``.  The calendar holds all hours of
    every UTC day on which any city has an alert; usual is a city's mean at that
    hour of day.  The score n ln(n/u) - n + u compares n alerts with the usual u,
    as a Poisson likelihood ratio does.  Equal runs: the shortest, then the
    earliest.  Cities that never exceed the usual give no row.
    """
    day = F.floor(F.col("hour") / 24)
    # One row a day, whatever the number of alerts.
    calendar = (hourly.select(day.alias("_day")).distinct()
                .select("_day", (F.row_number().over(Window.orderBy("_day")) - 1).alias("_at"),
                        F.count("*").over(Window.partitionBy()).alias("days")))
    placed = hourly.withColumn("_day", day).join(calendar, "_day").select(
        "city", "hour", "alerts", "days", (F.col("_at") * 24 + F.pmod("hour", F.lit(24))).cast("long").alias("slot"))
    return placed.groupBy("city").applyInPandas(_city_spell, _SPELL).select(
        "city", F.timestamp_seconds(F.col("hour") * 3600).alias("started"), "hours", "alerts", "usual", "score")
