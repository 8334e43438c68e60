"""Unusual spells against a search of all runs, and worked by hand."""

import math
import random
from datetime import datetime

from incidentlake.operators.spells import best_run, hourly_alerts, unusual_spells

HOUR = 3_600_000


def every_run(counts: list[int]):
    """The best of all runs of a whole calendar, by trying each."""
    days = len(counts) // 24
    usual = [sum(counts[h::24]) for h in range(24)]
    best = None
    for first in range(len(counts)):
        n = scaled = 0
        for last in range(first, len(counts)):
            n += counts[last]
            scaled += usual[last % 24]
            if n * days > scaled:
                u = scaled / days
                run = (n * math.log(n / u) - n + u, first - last - 1, -first, n, u)
                best = max(best or run, run)
    return best and (-best[2], -best[1], best[3], best[4], best[0])


def test_best_run_equals_a_search_of_all_runs():
    draw = random.Random(3)
    for case in range(300):
        days = draw.randint(1, 5)
        most = draw.choice([1, 2, 9, 1000])
        busy = draw.random()
        counts = [draw.randint(1, most) if draw.random() < busy else 0 for _ in range(24 * days)]
        slots = [k for k, n in enumerate(counts) if n]
        if slots:
            assert best_run(slots, [counts[k] for k in slots], days) == every_run(counts), (case, counts)


def test_spell_worked_by_hand(spark):
    # Lima has one alert at 08:00 on each of three days (the days between have
    # none at all), and four more from 09:00 to 10:59 on the second.
    day = [0, 5, 9]
    rows = [(f"a{d}", "LIMA", (24 * d + 8) * HOUR) for d in day]
    rows += [(f"b{k}", "LIMA", (24 * 5 + 9 + k // 2) * HOUR + k) for k in range(4)]
    rows += [("b0", "LIMA", (24 * 5 + 9) * HOUR + 7)]  # seen again in the same hour
    rows += [("c", "LIMA", None)]
    rows += [(f"d{d}", "CUSCO", 24 * d * HOUR) for d in day]  # always as usual
    clean = spark.createDataFrame(rows, "uuid string, city string, timestamp long")
    [found] = unusual_spells(hourly_alerts(clean)).selectExpr("*", "unix_seconds(started) as at").collect()
    assert (found.city, found["at"], found.hours, found.alerts) == ("LIMA", (24 * 5 + 9) * 3600, 2, 4)
    assert math.isclose(found.usual, 4 / 3) and math.isclose(found.score, 4 * math.log(3) - 4 + 4 / 3)
    assert isinstance(found.started, datetime)


def test_no_alerts_give_no_spell(spark):
    assert unusual_spells(hourly_alerts(spark.createDataFrame([], "uuid string, city string, timestamp long"))).count() == 0
