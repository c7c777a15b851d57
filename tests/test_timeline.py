from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tallyloom.operators.levels import totals_by_level
from tallyloom.operators.timeline import in_force, moving_totals

START = datetime(2026, 3, 28)


def test_values_hold_until_the_next_point(spark):
    pick = random.Random(1)
    points = {}
    for key in ("busy", "quiet", None):
        for at in pick.sample(range(1000), 300 if key == "busy" else 4):
            points[key, at] = (pick.choice([None, "a", "b"]), pick.choice([None, 1, 2]))
    rows = spark.createDataFrame([(*k, *v) for k, v in points.items() if k[0]], "key string, at int, x string, y int")
    expected = []
    for key in ("busy", "quiet"):
        times, x, y = sorted(at for k, at in points if k == key), None, None
        for at, until in zip(times, [*times[1:], None]):
            x, y = (new if new is not None else old for new, old in zip(points[key, at], (x, y)))
            expected.append((key, at, until, x, y))
    for width in (7, 5000):
        found = in_force(rows, ["key"], "at", ["x", "y"], F.floor(F.col("at") / width)).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_moving_totals_equal_a_count_over_all_rows(spark):
    pick = random.Random(2)
    step = timedelta(hours=12)
    rows = [(i, pick.choice([1, 1, 1, 2]), START + step * pick.randint(0, 60), pick.random() < 0.3) for i in range(400)]
    rows += rows[:5]  # repeated rows count again
    found = moving_totals(
        spark.createDataFrame(rows, "id int, user int, at timestamp_ntz, bad boolean"), "user", "at", {"n": F.lit(1), "errors": F.col("bad").cast("int")}, days=3
    )
    expected = Counter()
    for i, user, at, bad in rows:
        span = [r for r in rows if r[1] == user and at - timedelta(days=3) <= r[2] <= at]
        expected[i, user, at, bad, len(span), sum(r[3] for r in span)] += 1
    assert Counter(map(tuple, found.collect())) == expected


def test_a_busy_key_is_spread_over_windows(spark):
    events = spark.range(10).selectExpr("1 AS user", "timestamp_ntz'2026-01-01' AS at")
    plan = moving_totals(events, "user", "at", {"n": F.lit(1)})._jdf.queryExecution().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(__by" in line]
    assert any("windowspecdefinition(__by#" in line and "__day#" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in windows)


def test_levels_tell_totals_from_missing_values(spark):
    docs = spark.createDataFrame([("de", "a", "x y x"), ("de", None, "x"), (None, "a", None), (None, None, "")], "lang string, source string, text string")
    tokens = F.filter(F.split("text", " "), lambda t: t != "")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in totals_by_level(docs, ["lang", "source"], tokens).collect()}
    assert found == {
        ("de", "a", False, False): (1, 3, 2),
        ("de", None, False, False): (1, 1, 1),
        (None, "a", False, False): (1, 0, 0),
        (None, None, False, False): (1, 0, 0),
        ("de", None, False, True): (2, 4, 2),
        (None, None, False, True): (2, 0, 0),
        (None, "a", True, False): (2, 3, 2),
        (None, None, True, False): (2, 1, 1),
        (None, None, True, True): (4, 4, 2),
    }
