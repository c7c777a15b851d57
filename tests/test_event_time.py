"""Streams whose results follow the time of their rows, against plain loops over all rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tallyloom.session import new_work_dir
from tallyloom.streaming.jobs import StreamRun, run_last_clicks, run_trending_words, run_visits
from tallyloom.streaming.parts import PartTable
from tallyloom.streaming.sources import EVENT_SCHEMA, LANDING_SCHEMA

START = datetime(2026, 3, 1, 8)


@pytest.fixture
def run(spark):
    return StreamRun(checkpoint=new_work_dir(spark, "ckpt"), out_dir=new_work_dir(spark, "out"))


def _land(spark, folder, index, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{index}")


def test_late_lines_correct_the_trends_and_are_set_apart(spark, run):
    folder, stop = new_work_dir(spark, "landing"), spark.createDataFrame([("the",)], "item string")

    def line(day, text):
        return ("f", 0, text, datetime(2026, 3, day, 12))

    def top(trends):
        return {(r.day.day, r["rank"]): (r.word, r.cnt, r.week_before, r.rise) for r in trends.top(spark).collect()}

    _land(spark, folder, 0, [line(1, "Cow cow the"), line(2, "cow moon")], LANDING_SCHEMA)
    trends = run_trending_words(spark, f"{folder}/*", run, stop, n=2)
    assert top(trends) == {(1, 1): ("cow", 2, 0, 14), (2, 1): ("moon", 1, 0, 7), (2, 2): ("cow", 1, 2, 5)}
    assert trends.late_lines(spark).count() == 0
    _land(spark, folder, 1, [line(1, "moon moon MOON"), line(9, "moon")], LANDING_SCHEMA)
    trends = run_trending_words(spark, f"{folder}/*", run, stop, n=2)
    assert top(trends) == {
        (1, 1): ("moon", 3, 0, 21),
        (1, 2): ("cow", 2, 0, 14),
        (2, 1): ("cow", 1, 2, 5),
        (2, 2): ("moon", 1, 3, 4),
        (9, 1): ("moon", 1, 1, 6),  # the week before holds the second, not the first
    }
    assert [(r.line, r.day) for r in trends.late_lines(spark).collect()] == [("moon moon MOON", date(2026, 3, 1))]


def test_visits_join_when_a_late_event_closes_the_gap(spark, run):
    folder = new_work_dir(spark, "landing")
    hour = timedelta(hours=1)
    _land(spark, folder, 0, [(1, START, 7, "view"), (2, START + 10 * hour, 7, "purchase"), (3, None, 7, "view"), (4, START, None, "view")], EVENT_SCHEMA)
    found = run_visits(spark, f"{folder}/*", run).visits(spark).collect()
    assert sorted(map(tuple, found)) == [(7, START, START, 1, 0), (7, START + 10 * hour, START + 10 * hour, 1, 1)]
    _land(spark, folder, 1, [(5, START + 5 * hour, 7, None)], EVENT_SCHEMA)
    found = run_visits(spark, f"{folder}/*", run).visits(spark).collect()
    assert list(map(tuple, found)) == [(7, START, START + 10 * hour, 3, 1)]


def test_visits_equal_a_walk_along_all_events(spark, run):
    folder, pick = new_work_dir(spark, "landing"), random.Random(6)
    rows = [(i, START + timedelta(minutes=30 * pick.randint(0, 900)), pick.choice([1, 1, 2]), pick.choice(["view", "purchase"])) for i in range(150)]
    for index in range(3):
        _land(spark, folder, index, rows[index::3], EVENT_SCHEMA)
    run.max_files_per_trigger = 1
    expected = []
    for user in (1, 2):
        visit = []
        for _, ts, _, kind in sorted((r for r in rows if r[2] == user), key=lambda r: r[1]) + [(0, datetime.max, 0, "")]:
            if visit and ts - visit[-1][0] > timedelta(hours=6):
                expected.append((user, visit[0][0], visit[-1][0], len(visit), sum(k == "purchase" for _, k in visit)))
                visit = []
            visit.append((ts, kind))
    visits = run_visits(spark, f"{folder}/*", run)
    assert sorted(map(tuple, visits.visits(spark).collect())) == sorted(expected)


@pytest.mark.parametrize("ahead", ["click", "purchase", "neither"])
def test_last_clicks_do_not_depend_on_which_stream_is_ahead(spark, run, ahead):
    folder, pick = new_work_dir(spark, "landing"), random.Random(9)
    rows = sorted((START + timedelta(hours=pick.randint(0, 200)), i, pick.choice([1, 1, 2]), pick.choice(["click", "purchase"])) for i in range(120))
    rows += [rows[-1]]  # a repeated row
    kinds = {k: [(i, ts, user, kind) for ts, i, user, kind in rows if kind == k] for k in ("click", "purchase")}
    cuts = {k: (90 if k == ahead else 10 if ahead != "neither" else 30) for k in kinds}
    for part in range(2):
        for kind, its in kinds.items():
            _land(spark, f"{folder}/{kind}", part, its[cuts[kind] :] if part else its[: cuts[kind]], EVENT_SCHEMA)
        credits = run_last_clicks(spark, f"{folder}/click/*", f"{folder}/purchase/*", run)
    expected = Counter()
    for i, ts, user, _ in kinds["purchase"]:
        fitting = [(at, c) for c, at, u, _ in kinds["click"] if u == user and ts - timedelta(hours=24) <= at <= ts]
        at, click = max(fitting, default=(None, None))
        expected[i, user, ts, click, at] += 1
    assert Counter(map(tuple, credits.credits(spark).collect())) == expected
    given = Counter(map(tuple, credits.given_out(spark).collect()))
    assert given and given <= expected
    kept = credits._open(spark).where("kind = 'click'").count()
    assert kept < len(kinds["click"]) / 2


def test_only_touched_parts_are_written(spark):
    table = PartTable(new_work_dir(spark, "parts"), "x int")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "x int, part string")

    table.replace(rows((1, "a"), (2, "b")), ["a", "b"], 0)
    table.replace(rows((3, "b"), (4, "c")), ["b", "c"], 1)
    table.replace(rows(), ["c"], 2)
    table.replace(rows((9, "c")), ["c"], 2)  # a replayed batch changes nothing
    assert table.places(spark) == {"a": 0, "b": 1}
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (3, "b")]
    assert sorted(map(tuple, table.read(spark, before=2).collect())) == [(1, "a"), (3, "b"), (4, "c")]
    assert [tuple(r) for r in table.read(spark, ["b", "z"]).collect()] == [(3, "b")]
