"""Summaries of fixed size against exact counts."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from tallyloom.operators.vocabulary import daily_summaries, merged_summaries, words_by_range
from tallyloom.session import new_work_dir
from tallyloom.streaming.heavy import HeavyWords


def test_words_of_any_range_come_from_daily_summaries(spark):
    days = [date(2026, 1, d) for d in (1, 2, 5)]
    words = {day: {f"w{i}" for i in range(4000 * n, 4000 * n + 9000)} | {""} for n, day in enumerate(days)}
    rows = [(day, word) for day in days for word in sorted(words[day])] + [(None, "x"), (days[0], None)]
    frame = spark.createDataFrame(rows, "day date, word string")
    halves = daily_summaries(frame.where("word < 'w5'")).unionByName(daily_summaries(frame.where("word >= 'w5'")))
    found = {(r.first_day, r.last_day): r.words for r in words_by_range(merged_summaries(halves)).collect()}
    assert len(found) == 6
    for (first, last), count in found.items():
        exact = len(set().union(*(words[d] for d in days if first <= d <= last)))
        assert abs(count - exact) <= 0.05 * exact
    assert words_by_range(daily_summaries(frame.limit(0))).count() == 0


def test_bounds_hold_with_few_counters(spark):
    pick = random.Random(3)
    heavy = HeavyWords(new_work_dir(spark, "heavy"), one_in=20)
    exact = Counter()
    for batch in range(6):
        words = [pick.choice(["often", "also", "fair"]) if pick.random() < 0.3 else f"rare{pick.randint(0, 900)}" for _ in range(1500)]
        exact.update(words)
        rows = spark.createDataFrame([(w,) for w in words], "word string")
        heavy(rows, batch)
        heavy(rows, batch)  # a replayed batch changes nothing
        total = sum(exact.values())
        found = {r.word: (r.at_least, r.at_most) for r in heavy.heavy(spark).collect()}
        assert {w for w, n in exact.items() if n > total / 20} <= set(found) <= {w for w, n in exact.items() if n > total / 40}
        for word, (low, high) in found.items():
            assert low <= exact[word] <= high <= low + total / 40
    assert 0 < high - low  # counters were given up
    assert spark.read.parquet(f"{heavy.out_dir}/counters/batch_id=5").count() <= 80
