"""Where a pattern matches in a text, with column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Numbers that are added up in one go.
GROUP = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also if ``use`` needs it for every item of an array."""
    return F.transform(F.array(value), use)[0]


def _sums(numbers: Column) -> Column:
    """Running sums, by appending to an array that is copied each time: for short arrays."""
    start = F.struct(F.lit(0).alias("sum"), F.expr("cast(array() as array<int>)").alias("all"))

    def add(so_far: Column, number: Column) -> Column:
        total = so_far["sum"] + number
        return F.struct(total.alias("sum"), F.concat(so_far["all"], F.array(total)).alias("all"))

    return F.aggregate(numbers, start, add, lambda done: done["all"])


def running_sums(numbers: Column) -> Column:
    """Running sums of an array of integers: within groups first, then each group is moved to its start."""

    def by_group(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(GROUP))
        return F.transform(starts, lambda at: _sums(F.slice(all_numbers, at, F.lit(GROUP))))

    def joined(groups: Column) -> Column:
        ends = _sums(F.transform(groups, lambda g: F.coalesce(F.get(g, F.size(g) - 1), F.lit(0))))
        starts = F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1))
        return F.flatten(F.zip_with(groups, starts, lambda g, start: F.transform(g, lambda n: n + start)))

    return _with(_with(numbers, by_group), joined)


def located(text: Column, pattern: str) -> Column:
    """All matches, left to right, as array<struct<start, end, value>>; offsets count code points.

    ``split`` gives the text between matches, so each match ends where the lengths up to it
    add up to. The pattern must not match an empty string.
    """
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value")
    )

    def placed(matches: Column) -> Column:
        ends = running_sums(F.transform(matches, lambda m: m["gap"] + F.length(m["value"])))

        def hit(match: Column, end: Column) -> Column:
            return F.struct((end - F.length(match["value"])).alias("start"), end.alias("end"), match["value"].alias("value"))

        return F.zip_with(matches, ends, hit)

    return _with(F.filter(steps, lambda s: s["value"].isNotNull()), placed)


def runs_of(characters: str) -> str:
    """Start of a pattern that begins with a run of ``characters``.

    Matching is tried only at the head of a run or where the last match ended: a later start
    in a run that failed would fail as well, so one long run costs linear time.
    """
    return rf"(?:(?<![{characters}])|\G)[{characters}]++"
