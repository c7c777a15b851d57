"""Running counts in document order and numbering under heavy copies, against brute force."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from tallyloom.operators.positions import number_rows, ordered_rows, row_range
from tallyloom.operators.ranking import running_counts
from tallyloom.operators.tokenize import tokenize


def _corpus(rng):
    rows, line_id = [], 0
    for doc in range(1, 4):
        for line_no in range(0, 60, rng.choice([1, 2])):
            line_id += 1
            words = " ".join(rng.choice(["the", "the", "the", "cow", "moon", "a"]) for _ in range(rng.randint(0, 6)))
            for _ in range(rng.choice([1, 1, 1, 2, 5])):  # copies of a stored row
                rows.append((line_id, doc, line_no, words))
    return rows


def _brute(rows):
    seen = collections.Counter()
    out = collections.Counter()
    for line_id, _, _, text in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        for pos, word in enumerate(text.split()):
            seen[word] += 1
            out[(line_id, pos, word, seen[word])] += 1
    return out


def test_running_counts_with_copies_and_a_frequent_word(spark):
    rows = _corpus(random.Random(11))
    df = spark.createDataFrame(rows, "line_id long, doc_id long, line_no long, line string").repartition(5)
    lines = ordered_rows(df, ["doc_id", "line_no", "line_id"])
    got = running_counts(tokenize(lines, "line", "whitespace", keep=("line_id", "at")))
    result = collections.Counter((r["line_id"], r["pos"], r["word"], r["cnt"]) for r in got.collect())
    assert result == _brute(rows)


def test_a_much_copied_line_is_counted_in_many_ranges(spark):
    df = spark.createDataFrame([(1, i, "moon moon") for i in range(400)], "line_id long, copy long, line string")
    lines = ordered_rows(df.repartition(4), ["line_id", "copy"], num_ranges=8)
    tokens = tokenize(lines, "line", "whitespace", keep=("at",))
    assert sorted(r["cnt"] for r in running_counts(tokens).collect()) == list(range(1, 801))
    largest = tokens.groupBy("word", row_range("at")).count().agg(F.max("count")).first()[0]
    assert largest < 200


def test_numbering_splits_a_large_group_of_copies(spark):
    rows = [(7, 0, i) for i in range(300)] + [(k, 1, 1000 + k) for k in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, line_no long, row_index long").repartition(4)
    numbered, ranges = number_rows(df, ["doc_id", "line_no", "row_index"], num_ranges=6)
    assert sorted(r["position"] for r in numbered.collect()) == list(range(900))
    biggest = ranges.agg(F.max("rows")).first()[0]
    assert biggest < 300  # the 300 copies of (7, 0) do not sit in one range
