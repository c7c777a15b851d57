"""Dense positions, bounded heads, weighted offsets and seeded draws against brute force."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tallyloom.operators.positions import (
    draws,
    first_rows,
    locate_positions,
    number_rows,
    weighted_starts,
)


def _rows(n):
    # repeated keys on purpose: every seventh row is a copy of the one before
    out = []
    for i in range(n):
        key = (i // 5, (i * 3) % 11, i)
        out.append(out[-1] if i % 7 == 6 else key)
    return out


def test_number_rows_dense_and_ordered(spark):
    data = _rows(200)
    df = spark.createDataFrame(data, "a long, b long, c long").repartition(6)
    numbered, ranges = number_rows(df, ["a", "b", "c"], num_ranges=5)
    got = sorted((r["position"], (r["a"], r["b"], r["c"])) for r in numbered.collect())
    assert [p for p, _ in got] == list(range(200))
    assert [k for _, k in got] == sorted(data)
    assert ranges.agg(F.sum("rows")).first()[0] == 200


def test_first_rows_holds_the_head(spark):
    data = _rows(300)
    df = spark.createDataFrame(data, "a long, b long, c long").repartition(7)
    for count in (1, 10, 64, 299, 300, 1000):
        head = first_rows(df, ["a", "b", "c"], count)
        numbered, _ = number_rows(head, ["a", "b", "c"], num_ranges=3)
        got = sorted((r["a"], r["b"], r["c"]) for r in numbered.where(F.col("position") < count).collect())
        assert got == sorted(data)[:count]


def test_weighted_starts_and_lookup(spark):
    spans = [(d, (d * 5) % 4 + 1) for d in range(3, 90, 2)]
    df = spark.createDataFrame(spans, "doc long, w long").repartition(4)
    starts, ranges = weighted_starts(df, "doc", "w", num_ranges=5)
    expected, acc = {}, 0
    for d, w in sorted(spans):
        expected[d] = acc
        acc += w
    assert {r["doc"]: r["start"] for r in starts.collect()} == expected
    positions = spark.createDataFrame([(p, 1) for p in range(acc)], "position long, weight long")
    located = {r["position"]: (r["doc"], r["offset"]) for r in locate_positions(starts, ranges, positions, "doc").collect()}
    for p in range(acc):
        doc = max(d for d in expected if expected[d] <= p)
        assert located[p] == (doc, p - expected[doc])


def test_draws_match_digest_rule(spark):
    got = {r["draw"]: r["position"] for r in draws(spark, " Ab ", 50, 977).collect()}
    for i in range(50):
        digest = hashlib.md5(f"ab:{i}".encode()).hexdigest()
        assert got[i] == int(digest[:15], 16) % 977
