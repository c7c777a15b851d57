from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from tallyloom.llm.located import GROUP, located


def test_places_of_many_matches(spark):
    texts = ["", "no match", "7", "é1😀22 " * GROUP, "a 1 " * (GROUP // 2), "12 " * GROUP + "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in rows.select("i", located(F.col("t"), "[0-9]+").alias("hits")).collect():
        expected = [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", texts[r.i])]
        assert [tuple(h) for h in r.hits] == expected


def test_time_grows_with_the_number_of_matches(spark):
    def seconds(count):
        rows = spark.range(1).select(F.repeat(F.lit("12345 "), count).alias("t"))
        start = time.perf_counter()
        assert rows.select(F.size(located(F.col("t"), "[0-9]+"))).first()[0] == count
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(400_000) < 30  # in a quadratic time this would take over an hour
