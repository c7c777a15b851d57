"""Numbers of different words for any range of days, from one small summary per day.

A summary is a HyperLogLog sketch. The union of sketches is the sketch of all their words, so no range needs the
words again, and summaries of later deliveries are merged with what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2^14 registers of one byte: a standard error of 0.8 percent.
REGISTER_BITS = 14


def daily_summaries(words: DataFrame, register_bits: int = REGISTER_BITS) -> DataFrame:
    """``words`` (day, word) -> (day, summary). Sketches skip empty texts, so words go in as hashes."""
    known = words.where("day IS NOT NULL AND word IS NOT NULL")
    return known.groupBy("day").agg(F.hll_sketch_agg(F.xxhash64("word"), register_bits).alias("summary"))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per day where several deliveries left one each."""
    return summaries.groupBy("day").agg(F.hll_union_agg("summary").alias("summary"))


def words_by_range(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day, words`` for every two days of ``summaries``, which has one row per day.

    A first day walks through the days after it and adds one summary at a time.
    """
    days = [F.lit(r["day"]) for r in summaries.select("day").collect()]  # one per day
    firsts = F.filter(F.array(*days).cast("array<date>"), lambda first: first <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = summaries.select("day", "summary", F.explode(firsts).alias("first_day"))
    words = F.hll_sketch_estimate(F.hll_union_agg("summary").over(so_far))
    return spans.select("first_day", F.col("day").alias("last_day"), words.alias("words"))
