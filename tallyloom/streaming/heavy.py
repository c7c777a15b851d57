"""Frequent words of an endless stream, with a fixed number of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.streaming.sinks import claim_folder, newest_batch, write_batch


class HeavyWords:
    """``foreachBatch`` handler for ``word`` rows: words with more than one in ``one_in`` occurrences.

    A batch's exact counts are added to the counters. If that gives more than ``4 * one_in`` counters, the
    greatest count beyond that number is taken off all of them, and those left with nothing go. Every
    such cut takes as much off each of the many counters, so all cuts together stay below a
    quarter of the share that is looked for. A word's true count lies between its counter and its
    counter plus the cuts. Only counters and a total are kept, whatever the vocabulary.
    """

    COUNTERS = "word string, cnt bigint"
    TOTALS = "seen bigint, cut bigint"
    HEAVY = "word string, at_least bigint, at_most bigint"

    def __init__(self, out_dir: str, one_in: int = 1000):
        self.out_dir, self.one_in, self.most, self.query = out_dir, one_in, 4 * one_in, None

    def __call__(self, words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        claim_folder(spark, self.out_dir)
        before = newest_batch(spark, f"{self.out_dir}/totals", self.TOTALS, batch_id).first() or (0, 0)
        old = newest_batch(spark, f"{self.out_dir}/counters", self.COUNTERS, batch_id)
        fresh = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).persist()
        try:
            seen = before[0] + (fresh.agg(F.sum("cnt")).first()[0] or 0)
            merged = old.unionByName(fresh).groupBy("word").agg(F.sum("cnt").alias("cnt"))
            greatest = merged.orderBy(F.desc("cnt"), "word").limit(self.most + 1).collect()  # a fixed number of rows
        finally:
            fresh.unpersist()
        off = greatest[-1]["cnt"] if len(greatest) > self.most else 0
        cut = before[1] + off
        kept = [(r["word"], r["cnt"] - off) for r in greatest if r["cnt"] > off]
        heavy = [(word, cnt, cnt + cut) for word, cnt in kept if (cnt + cut) * self.one_in > seen]
        # The totals come last: a batch that was cut short starts from the ones before it.
        for name, rows, schema in (("counters", kept, self.COUNTERS), ("heavy", heavy, self.HEAVY), ("totals", [(seen, cut)], self.TOTALS)):
            write_batch(spark.createDataFrame(rows, schema).coalesce(1), f"{self.out_dir}/{name}", batch_id)

    def heavy(self, spark: SparkSession) -> DataFrame:
        """``word, at_least, at_most`` after the newest batch."""
        return newest_batch(spark, f"{self.out_dir}/heavy", self.HEAVY)
