"""A table of word totals that every micro-batch is merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.streaming.parts import PartTable
from tallyloom.streaming.sinks import claim_folder, read_batches, write_batch

#: Steps that one row of the changelog's plan expands to at most.
STEPS_A_PIECE = 100_000


class CountTable:
    """``foreachBatch`` handler that merges each batch's words into a table of totals.

    The table has one row per word and lies in hash buckets; a batch rewrites those that hold its
    words. With ``steps`` every intermediate count is published too: a total that goes from 3 to 5
    gives 4 and 5.
    """

    SCHEMA = "word string, before bigint, cnt bigint"

    def __init__(self, out_dir: str, steps: bool = False, buckets: int = 32):
        self.out_dir, self.buckets, self.query = out_dir, buckets, None
        self.table = PartTable(f"{out_dir}/totals", self.SCHEMA)
        self.steps_path = f"{out_dir}/steps" if steps else None

    def __call__(self, words: DataFrame, batch_id: int) -> None:
        spark = words.sparkSession
        claim_folder(spark, self.out_dir)
        bucket = F.pmod(F.xxhash64("word"), F.lit(self.buckets)).cast("string")
        new = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("part", bucket).persist()
        try:
            touched = [r["part"] for r in new.select("part").distinct().collect()]
            old = self.table.read(spark, touched, batch_id).select("part", "word", F.col("cnt").alias("before"))
            before = F.coalesce("before", F.lit(0))
            merged = old.join(new, ["part", "word"], "full_outer").select(
                "part", "word", before.alias("before"), (before + F.coalesce("n", F.lit(0))).alias("cnt")
            )
            self.table.replace(merged, touched, batch_id)
        finally:
            new.unpersist()
        if self.steps_path:
            write_batch(self._steps(self.table.read(spark, touched)), self.steps_path, batch_id)

    def _steps(self, totals: DataFrame) -> DataFrame:
        """Counts passed in a batch; a frequent word's are cut into pieces that go to several tasks."""
        starts = F.explode(F.sequence("before", F.col("cnt") - 1, F.lit(STEPS_A_PIECE).cast("bigint"))).alias("start")
        pieces = totals.where("cnt > before").select("word", "cnt", starts).repartition("word", "start")
        return pieces.select("word", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + STEPS_A_PIECE, "cnt"))).alias("cnt"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """``word, cnt`` after the newest batch."""
        return self.table.read(spark).select("word", "cnt")

    def steps(self, spark: SparkSession) -> DataFrame:
        """``word, cnt``: every count that a word has had."""
        return read_batches(spark, self.steps_path, "word string, cnt bigint").select("word", "cnt")
