"""``foreachBatch`` handlers for results that follow the time of the rows, however late a row is read.

Spark drops rows that come after the watermark from its own windows. Here the state is a table
in parts by day, so a late row costs a rewrite of its day and changes what it should.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.functions.text import trim_control
from tallyloom.operators.filters import drop_blank
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.timeline import in_force
from tallyloom.streaming.counts import normalized_words, sentence_words
from tallyloom.streaming.parts import PartTable, day_part
from tallyloom.streaming.sinks import claim_folder, newest_batch, read_batches, write_batch


class TrendingWords:
    """The words of each day that rise most above their week before, over lines with ``arrived_at``.

    Rise is seven times the day's count minus the count of the ``DAYS`` days before. Each batch adds
    its counts to the days of its lines and publishes the trends of these days and of those whose
    past week they belong to. A day is closed once a batch has read a line of a later day; lines that
    come after that are counted too, and stored apart in ``late_lines``.
    """

    DAYS = 7
    LINE = "file_name string, line_no int, line string, arrived_at timestamp, day date"
    LATEST = "latest date"

    def __init__(self, out_dir: str, stop_words: DataFrame, n: int = 10):
        self.out_dir, self.stop_words, self.n, self.query = out_dir, stop_words, n, None
        self.counts = PartTable(f"{out_dir}/counts", "day date, word string, cnt bigint")
        self.trends = PartTable(f"{out_dir}/trends", "day date, rank int, word string, cnt bigint, week_before bigint, rise bigint")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        claim_folder(spark, self.out_dir)
        lines = lines.withColumn("day", utc_day("arrived_at"))
        days = {r["day"] for r in lines.select("day").distinct().collect()} - {None}  # one row per day
        if not days:
            return
        closed = newest_batch(spark, f"{self.out_dir}/latest", self.LATEST, batch_id).agg(F.max("latest")).first()[0]
        write_batch(lines.where(F.col("day") < F.lit(closed).cast("date")), f"{self.out_dir}/late", batch_id)
        words = normalized_words(
            sentence_words(drop_blank(lines).withColumn("line", trim_control("line")), keep=("day",)), self.stop_words
        )
        fresh = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
        touched = [day.isoformat() for day in days]
        before = self.counts.read(spark, touched, batch_id).drop("part")
        merged = before.unionByName(fresh).groupBy("day", "word").agg(F.sum("cnt").alias("cnt"))
        self.counts.replace(merged.withColumn("part", day_part()), touched, batch_id)
        self._publish(spark, days, batch_id)
        latest = max(days | {closed} - {None})
        write_batch(spark.createDataFrame([(latest,)], self.LATEST).coalesce(1), f"{self.out_dir}/latest", batch_id)

    def _publish(self, spark: SparkSession, days: set, batch_id: int) -> None:
        """Trends of every day that has words and lies on one of ``days`` or up to a week after."""
        known = {part: date.fromisoformat(part) for part in self.counts.places(spark)}
        changed = [p for p, day in known.items() if any(0 <= (day - d).days <= self.DAYS for d in days)]
        needed = [p for p, day in known.items() if any(0 <= (known[c] - day).days <= self.DAYS for c in changed)]
        week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-self.DAYS, -1)
        counts = self.counts.read(spark, needed).withColumn("week_before", F.coalesce(F.sum("cnt").over(week), F.lit(0)))
        rising = counts.where(F.col("part").isin(changed)).withColumn("rise", self.DAYS * F.col("cnt") - F.col("week_before"))
        top = top_n_per_group(rising.where("rise > 0"), ["day"], "word", self.n, ties="desc", cnt="rise")
        self.trends.replace(top.select("day", "rank", "word", "cnt", "week_before", "rise", "part"), changed, batch_id)

    def top(self, spark: SparkSession) -> DataFrame:
        """``day, rank, word, cnt, week_before, rise`` after the newest batch."""
        return self.trends.read(spark).drop("part")

    def late_lines(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.out_dir}/late", self.LINE).drop("batch_id")


class UserVisits:
    """Visits: runs of a user's events in which each comes at most ``gap`` after the one before.

    Events of one user inside a slot of time no longer than ``gap`` always share a visit. So the
    state is one row per user and slot, to which a batch only adds, and a late event needs no special
    care. Slots are joined into visits on reading: far fewer rows than events, also for a busy user.
    """

    SLOTS = "user_id bigint, slot timestamp_ntz, started timestamp_ntz, ended timestamp_ntz, events bigint, purchases bigint"

    def __init__(self, out_dir: str, gap: str = "6 hours"):
        self.out_dir, self.gap, self.query = out_dir, gap, None
        self.slots = PartTable(f"{out_dir}/slots", self.SLOTS)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        claim_folder(spark, self.out_dir)
        known = events.where("ts IS NOT NULL AND user_id IS NOT NULL")
        slots = known.groupBy("user_id", F.window("ts", self.gap).alias("w")).agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        fresh = slots.select("user_id", F.col("w.start").alias("slot"), "started", "ended", "events", "purchases")
        touched = [r["part"] for r in known.select(day_part(F.window("ts", self.gap)["start"]).alias("part")).distinct().collect()]
        merged = self.slots.read(spark, touched, batch_id).drop("part").unionByName(fresh).groupBy("user_id", "slot").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
        )
        self.slots.replace(merged.withColumn("part", day_part("slot")), touched, batch_id)

    def visits(self, spark: SparkSession) -> DataFrame:
        """``user_id, started, ended, events, purchases`` after the newest batch."""
        in_time = Window.partitionBy("user_id").orderBy("slot")
        apart = F.col("started") - F.lag("ended").over(in_time) > F.expr(f"INTERVAL {self.gap}")
        marked = self.slots.read(spark).withColumn("new", F.when(apart, 1).otherwise(0))
        numbered = marked.withColumn("visit", F.sum("new").over(in_time))
        return numbered.groupBy("user_id", "visit").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
        ).drop("visit")


class LastClicks:
    """Each purchase with its user's last click in the ``span`` before it, from two streams.

    The rows of both streams carry ``kind`` ('click' or 'purchase'); each stream is in time order, but
    either may run ahead. A purchase is given out once a later click has been read, because no
    earlier click can follow. Until then it waits. Clicks are kept while a purchase that waits or
    may still come can use them. A join of the two streams in Spark would list every pair of click and purchase
    within the span first, and would keep the last purchases for ever.
    """

    ROW = "kind string, event_id bigint, user_id bigint, ts timestamp_ntz"
    CREDIT = "purchase_id bigint, user_id bigint, purchased_at timestamp_ntz, click_id bigint, clicked_at timestamp_ntz"
    READ_TO = "clicks_to timestamp_ntz, purchases_to timestamp_ntz"

    def __init__(self, out_dir: str, span: str = "24 hours"):
        self.out_dir, self.span, self.query = out_dir, span, None

    def _credited(self, purchases: DataFrame, clicks: DataFrame) -> DataFrame:
        """One row per purchase row; a click at the same instant counts, of several the greatest id."""
        points = clicks.unionByName(purchases).groupBy("user_id", "ts").agg(
            F.max(F.when(F.col("kind") == "click", F.struct("ts", "event_id"))).alias("click")
        )
        latest = in_force(points, ["user_id"], "ts", ["click"], F.to_date("ts"))
        recent = F.when(F.col("click.ts") >= F.col("ts") - F.expr(f"INTERVAL {self.span}"), F.col("click"))
        found = purchases.join(latest.select("user_id", "ts", recent.alias("click")), ["user_id", "ts"])
        return found.select(
            F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchased_at"),
            F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("clicked_at"),
        )

    def _open(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Waiting purchases and kept clicks."""
        return newest_batch(spark, f"{self.out_dir}/open", self.ROW, before)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        claim_folder(spark, self.out_dir)
        rows = rows.where("ts IS NOT NULL AND user_id IS NOT NULL").select("kind", "event_id", "user_id", "ts")
        reach = [F.max(F.when(F.col("kind") == kind, F.col("ts"))) for kind in ("click", "purchase")]
        old = newest_batch(spark, f"{self.out_dir}/read-to", self.READ_TO, batch_id)
        new = rows.agg(*[r.alias(name) for r, name in zip(reach, ("clicks_to", "purchases_to"))])
        read_to = old.unionByName(new).agg(F.max("clicks_to").alias("clicks_to"), F.max("purchases_to").alias("purchases_to"))
        clicks_to, purchases_to = read_to.first()
        everything = self._open(spark, batch_id).unionByName(rows)
        clicks, purchases = (everything.where(F.col("kind") == kind) for kind in ("click", "purchase"))
        due = F.coalesce(F.col("ts") < F.lit(clicks_to).cast("timestamp_ntz"), F.lit(False))
        write_batch(self._credited(purchases.where(due), clicks), f"{self.out_dir}/credits", batch_id)
        # Purchases that wait are not before the last click, and those to come not before the last purchase.
        needed_from = None if None in (clicks_to, purchases_to) else min(clicks_to, purchases_to)
        old_click = F.col("ts") < F.lit(needed_from).cast("timestamp_ntz") - F.expr(f"INTERVAL {self.span}")
        kept = clicks.where(~F.coalesce(old_click, F.lit(False)))
        write_batch(kept.unionByName(purchases.where(~due)), f"{self.out_dir}/open", batch_id)
        write_batch(spark.createDataFrame([(clicks_to, purchases_to)], self.READ_TO).coalesce(1), f"{self.out_dir}/read-to", batch_id)

    def given_out(self, spark: SparkSession) -> DataFrame:
        """Purchases whose last click can't change any more."""
        return read_batches(spark, f"{self.out_dir}/credits", self.CREDIT).drop("batch_id")

    def credits(self, spark: SparkSession) -> DataFrame:
        """All purchases read so far; those that still wait have the last click read so far."""
        rows = self._open(spark)
        waiting = self._credited(rows.where("kind = 'purchase'"), rows.where("kind = 'click'"))
        return self.given_out(spark).unionByName(waiting)
