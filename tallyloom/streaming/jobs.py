"""Streaming jobs: run a query over a landing folder (or the synthetic sentence stream)
with a checkpoint, publish through idempotent sinks, and read the published result.

``run_*`` functions start a query with the given checkpoint and trigger and wait for it
to finish. With ``available_now=True`` the query processes whatever has arrived (in as
many micro-batches as the run's limit of bytes or files asks for) and stops; run it again with the
same checkpoint to pick up where it stopped. Without it, the query runs with a
processing-time trigger until stopped; the returned sink carries it as ``.query``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.formats import pair_line
from tallyloom.functions.text import trim_control
from tallyloom.operators.filters import drop_blank
from tallyloom.streaming.count_table import CountTable
from tallyloom.streaming.counts import normalized_words, running_counts, sentence_words
from tallyloom.streaming.event_time import LastClicks, TrendingWords, UserVisits
from tallyloom.streaming.heavy import HeavyWords
from tallyloom.streaming.sinks import BatchAppender, CountPublisher, DailyTop
from tallyloom.streaming.sources import event_stream, landing_stream, phrase_events, sequence_stream, text_stream, trimmed_lines

# State of the running counts grows with the vocabulary and never expires, so it is kept
# in RocksDB (off the JVM heap, incremental checkpoints) unless the session names a store.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

# The top-words report is published at most once per trigger, and triggers are at
# least this far apart when the query runs continuously.
REPORT_INTERVAL = "20 milliseconds"


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and its published output, and how much a trigger reads.

    Set a limit of bytes or of files, not both.
    """

    checkpoint: str
    out_dir: str
    available_now: bool = True
    max_bytes_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    interval: str = REPORT_INTERVAL


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB when the session still uses the default store."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def _start(writer, run: StreamRun, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{run.checkpoint}/{name}")
    if run.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=run.interval)
    return writer.start()


def _finish(query: StreamingQuery, run: StreamRun) -> StreamingQuery:
    if run.available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def line_stream(spark: SparkSession, landing: str, run: StreamRun) -> DataFrame:
    return trimmed_lines(landing_stream(spark, landing, run.max_files_per_trigger, run.max_bytes_per_trigger))


def run_lines(spark: SparkSession, landing: str, run: StreamRun) -> BatchAppender:
    """Publish the trimmed, non-blank lines of arriving files: ``file_name, line_no, line``."""
    sink = BatchAppender(f"{run.out_dir}/lines")
    query = _start(line_stream(spark, landing, run).writeStream.foreachBatch(sink).outputMode("append"), run, "lines")
    sink.query = _finish(query, run)
    return sink


def run_counts(
    spark: SparkSession,
    landing: str,
    run: StreamRun,
    stop_words: DataFrame | None = None,
    n: int = 10,
    text_files: bool = False,
) -> CountPublisher:
    """Running word counts of arriving lines, published as an upsert log, a top n and a report.

    Without ``stop_words`` words are counted exactly as written; with them, words are
    lower-cased, trimmed and stop words removed first. ``text_files`` reads plain text instead of Parquet.
    """
    use_rocksdb_state(spark)
    if text_files:
        arriving = text_stream(spark, landing, run.max_files_per_trigger, run.max_bytes_per_trigger)
        lines = drop_blank(arriving).select(trim_control("line").alias("line"))
    else:
        lines = line_stream(spark, landing, run)
    words = sentence_words(lines)
    if stop_words is not None:
        words = normalized_words(words, stop_words)
    publisher = CountPublisher(run.out_dir, n)
    writer = running_counts(words).writeStream.foreachBatch(publisher).outputMode("update")
    publisher.query = _finish(_start(writer, run, "counts"), run)
    return publisher


def run_text_files(spark: SparkSession, landing: str, run: StreamRun, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """Words as written, normalized words, their top n and its report over arriving text files: ``job, line``.

    Both counts publish at every trigger below ``run.out_dir``; the returned lines are the newest results.
    """
    runs = [replace(run, checkpoint=f"{run.checkpoint}/{name}", out_dir=f"{run.out_dir}/{name}") for name in ("written", "normalized")]
    written = run_counts(spark, landing, runs[0], n=n, text_files=True)
    normal = run_counts(spark, landing, runs[1], stop_words, n, text_files=True)
    results = {
        "stream_word_count": written.current_counts(spark).select(pair_line("word", "cnt").alias("line")),
        "stream_normalized_count": normal.current_counts(spark).select(pair_line("word", "cnt").alias("line")),
        "stream_top_words": normal.final_top(spark).select(pair_line("word", "cnt").alias("line")),
        "stream_top_report": normal.final_report(spark).select(F.col("report").alias("line")),
    }
    return reduce(DataFrame.unionByName, [lines.select(F.lit(job).alias("job"), "line") for job, lines in results.items()])


def run_count_table(
    spark: SparkSession, landing: str, run: StreamRun, stop_words: DataFrame, steps: bool = False
) -> CountTable:
    """Normalized word counts merged into a table keyed by word; with ``steps`` also every count on the way."""
    words = normalized_words(sentence_words(line_stream(spark, landing, run)), stop_words)
    table = CountTable(f"{run.out_dir}/count-table", steps)
    table.query = _finish(_start(words.writeStream.foreachBatch(table).outputMode("append"), run, "count-table"), run)
    return table


def run_daily_top(spark: SparkSession, landing: str, run: StreamRun, stop_words: DataFrame, n: int = 10) -> DailyTop:
    """The n most frequent normalized words of each day over arriving text files, published at every trigger.

    The day is part of a file's path, see :func:`~tallyloom.streaming.sources.text_stream`.
    """
    use_rocksdb_state(spark)
    lines = drop_blank(text_stream(spark, landing, run.max_files_per_trigger, run.max_bytes_per_trigger))
    trimmed = lines.where("day IS NOT NULL").withColumn("line", trim_control("line"))
    words = normalized_words(sentence_words(trimmed, keep=("day",)), stop_words)
    top = DailyTop(run.out_dir, n)
    writer = running_counts(words, by=("day",)).writeStream.foreachBatch(top).outputMode("update")
    top.query = _finish(_start(writer, run, "daily-top"), run)
    return top


def run_trending_words(spark: SparkSession, landing: str, run: StreamRun, stop_words: DataFrame, n: int = 10) -> TrendingWords:
    """The n words of each day that rise most above their own past week; late lines correct the days they touch."""
    lines = landing_stream(spark, landing, run.max_files_per_trigger, run.max_bytes_per_trigger)
    trends = TrendingWords(run.out_dir, stop_words, n)
    trends.query = _finish(_start(lines.writeStream.foreachBatch(trends), run, "trending-words"), run)
    return trends


def run_heavy_words(spark: SparkSession, landing: str, run: StreamRun, stop_words: DataFrame, one_in: int = 1000) -> HeavyWords:
    """Normalized words that make up more than one in ``one_in`` of all, with bounds on their counts."""
    words = normalized_words(sentence_words(line_stream(spark, landing, run)), stop_words)
    heavy = HeavyWords(f"{run.out_dir}/heavy-words", one_in)
    heavy.query = _finish(_start(words.writeStream.foreachBatch(heavy), run, "heavy-words"), run)
    return heavy


def run_visits(spark: SparkSession, landing: str, run: StreamRun, gap: str = "6 hours") -> UserVisits:
    """Each user's visits over arriving event files, which may come in any order."""
    events = event_stream(spark, landing, run.max_files_per_trigger, run.max_bytes_per_trigger)
    visits = UserVisits(run.out_dir, gap)
    visits.query = _finish(_start(events.writeStream.foreachBatch(visits), run, "visits"), run)
    return visits


def run_last_clicks(spark: SparkSession, clicks: str, purchases: str, run: StreamRun, span: str = "24 hours") -> LastClicks:
    """Each purchase with its user's last click, from a folder of click files and one of purchase files.

    Each folder must receive its events in time order; the two need not keep pace.
    """
    limits = run.max_files_per_trigger, run.max_bytes_per_trigger
    streams = [event_stream(spark, folder, *limits).withColumn("kind", F.lit(kind)) for folder, kind in ((clicks, "click"), (purchases, "purchase"))]
    credits = LastClicks(run.out_dir, span)
    credits.query = _finish(_start(streams[0].unionByName(streams[1]).writeStream.foreachBatch(credits), run, "last-clicks"), run)
    return credits


def run_phrase_stream(
    spark: SparkSession, phrases: DataFrame, seed: str, events: int, run: StreamRun, count_words: bool = False
):
    """The synthetic sentence stream; publishes the events, or their running word counts."""
    use_rocksdb_state(spark)
    lines = phrase_events(sequence_stream(spark, events), phrases, seed)
    if not count_words:
        sink = BatchAppender(f"{run.out_dir}/events")
        sink.query = _finish(_start(lines.writeStream.foreachBatch(sink).outputMode("append"), run, "events"), run)
        return sink
    publisher = CountPublisher(run.out_dir)
    counts = running_counts(sentence_words(lines))
    publisher.query = _finish(_start(counts.writeStream.foreachBatch(publisher).outputMode("update"), run, "counts"), run)
    return publisher
