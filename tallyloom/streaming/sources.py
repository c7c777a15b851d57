"""Streaming sources: lines of files landing in a watched folder, and the synthetic
sentence stream drawn from a phrase table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyloom.functions.digest import draw_position, seed_text
from tallyloom.functions.text import trim_control
from tallyloom.operators.joins import small_side_join

# Files dropped into the landing folder are Parquet with these columns.
LANDING_SCHEMA = "file_name string, line_no int, line string, arrived_at timestamp"
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def _limited(spark: SparkSession, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader


def landing_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Rows of files arriving in ``folder`` (any depth under a ``*`` glob), oldest files first.

    Spark records which files each micro-batch read in the query's checkpoint, so a
    restarted query reads every file exactly once. A file delivered twice under two
    names is read twice, as it should be.
    """
    return _limited(spark, max_files_per_trigger, max_bytes_per_trigger).schema(LANDING_SCHEMA).parquet(folder)


def event_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Events of Parquet files arriving in ``folder``."""
    return _limited(spark, max_files_per_trigger, max_bytes_per_trigger).schema(EVENT_SCHEMA).parquet(folder)


def text_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of text files arriving in ``folder``: ``day, line``; a line ends at LF, CR or CRLF.

    ``day`` is the date in the file's path (``.../day=2026-01-31/...``), null without one.
    """
    rows = _limited(spark, max_files_per_trigger, max_bytes_per_trigger).text(folder)
    day = F.regexp_extract(F.col("_metadata.file_path"), "/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    return rows.select(day.alias("day"), F.col("value").alias("line"))


def trimmed_lines(rows: DataFrame) -> DataFrame:
    """Lines trimmed of characters up to U+0020; lines left empty are dropped."""
    return rows.select("file_name", "line_no", trim_control("line").alias("line")).where(F.length("line") > 0)


def indexed_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases numbered from 0 in ``phrase_id`` order: ``idx, phrase_id, phrase``.

    The phrase table is a fixed, small table; numbering it needs one ordered pass.
    """
    w = Window.orderBy("phrase_id")
    return phrases.select((F.row_number().over(w) - 1).cast("bigint").alias("idx"), "phrase_id", "phrase")


def phrase_events(events: DataFrame, phrases: DataFrame, seed: str, seq: str = "value") -> DataFrame:
    """Event ``i`` takes the phrase at index digest(seed:i) mod m: ``seq, phrase_id, line``.

    Works on a stream of sequence numbers (the rate sources) or a batch of them alike;
    the phrase table is joined from a size-checked broadcast.
    """
    indexed = indexed_phrases(phrases)
    m = indexed.count()
    if m == 0:
        raise ValueError("the phrase table is empty")
    keyed = events.select(
        F.col(seq).cast("bigint").alias("seq"),
        draw_position(seed_text(seed), F.col(seq).cast("bigint"), F.lit(m)).alias("idx"),
    )
    joined = small_side_join(keyed, indexed, "idx", "inner")
    return joined.select("seq", "phrase_id", F.col("phrase").alias("line"))


def sequence_stream(spark: SparkSession, events: int, partitions: int | None = None) -> DataFrame:
    """A stream of sequence numbers 0..events-1 in one micro-batch (``value``).

    Uses the ``rate-micro-batch`` source, which generates rows per batch independent of
    wall-clock time; run it with an ``availableNow`` trigger for a bounded run.
    """
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(events))
        .option("numPartitions", str(parts))
        .load()
        .select("value")
    )
