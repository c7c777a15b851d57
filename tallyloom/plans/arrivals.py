"""Reports over all lines that have arrived as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.dates import utc_day
from tallyloom.functions.text import trim_control
from tallyloom.operators.filters import drop_blank
from tallyloom.operators.vocabulary import daily_summaries, words_by_range
from tallyloom.session import materialize
from tallyloom.sources.side_lists import stop_list
from tallyloom.sources.tables import read_table
from tallyloom.streaming.counts import normalized_words, sentence_words


def vocabulary_by_day_range(spark: SparkSession, data_dir: str, stop_file: str = "stream_stop.txt") -> DataFrame:
    """How many different normalized words arrived in every range of days, to about one percent.

    The lines are read once, to write a summary per day; all ranges are answered from those.
    """
    lines = read_table(spark, data_dir, "stream_files", ("line", "arrived_at"), spread_rows=True)
    dated = drop_blank(lines).select(utc_day("arrived_at").alias("day"), trim_control("line").alias("line"))
    stop = stop_list(read_table(spark, data_dir, "side_files"), stop_file)
    words = normalized_words(sentence_words(dated, keep=("day",)), stop)
    return words_by_range(materialize(daily_summaries(words), "daily-vocabulary"))
