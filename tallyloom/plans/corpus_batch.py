"""The word counts and top words of a text corpus in one run, from text files to text files.

The input is UTF-8 text files, or folders of them; a line ends at LF, CR or CRLF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.formats import colon_line
from tallyloom.operators.ranking import top_distinct_counts, top_n
from tallyloom.plans.corpus import count_filtered_words, count_no_digit_words, count_whitespace_words, print_report
from tallyloom.session import materialize
from tallyloom.sources.counts import read_count_files
from tallyloom.sources.sinks import read_lines_back, require_new, write_lines, write_pairs
from tallyloom.sources.tables import spread

JOBS = ("word_count", "word_count_filtered", "top_words", "top_words_no_digits", "top_words_distinct_counts")


def run(spark: SparkSession, in_path: str, out_dir: str, n: int = 10) -> DataFrame:
    """Write each job's lines to ``out_dir/<job>``, print the report and return all lines: ``job, line``.

    Lines are ``word<TAB>count``, those of ``top_words_no_digits`` ``word: count``. The greatest distinct
    counts come from the count files that the run has just written. Nothing is written if a job's folder exists.
    """
    require_new(spark, [f"{out_dir}/{job}" for job in JOBS])
    lines = spread(spark.read.text(in_path).select(F.col("value").alias("line")))
    write_pairs(count_whitespace_words(lines), "word", "cnt", f"{out_dir}/word_count")
    write_pairs(count_filtered_words(lines), "word", "cnt", f"{out_dir}/word_count_filtered")
    filtered, _ = read_count_files(spark, f"{out_dir}/word_count_filtered")
    top = materialize(top_n(filtered.select("word", "cnt"), "word", n, ties="desc"))
    write_pairs(top.orderBy(F.desc("rank")).coalesce(1), "word", "cnt", f"{out_dir}/top_words")
    report = materialize(top_n(count_no_digit_words(lines), "word", n, ties="asc"))
    write_lines(report.orderBy("rank").coalesce(1), colon_line("word", "cnt"), f"{out_dir}/top_words_no_digits")
    print_report(report)
    distinct = materialize(top_distinct_counts(filtered, "word", n))
    write_pairs(distinct.orderBy("rank").coalesce(1), "word", "cnt", f"{out_dir}/top_words_distinct_counts")
    written = [read_lines_back(spark, f"{out_dir}/{job}").select(F.lit(job).alias("job"), "line") for job in JOBS]
    return reduce(DataFrame.unionByName, written)
