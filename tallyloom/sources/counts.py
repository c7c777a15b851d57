"""Saved count files: lines ``word<TAB>count`` written by an earlier count job.

A line is cut at its first tab. The word is kept exactly (it may be empty or hold
spaces); the count must be a decimal integer (optional leading minus, digits only) that
fits 64 bits. Anything else is an invalid line and is set aside with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNT = r"^-?[0-9]+\z"


def parse_counts(count_lines: DataFrame) -> DataFrame:
    """All lines with their parse: ``file, offset, line, word, cnt, reason`` (reason null when valid)."""
    line = F.col("line")
    tab = F.instr(line, "\t")
    rest = F.when(tab > 0, F.substr(line, tab + 1))
    cnt = F.when(rest.rlike(_COUNT), rest.try_cast("bigint"))
    reason = (
        F.when(tab == 0, F.lit("no tab"))
        .when(F.instr(rest, "\t") > 0, F.lit("second tab"))
        .when(F.length(rest) == 0, F.lit("empty count"))
        .when(~rest.rlike(_COUNT), F.lit("count is not an integer"))
        .when(cnt.isNull(), F.lit("count does not fit 64 bits"))
    )
    return count_lines.select(
        "file",
        "offset",
        "line",
        F.when(tab > 0, line.substr(F.lit(1), tab - 1)).alias("word"),
        cnt.alias("cnt"),
        reason.alias("reason"),
    )


def read_counts(count_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split count lines into ``(valid, invalid)``.

    valid: ``file, offset, word, cnt``; invalid: ``file, offset, line, reason``.
    """
    parsed = parse_counts(count_lines)
    valid = parsed.where(F.col("reason").isNull()).select("file", "offset", "word", "cnt")
    invalid = parsed.where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")
    return valid, invalid


def read_count_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """:func:`read_counts` for count files on disk. Text files don't give byte offsets, so ``offset`` is null."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return read_counts(lines.select(F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("offset"), F.col("value").alias("line")))
