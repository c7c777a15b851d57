"""Side files: stop-word lists and delimiter sets, one entry per line.

The side-file table holds ``file_name, line_no, entry``. Stop lists are used exactly as
stored (an entry ``The`` or ``with `` never matches a lower-cased, trimmed token); a
delimiter file contributes every character of every entry, plus LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import char_class_pattern

DELIMITER_FILE = "delimiters.txt"


def read_side_list(side_files: DataFrame) -> DataFrame:
    """Every side file as a set: ``file_name, item``.

    Stop-word files give their distinct entries as stored; the delimiter file gives each
    distinct character of its entries plus LF.
    """
    words = side_files.where(F.col("file_name") != DELIMITER_FILE).select(
        "file_name", F.col("entry").alias("item")
    )
    chars = delimiter_chars(side_files).select(F.lit(DELIMITER_FILE).alias("file_name"), "item")
    return words.unionByName(chars).distinct()


def stop_list(side_files: DataFrame, file_name: str) -> DataFrame:
    """Distinct entries of one stop-word file: ``item``."""
    return side_files.where(F.col("file_name") == file_name).select(F.col("entry").alias("item")).distinct()


def delimiter_chars(side_files: DataFrame, file_name: str = DELIMITER_FILE) -> DataFrame:
    """Distinct characters of a delimiter file, plus LF: ``item``."""
    entries = side_files.where((F.col("file_name") == file_name) & (F.length("entry") > 0))
    # One row per code point: substring positions 1..length.
    chars = entries.select(
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("entry")), lambda i: F.substring(F.col("entry"), i, 1))
        ).alias("item")
    )
    return chars.unionByName(entries.sparkSession.createDataFrame([("\n",)], "item string")).distinct()


def delimiter_token_pattern(side_files: DataFrame, file_name: str = DELIMITER_FILE) -> str:
    """A token pattern for the delimiter file: maximal runs of non-delimiter characters.

    The distinct characters, at most as many as Unicode has, are brought to the driver
    once, and the plan then carries the set as one regex literal.
    """
    return char_class_pattern(r["item"] for r in delimiter_chars(side_files, file_name).collect())
