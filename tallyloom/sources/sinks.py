"""Text and table sinks.

Text exports are plain text (never CSV, which would quote empty keys and keys with
quotes). Lines end with LF; a target folder that already exists is an error, so a job
never mixes its output with an earlier run's.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.formats import pair_line


def require_new(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail if any of the paths exists, before a job with several outputs writes the first."""
    for path in paths:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
            raise FileExistsError(path)


def write_lines(df: DataFrame, line: F.Column | str, path: str) -> None:
    """Write one text line per row into a new folder ``path``."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines into a new folder.

    A key holding a tab or LF cannot be read back as one pair, so it fails the job
    before anything is written.
    """
    bad = F.col(key).rlike("[\t\n]")
    checked = df.select(
        F.when(bad, F.raise_error(F.concat(F.lit("key holds a tab or LF: "), F.col(key))))
        .otherwise(pair_line(key, value))
        .alias("value")
    )
    write_lines(checked, "value", path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder written by :func:`write_lines`: ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Keep rejected input rows, with their reason, as a Parquet table."""
    df.write.mode("errorifexists").parquet(path)
