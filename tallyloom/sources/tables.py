"""Locating the input tables: one Parquet file (or folder) per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input arrived in fewer splits than cores.

    A table stored as one unsplittable file (one Parquet row group) is read by a single
    task, which would then tokenize or parse the whole table alone. Large inputs arrive
    in many more splits than there are cores, so for them this adds no exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def small_parts(df: DataFrame, parts: int = 8) -> int:
    """Number of partitions for steps whose memory grows with the rows of a task: ``parts`` for each split of ``df``."""
    return max(df.sparkSession.sparkContext.defaultParallelism, parts * df.rdd.getNumPartitions())


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: tuple[str, ...] | None = None,
    spread_rows: bool = False,
    row_identity: bool = False,
) -> DataFrame:
    """Read one table.

    ``columns`` prunes the scan; ``spread_rows`` applies :func:`spread`; ``row_identity``
    adds ``row_file`` (a hash of the file path) and ``row_index`` (the row's index in its
    file), which tell apart rows that are otherwise equal, the same way on every run.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    if row_identity:
        df = df.select(
            "*",
            F.xxhash64(F.col("_metadata.file_path")).alias("row_file"),
            F.col("_metadata.row_index").alias("row_index"),
        )
    return spread(df) if spread_rows else df
