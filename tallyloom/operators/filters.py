"""Row filters and token normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import trim_control
from tallyloom.operators.joins import small_side_join


def normalize(df: DataFrame, col: str = "word", lower: bool = True, trim: bool = True) -> DataFrame:
    """Lower-case (Unicode, locale-independent) and/or trim characters up to U+0020."""
    expr = F.col(col)
    if lower:
        expr = F.lower(expr)
    if trim:
        expr = trim_control(expr)
    return df.withColumn(col, expr)


def drop_blank(df: DataFrame, col: str = "line", trim: bool = True) -> DataFrame:
    """Keep rows whose ``col`` is not empty (after trimming characters up to U+0020)."""
    value = trim_control(col) if trim else F.col(col)
    return df.where(F.length(value) > 0)


def drop_stop_words(
    df: DataFrame,
    col: str,
    stop_words: DataFrame | Sequence[str],
    lower: bool = True,
    trim: bool = True,
) -> DataFrame:
    """Drop rows whose ``col``, lower-cased and/or trimmed, equals a stop word.

    The token itself passes on unchanged. A literal list becomes an ``IN`` set inside
    the scan stage; a stop-word table (column ``item``) is anti-joined, broadcast when
    its size is checked to be small.
    """
    key = F.col(col)
    if lower:
        key = F.lower(key)
    if trim:
        key = trim_control(key)
    if not isinstance(stop_words, DataFrame):
        return df.where(~key.isin(list(stop_words)))
    keyed = df.withColumn("__stop_key", key)
    kept = small_side_join(keyed, stop_words.select(F.col("item").alias("__stop_key")), "__stop_key", "left_anti")
    return kept.drop("__stop_key")
