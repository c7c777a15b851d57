"""Totals of several grouping levels from one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_by_level(df: DataFrame, dimensions: Sequence[str], tokens: Column, rows: str = "documents") -> DataFrame:
    """Rows, tokens and different tokens for every combination of ``dimensions``, totals included.

    ``dimensions..., all_<dimension>s..., <rows>, words, distinct_words``. Where ``all_...`` is true the row spans
    all values of that column, which is then null; a null beside false is a missing value.

    The table is read once: each row gives its tokens and one null that stands for the row itself.
    They are counted before the levels are formed, so a frequent token moves once per task and group.
    """
    items = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tokens, F.array().cast("array<string>"))))
    counted = df.select(*dimensions, items.alias("__item")).groupBy(*dimensions, "__item").agg(F.count(F.lit(1)).alias("__n"))
    marks = [F.grouping(d).cast("boolean").alias(f"all_{d}s") for d in dimensions]
    # "__item" is grouped at every level, so levels are all subsets of the dimensions beside it.
    subsets = [[d for i, d in enumerate(dimensions) if chosen >> i & 1] for chosen in range(1 << len(dimensions))]
    levels = [[*(F.col(d) for d in subset), F.col("__item")] for subset in subsets]
    by_level = counted.groupingSets(levels, *dimensions, "__item").agg(F.sum("__n").alias("__n"), *marks)
    is_row = F.col("__item").isNull()
    return by_level.groupBy(*dimensions, *[f"all_{d}s" for d in dimensions]).agg(
        F.sum(F.when(is_row, F.col("__n"))).alias(rows),
        F.coalesce(F.sum(F.when(~is_row, F.col("__n"))), F.lit(0)).alias("words"),
        F.count_if(~is_row).alias("distinct_words"),
    )
