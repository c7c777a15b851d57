"""Joins against side inputs whose size is checked before they are broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side inputs within both limits are broadcast to every task. Larger ones take a
# shuffle join, where adaptive execution still splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, most_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows and ``most_bytes`` of values (reads no more than ``limit + 1`` rows)."""
    texts = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    size = reduce(lambda a, b: a + b, texts, F.lit(16 * len(df.columns))).cast("bigint")
    rows, total = df.limit(limit + 1).select(size.alias("size")).agg(F.count("*"), F.sum("size")).first()
    return rows <= limit and (total or 0) <= most_bytes


def small_side_join(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``large`` with a side table, broadcasting it only after checking its size."""
    side = F.broadcast(small) if is_small(small, limit) else small
    return large.join(side, on, how)


def bounded_side_join(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str,
    max_rows: int,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join with a side table whose row count is bounded by construction (``max_rows``).

    The bound comes from a parameter (for example the number of draws), so no job is
    needed to check it; above ``limit`` the join is a shuffle join.
    """
    side = F.broadcast(small) if max_rows <= limit else small
    return large.join(side, on, how)
