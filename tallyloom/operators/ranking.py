"""Top-k selection, integer statistics of a top-k, ranks and running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.positions import row_range

STAT_NAMES = ("Mean", "Sum", "Min", "Max", "Var")


def _order(cnt: str, key: str, ties: str) -> list[Column]:
    if ties not in ("asc", "desc"):
        raise ValueError("ties must be 'asc' (smaller key wins) or 'desc' (larger key wins)")
    return [F.col(cnt).desc(), F.col(key).asc() if ties == "asc" else F.col(key).desc()]


def top_n(
    counts: DataFrame, key: str, n: int = 10, ties: str = "desc", cnt: str = "cnt", rank: str | None = "rank"
) -> DataFrame:
    """The ``n`` greatest rows by ``cnt`` descending, then ``key`` (``ties``), with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a two-phase top-k (``TakeOrderedAndProject``): each
    task keeps its own ``n`` best rows and only those are merged, so nothing but ``n`` rows
    per task ever leaves a task. The rank is numbered over those at most ``n`` rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = _order(cnt, key, ties)
    top = counts.orderBy(*order).limit(n)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    counts: DataFrame,
    group: Sequence[str],
    key: str,
    n: int,
    ties: str = "asc",
    cnt: str = "cnt",
    rank: str = "rank",
) -> DataFrame:
    """``top_n`` within every group; the rank filter is pushed into each task as a group limit."""
    w = Window.partitionBy(*group).orderBy(*_order(cnt, key, ties))
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= n)


def top_distinct_counts(counts: DataFrame, key: str = "word", n: int = 10, cnt: str = "cnt") -> DataFrame:
    """One row per each of the ``n`` greatest distinct counts, holding the greatest key with it.

    ``cnt, key, rank``; rank 1 is the greatest count.
    """
    per_count = counts.groupBy(cnt).agg(F.max(key).alias(key))
    top = per_count.orderBy(F.col(cnt).desc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(cnt).desc())).cast("int"))


def top_statistics(top: DataFrame, n: int, cnt: str = "cnt") -> DataFrame:
    """Integer Mean, Sum, Min, Max and Var of the ``k <= n`` counts of a top-n: ``stat, value``.

    Mean is Sum integer-divided by the parameter ``n`` (truncated toward zero) even when
    ``k < n``; Var is the sum of squared deviations from that truncated Mean, divided by
    ``n`` the same way. Sums run in DECIMAL(38, 0), so no intermediate overflows 64 bits.
    Var uses the exact one-pass identity sum((c - m)^2) = sum(c^2) - 2 m sum(c) + k m^2.
    No input rows give no output rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    c = F.col(cnt).cast("decimal(38,0)")
    agg = top.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(c).alias("s"),
        F.sum(c * c).alias("s2"),
        F.min(cnt).alias("mn"),
        F.max(cnt).alias("mx"),
    ).where(F.col("k") > 0)
    with_mean = agg.withColumn("mean", F.expr(f"s div {n}").cast("decimal(38,0)"))
    m = F.col("mean")
    var_sum = (F.col("s2") - F.lit(2) * m * F.col("s") + F.col("k").cast("decimal(38,0)") * m * m).cast(
        "decimal(38,0)"
    )
    stats = with_mean.select(
        F.col("mean").cast("bigint").alias("Mean"),
        F.col("s").cast("bigint").alias("Sum"),
        F.col("mn").cast("bigint").alias("Min"),
        F.col("mx").cast("bigint").alias("Max"),
        var_sum.alias("__var_sum"),
    )
    stats = stats.withColumn("Var", F.expr(f"__var_sum div {n}").cast("bigint")).drop("__var_sum")
    return stats.unpivot([], list(STAT_NAMES), "stat", "value")


def rank_by_count(
    df: DataFrame, cnt: str = "cnt", group: Sequence[str] = (), rank: str = "league_rank"
) -> DataFrame:
    """Add ``rank`` = number of rows (in the same ``group``) with a strictly smaller ``cnt``.

    0-based, ties share a rank and gaps follow ties. Built from the histogram of counts:
    one row per distinct ``(group, cnt)``, a running sum over it, and a join back. The
    histogram of counts that sum to E has at most sqrt(2E) rows per group, so the window
    over it stays small, and the join back is broadcast at run time when it is (adaptive
    execution), with skew splitting when it is not.
    """
    hist = df.groupBy(*group, cnt).agg(F.count(F.lit(1)).alias("__at"))
    w = Window.partitionBy(*group).orderBy(cnt).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(*group, cnt, F.coalesce(F.sum("__at").over(w), F.lit(0)).cast("bigint").alias(rank))
    return df.join(hist, [*group, cnt], "inner")


def running_counts(
    tokens: DataFrame, at: str = "at", word: str = "word", pos: str = "pos", cnt: str = "cnt"
) -> DataFrame:
    """Each occurrence with the number of occurrences of its word up to and including it.

    ``tokens`` has one row per occurrence: ``at``, its line's place as given by
    :func:`~tallyloom.operators.positions.ordered_rows`, ``pos`` and ``word``. Occurrences are
    numbered inside each (word, range of lines), and a range starts at the total of the
    word's ranges before it. So a task holds one word's occurrences of one range at most,
    and the running sum has one row per range that holds the word.
    """
    ranged = tokens.withColumn("__range", row_range(at))
    totals = ranged.groupBy(word, "__range").agg(F.count(F.lit(1)).alias("__total"))
    before = Window.partitionBy(word).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(word, "__range", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    inside = F.row_number().over(Window.partitionBy(word, "__range").orderBy(at, pos))
    numbered = ranged.withColumn("__inside", inside).join(offsets, [word, "__range"])
    return numbered.select(*tokens.columns, (F.col("__before") + F.col("__inside")).cast("bigint").alias(cnt))


def sorted_head(df: DataFrame, order: Sequence[Column], n: int = 100, line_no: str = "line_no") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (a two-phase top-k)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(line_no, F.row_number().over(Window.orderBy(*order)).cast("int"))
