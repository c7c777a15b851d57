"""Values and counts along the time of a key, with the time cut into slices.

A window over all rows of one key puts that key into one task. Here a task gets one slice of a
key's time. What a slice needs from the others is one summary row per slice, and only those go
through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(
    points: DataFrame, by: Sequence[str], at: str, values: Sequence[str], slices: Column, until: str = "until"
) -> DataFrame:
    """``by..., at, until, values...``: for every point the latest non-null values up to it.

    ``points`` has one row per key and ``at``. ``until`` is the key's next point, null at the last;
    a value is null before its first. ``slices`` must grow with ``at``.
    """
    sliced = points.select(*by, at, *values, slices.alias("__slice"))
    key = [*by, "__slice"]
    last_known = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(at))).alias(v) for v in values]
    ends = sliced.groupBy(*key).agg(F.min(at).alias("__first"), *last_known)
    across = Window.partitionBy(*by).orderBy("__slice")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *key,
        F.lead("__first").over(across).alias("__next"),
        *[F.last(v, ignorenulls=True).over(earlier).alias(f"__{v}") for v in values],
    )
    inside = Window.partitionBy(*key).orderBy(at)
    up_to = inside.rowsBetween(Window.unboundedPreceding, 0)
    return sliced.join(carried, key).select(
        *by,
        at,
        F.coalesce(F.lead(at).over(inside), F.col("__next")).alias(until),
        *[F.coalesce(F.last(v, ignorenulls=True).over(up_to), F.col(f"__{v}")).alias(v) for v in values],
    )


def moving_totals(events: DataFrame, by: str, at: str, measures: dict[str, Column], days: int = 7) -> DataFrame:
    """``events`` with the totals of each measure over the ``days`` up to and including the row's time.

    Both ends of the span count, and rows with the same key and time get the same totals. A task
    handles one day of one key: the whole days between are added as sums, and of the day that
    leaves the span every row comes back once, ``days`` later, to be taken off.
    """
    names = list(measures)
    shift = F.expr(f"INTERVAL {days} DAYS")
    rows = events.select(F.struct(*events.columns).alias("row"), F.col(by).alias("__by"), F.col(at).alias("__at"),
                         *[m.cast("bigint").alias(f"__{n}") for n, m in measures.items()])
    day = F.to_date("__at").alias("__day")
    now = rows.select("*", day, F.lit(1).alias("__now"))
    again = rows.select(
        F.lit(None).cast(rows.schema["row"].dataType).alias("row"), "__by", (F.col("__at") + shift).alias("__at"), *[f"__{n}" for n in names]
    ).select("*", day, F.lit(0).alias("__now"))
    sums = rows.groupBy("__by", day).agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in names])
    span = Window.partitionBy("__by").orderBy(F.unix_date("__day")).rangeBetween(-days, -1)
    between = sums.select("__by", "__day", *[F.coalesce(F.sum(f"__{n}").over(span), F.lit(0)).alias(f"__{n}_between") for n in names])
    inside = Window.partitionBy("__by", "__day").orderBy("__at")
    up_to, same = inside.rangeBetween(Window.unboundedPreceding, 0), inside.rangeBetween(0, 0)

    def total(name: str) -> Column:
        value = F.col(f"__{name}")
        come, gone = F.when(F.col("__now") == 1, value).otherwise(0), F.when(F.col("__now") == 0, value).otherwise(0)
        return (F.col(f"__{name}_between") + F.sum(come - gone).over(up_to) + F.sum(gone).over(same)).alias(name)

    joined = now.unionByName(again).join(between, ["__by", "__day"])
    return joined.select("row", "__now", *map(total, names)).where("__now = 1").select("row.*", *names)
