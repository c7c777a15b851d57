"""Dense row positions and seeded draws with replacement.

``number_rows`` gives every row its 0-based position in a total order without sending
the table through one task: rows are range-partitioned on the order key and sorted
inside each range; a row's position is the number of rows in earlier ranges (a running
sum over one count per range, which is as small as the number of ranges) plus its index
inside its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.digest import draw_position, seed_text
from tallyloom.operators.joins import small_side_join
from tallyloom.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the task's row index in the low 33 bits


def _range_count(spark: SparkSession, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame, order: Sequence[str], num_ranges: int | None = None, position: str = "position"
) -> tuple[DataFrame, DataFrame]:
    """Add ``position`` (0-based, dense) in ``order``; also return the per-range counts.

    The tagged rows are written once to the scratch folder, so use it on the rows that
    need numbering (see :func:`first_rows`), not on a whole large table.

    Rows that are equal in ``order`` get consecutive positions in an arbitrary order.
    The second result has one row per range: ``range_id, rows, first_position``.
    """
    n = _range_count(df.sparkSession, num_ranges)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    # Row tags come from the task that holds a range; they are written once, so the
    # per-range counts and the rows they are added to can never disagree.
    tagged = materialize(
        ranged.select(
            "*",
            F.shiftright(rid, _LOCAL_BITS).alias("range_id"),
            rid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("__local"),
        ),
        "numbered-rows",
    )
    per_range = tagged.groupBy("range_id").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_range.select(
        "range_id", "rows", F.coalesce(F.sum("rows").over(w), F.lit(0)).cast("bigint").alias("first_position")
    )
    # One row per range: bounded by the number of ranges, never by the data.
    numbered = tagged.join(F.broadcast(ranges.select("range_id", "first_position")), "range_id")
    numbered = numbered.withColumn(position, F.col("first_position") + F.col("__local")).drop(
        "first_position", "__local", "range_id"
    )
    return numbered, ranges


def ordered_rows(df: DataFrame, order: Sequence[str], num_ranges: int | None = None, at: str = "at") -> DataFrame:
    """``df`` plus ``at``, a number that grows in ``order`` with gaps between ranges of rows.

    Rows are dealt into ranges, sorted there and written once. Rows equal in ``order`` lie in
    one range, so ``order`` should end with columns that tell copies apart.
    """
    ranged = df.repartitionByRange(_range_count(df.sparkSession, num_ranges), *order).sortWithinPartitions(*order)
    return materialize(ranged.withColumn(at, F.monotonically_increasing_id()), "ordered-rows")


def row_range(at: str) -> Column:
    """The range that :func:`ordered_rows` dealt a row into."""
    return F.shiftright(at, _LOCAL_BITS)


def draws(spark: SparkSession, seed: str, n: int, population: int) -> DataFrame:
    """``n`` seeded draws with replacement from ``[0, population)``: ``draw, position``."""
    if population < 1:
        return spark.createDataFrame([], "draw int, position bigint")
    i = F.col("id")
    return spark.range(n).select(
        i.cast("int").alias("draw"), draw_position(seed_text(seed), i, F.lit(population)).alias("position")
    )


def draws_for_seeds(seeds: DataFrame, n: int, population: int, seed: str = "seed") -> DataFrame:
    """``n`` draws for every seed row: ``seed, draw, position``; seeds are normalized first."""
    per_seed = seeds.select(seed, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw"))
    return per_seed.select(
        seed,
        "draw",
        draw_position(seed_text(F.col(seed)), F.col("draw").cast("bigint"), F.lit(population)).alias("position"),
    )


def draw_weights(drawn: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How often each position was drawn: ``by..., position, weight``."""
    return drawn.groupBy(*by, "position").agg(F.count(F.lit(1)).alias("weight"))


def take_positions(numbered: DataFrame, weights: DataFrame, position: str = "position") -> DataFrame:
    """Rows at the drawn positions with their draw weight; a row drawn k times has weight k.

    The weights table has one row per distinct drawn position, so it is bounded by the
    number of draws and joined from its size-checked broadcast.
    """
    return small_side_join(numbered, weights, position, "inner")


def first_positions(numbered: DataFrame, count: int, position: str = "position") -> DataFrame:
    return numbered.where(F.col(position) < F.lit(count))


def first_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """The rows that can hold the first ``count`` positions in ``order``, cheaply.

    Every task sorts its own rows and reports every ``step``-th key, each of which has
    ``step`` more rows at or below it. So the least key with ``count / step`` reported keys
    up to it bounds the first ``count`` rows of the whole table, also when every task
    holds few rows. Only rows at or below the bound go on to be numbered; no task ever holds
    more than its own input.
    """
    step = max(1, count // 64)
    key = F.struct(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1
    local = df.select(*order).sortWithinPartitions(*order).select(key.alias("__key"), place.alias("__place"))
    reported = local.where((F.col("__place") % step == 0) & (F.col("__place") <= count + step))
    needed = -(-count // step)
    least = reported.orderBy("__key").limit(needed).agg(F.count("*").alias("n"), F.max("__key").alias("bound")).first()
    bound = least["bound"] if least["n"] == needed else None
    if bound is None:
        return df
    typed = [F.lit(bound[c]).cast(df.schema[c].dataType).alias(c) for c in order]
    head = F.col(order[0]) <= typed[0]
    return df.where(head & (key <= F.struct(*typed)))


def weighted_starts(
    df: DataFrame, order: str, weight: str, num_ranges: int | None = None
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Start offset of every row when each row spans ``weight`` positions, in ``order``.

    Returns ``(rows with range_id and start, [(range_id, first offset)] in order)``. Rows are
    range-partitioned on ``order`` and written once with their range id (one row per
    input row, e.g. per document, never per line); a running sum runs inside each range,
    and ranges are shifted by the totals of the ranges before them (one small list on
    the driver).
    """
    n = _range_count(df.sparkSession, num_ranges)
    rid = F.monotonically_increasing_id()
    ranged = materialize(
        df.repartitionByRange(n, order).select("*", F.shiftright(rid, _LOCAL_BITS).alias("range_id")),
        "ranged-rows",
    )
    totals = sorted(
        (r["range_id"], r["w"]) for r in ranged.groupBy("range_id").agg(F.sum(weight).alias("w")).collect()
    )
    firsts, acc = {}, 0
    for range_id, w in totals:
        firsts[range_id] = acc
        acc += int(w or 0)
    first_col = F.lit(0)
    if firsts:
        offsets = F.create_map(*[x for k, v in firsts.items() for x in (F.lit(k), F.lit(v))])
        first_col = F.element_at(offsets, F.col("range_id"))
    w = Window.partitionBy("range_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.withColumn(
        "start", (first_col + F.coalesce(F.sum(weight).over(w), F.lit(0))).cast("bigint")
    )
    return starts, [(k, firsts[k]) for k in sorted(firsts)]


def locate_positions(
    starts: DataFrame, ranges: list[tuple[int, int]], positions: DataFrame, key: str, position: str = "position"
) -> DataFrame:
    """For each position, the row whose span holds it: ``positions..., key, offset``.

    An as-of match inside each range: the row starts and the positions of one range are
    ordered together, and each position takes the last start at or before it. Ranges are
    bounded, so no task holds more than one range.
    """
    ranges = ranges or [(0, 0)]
    firsts = F.array(*[F.lit(first).cast("bigint") for _, first in ranges])
    ids = F.array(*[F.lit(range_id).cast("bigint") for range_id, _ in ranges])
    range_of = F.element_at(ids, F.greatest(F.size(F.filter(firsts, lambda b: b <= F.col(position))), F.lit(1)))
    pos_cols = [c for c in positions.columns]
    probes = positions.select(
        *pos_cols, range_of.alias("range_id"), F.lit(None).cast(starts.schema[key].dataType).alias(key),
        F.lit(None).cast("bigint").alias("start"), F.lit(1).alias("__kind"), F.col(position).alias("__at"),
    )
    marks = starts.select(
        *[F.lit(None).cast(positions.schema[c].dataType).alias(c) for c in pos_cols],
        "range_id", key, "start", F.lit(0).alias("__kind"), F.col("start").alias("__at"),
    )
    w = Window.partitionBy("range_id").orderBy("__at", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    both = probes.unionByName(marks)
    matched = both.select(
        *pos_cols,
        "__kind",
        F.last(key, ignorenulls=True).over(w).alias(key),
        F.last("start", ignorenulls=True).over(w).alias("__start"),
    ).where(F.col("__kind") == 1)
    return matched.select(*pos_cols, key, (F.col(position) - F.col("__start")).alias("offset"))
