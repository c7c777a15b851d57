"""Final ranks of all rows under a composite key, by a radix sort that starts at the last digit.

A pass is a stable counting sort on one digit: rows are counted per digit and chunk of
places, running sums over those counts give each chunk its first place for every digit, and
the tasks place their rows from there. No task holds more than a chunk, whatever keys repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import materialize

DIGIT_BITS = 16
#: Rows that one task places at a time, as a power of two.
CHUNK_BITS = 20


def _place(rows: pa.Table, firsts: pa.Table) -> pa.Table:
    """New places of a chunk's rows: the chunk's first place for the digit, plus equal digits before the row."""
    rows = rows.sort_by("place")
    digits = rows.column("digit").to_numpy()
    first = np.zeros(1 << DIGIT_BITS, np.int64)
    first[firsts.column("value").to_numpy()] = firsts.column("first").to_numpy()
    order = np.argsort(digits, kind="stable")
    ordered = digits[order]
    inside = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    places = np.empty(len(order), np.int64)
    places[order] = first[ordered] + inside
    rows = rows.drop_columns(["chunk", "digit"])
    return rows.set_column(rows.column_names.index("place"), "place", pa.array(places))


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """``rows`` (place, ...) placed anew, from 0 without gaps, by ``digit`` and then by their places before."""
    dealt = rows.withColumn("chunk", F.shiftright("place", CHUNK_BITS)).withColumn("digit", digit.cast("int"))
    counts = dealt.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
    # One row per digit value, so at most 2^16.
    lower = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("lower"))
    earlier = Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("lower") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    firsts = counts.join(digits, "digit").select(
        F.col("chunk").alias("in_chunk"), F.col("digit").alias("value"), first.cast("bigint").alias("first")
    )
    return dealt.groupBy("chunk").cogroup(firsts.groupBy("in_chunk")).applyInArrow(_place, rows.schema)


def radix_ranks(rows: DataFrame, keys: Sequence[str], rank: str = "rank") -> DataFrame:
    """``rows`` with their rank from 1 in ascending order of ``keys``, bigint columns without nulls.

    Rows equal in all keys get consecutive ranks. Digits in which all rows agree take no pass.
    Each pass is written to shared storage, so a lost executor costs one pass. No rows: no ranks.
    """
    named = [F.col(key).alias(f"key{i}") for i, key in enumerate(keys)]
    placed = rows.select(F.struct(*rows.columns).alias("row"), *named, F.monotonically_increasing_id().alias("place"))
    placed = materialize(placed, "radix")
    ends = placed.agg(*[f(f"key{i}") for i in range(len(keys)) for f in (F.min, F.max)]).first()
    digits = []
    for i in reversed(range(len(keys))):
        # With the sign bit turned over, the order of the bits is the order of the numbers.
        low, high = ((end or 0) + (1 << 63) for end in ends[2 * i : 2 * i + 2])
        bits = F.col(f"key{i}").bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))
        for shift in range(0, 64, DIGIT_BITS):
            if low >> shift != high >> shift:
                digits.append(F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1).cast("bigint")))
    for digit in digits or [F.lit(0)]:
        placed = materialize(counting_pass(placed, digit), "radix")
    return placed.select("row.*", (F.col("place") + 1).alias(rank))
