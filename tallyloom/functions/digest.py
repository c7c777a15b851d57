"""Seeded, partition-independent draws.

Draw ``i`` under seed ``s`` is the integer value of the first 15 hex digits of
``md5(s + ':' + i)``, reduced modulo the population. It depends only on ``(s, i)``, so a
sample is the same whatever the partitioning, retries or executor losses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import normalized


def seed_text(seed: Column | str) -> Column:
    """Seeds are lower-cased and trimmed before use, so ' User-7 ' equals 'user-7'."""
    return normalized(seed if isinstance(seed, Column) else F.lit(seed))


def draw_hash(seed: Column, index: Column) -> Column:
    """First 15 hex digits (60 bits) of md5(seed:index) as a non-negative BIGINT."""
    digest = F.md5(F.concat(seed, F.lit(":"), index.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def draw_position(seed: Column, index: Column, population: Column) -> Column:
    return F.pmod(draw_hash(seed, index), population)
