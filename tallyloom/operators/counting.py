"""Occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_words(tokens: DataFrame, col: str = "word", weight: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct ``col`` (per ``by`` group): ``by..., word, cnt``.

    With ``weight``, each row counts ``weight`` times. Spark plans this as a partial
    (map-side) aggregate, an exchange on the key and a final aggregate, so a word that
    holds a large share of all tokens is pre-summed inside every task before it moves.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    return tokens.groupBy(*by, col).agg(agg.cast("bigint").alias("cnt"))
