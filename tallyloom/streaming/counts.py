"""Word counts over token streams.

The running count is Spark's own streaming aggregate: state per word lives in the
state store (checkpointed with the query), never expires, and in ``update`` mode each
micro-batch emits the new totals of the words it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import normalized
from tallyloom.operators.filters import drop_stop_words
from tallyloom.operators.tokenize import tokenize


def sentence_words(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sentence tokens of a line stream, case kept: ``keep..., word``."""
    return tokenize(lines, col, "sentence", keep).select(*keep, "word")


def normalized_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lower-cased, trimmed words minus a stop list compared exactly (a stream-static anti join)."""
    norm = words.withColumn("word", normalized("word"))
    return drop_stop_words(norm, "word", stop_words, lower=False, trim=False)


def running_counts(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count per word since the stream began: ``by..., word, cnt`` (run in ``update`` mode)."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))
