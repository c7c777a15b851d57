"""Text forms of result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``; the key is written exactly, never quoted."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit("\t"), v.cast("string"))


def tuple_line(key: Column | str, value: Column | str) -> Column:
    """``(key, value)`` as a Python tuple of a string and an integer prints it."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.format_string("('%s', %d)", k, v)


def colon_line(key: Column | str, value: Column | str) -> Column:
    """``word: count``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k, F.lit(": "), v.cast("string"))
