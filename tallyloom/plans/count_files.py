"""Jobs over saved count files (lines ``word<TAB>count`` of an earlier count job)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ranking import top_distinct_counts, top_n, top_statistics
from tallyloom.session import new_work_dir
from tallyloom.sources.counts import read_counts as split_counts
from tallyloom.sources.sinks import write_quarantine
from tallyloom.sources.tables import read_table


def _valid_counts(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Valid count rows; invalid lines are set aside in a quarantine table first."""
    valid, invalid = split_counts(read_table(spark, data_dir, "count_lines", spread_rows=True))
    write_quarantine(invalid, new_work_dir(spark, f"{label}-rejected"))
    return valid


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the count files: ``file, offset, word, cnt``."""
    return _valid_counts(spark, data_dir, "read_counts")


def count_statistics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Integer statistics of the n greatest entries (cnt desc, word desc) of the count files."""
    valid = _valid_counts(spark, data_dir, "count_statistics")
    return top_statistics(top_n(valid, "word", n, ties="desc", rank=None), n)


def top_words_distinct_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each of the n greatest distinct counts, the greatest word holding it: ``cnt, word, rank``."""
    valid = _valid_counts(spark, data_dir, "top_words_distinct_counts")
    return top_distinct_counts(valid, "word", n).select("cnt", "word", "rank")


# --- the same results in DuckDB SQL (tables registered as views) ---------------

_VALID = r"""
SELECT file, "offset", substr(line, 1, strpos(line, chr(9)) - 1) AS word,
       TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) AS cnt
FROM count_lines
WHERE strpos(line, chr(9)) > 0
  AND regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '-?[0-9]+')
  AND TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) IS NOT NULL
"""

READ_COUNTS_SQL = _VALID

TOP_WORDS_DISTINCT_COUNTS_SQL = f"""
SELECT cnt, max(word) AS word, row_number() OVER (ORDER BY cnt DESC)::INT AS rank
FROM ({_VALID}) GROUP BY cnt ORDER BY cnt DESC LIMIT 10
"""

COUNT_STATISTICS_SQL = f"""
WITH t AS (SELECT cnt FROM ({_VALID}) ORDER BY cnt DESC, word DESC LIMIT 10),
a AS (SELECT count(*) AS k, sum(cnt)::HUGEINT AS s, min(cnt) AS mn, max(cnt) AS mx FROM t),
m AS (SELECT *, s // 10 AS mean FROM a WHERE k > 0),
v AS (SELECT (SELECT sum((cnt - mean)::HUGEINT * (cnt - mean)) FROM t, m) AS vs)
SELECT stat, value FROM (
  SELECT 'Mean' AS stat, mean::BIGINT AS value FROM m UNION ALL
  SELECT 'Sum', s::BIGINT FROM m UNION ALL
  SELECT 'Min', mn::BIGINT FROM m UNION ALL
  SELECT 'Max', mx::BIGINT FROM m UNION ALL
  SELECT 'Var', (vs // 10)::BIGINT FROM m, v)
"""
