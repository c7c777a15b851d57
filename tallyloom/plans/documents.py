"""Reports over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.levels import totals_by_level
from tallyloom.operators.tokenize import token_array
from tallyloom.sources.tables import read_table


def document_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, words and vocabulary by language and source, with the totals of every level."""
    docs = read_table(spark, data_dir, "documents", ("lang", "source", "text"), spread_rows=True)
    return totals_by_level(docs, ["lang", "source"], token_array("text", "whitespace"))


DOCUMENT_TOTALS_BY_LEVEL_SQL = r"""
WITH t AS (SELECT lang, source, unnest(list_concat([NULL], regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))) AS word FROM documents)
SELECT lang, source, grouping(lang) = 1 AS all_langs, grouping(source) = 1 AS all_sources,
       (count(*) - count(word))::BIGINT AS documents, count(word)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words
FROM t GROUP BY CUBE (lang, source) HAVING count(*) > 0
"""
