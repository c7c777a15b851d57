"""Title-word jobs: counts of lower-cased title words, their top n and its statistics.

Titles come from the ``titles`` table, from the ``<title>`` of raw web pages, or from
the lines of documents. Delimiters and stop words are read from side files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.formats import pair_line
from tallyloom.functions.text import SHORT_STOP_WORDS
from tallyloom.operators.counting import count_words
from tallyloom.operators.filters import drop_stop_words
from tallyloom.operators.ranking import sorted_head as head_rows
from tallyloom.operators.ranking import top_n, top_statistics
from tallyloom.operators.tokenize import tokenize
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.lines import document_lines, page_titles
from tallyloom.sources.side_lists import delimiter_token_pattern, stop_list
from tallyloom.sources.side_lists import read_side_list as side_list_sets
from tallyloom.sources.sinks import read_lines_back
from tallyloom.sources.sinks import write_pairs as write_pair_lines
from tallyloom.sources.tables import read_table

GRADED_N = (5, 10, 15, 20, 25)


def count_title_words(
    lines: DataFrame, side_files: DataFrame, col: str = "line", by: tuple[str, ...] = ()
) -> DataFrame:
    """Lower-cased title words minus stop words: ``by..., word, cnt``.

    Tokens are maximal runs of characters outside the delimiter file's set (plus LF).
    A token is dropped when, trimmed of characters up to U+0020, it equals a stop word
    as stored; kept tokens are counted lower-cased but untrimmed.
    """
    pattern = delimiter_token_pattern(side_files)
    words = tokenize(lines, col, "punct", by, pattern).select(*by, F.lower("word").alias("word"))
    kept = drop_stop_words(words, "word", stop_list(side_files, "stopwords.txt"), lower=False, trim=True)
    return count_words(kept, by=by)


def _title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = read_table(spark, data_dir, "titles", spread_rows=True)
    return count_title_words(titles, read_table(spark, data_dir, "side_files"), col="title")


def title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word counts, also written as ``word<TAB>count`` lines to a new folder."""
    counts = materialize(_title_counts(spark, data_dir))
    write_pair_lines(counts, "word", "cnt", new_work_dir(spark, "title_count"))
    return counts


def page_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word counts over the ``<title>`` text of raw web pages (entities not decoded)."""
    titles = page_titles(read_table(spark, data_dir, "pages", spread_rows=True))
    return count_title_words(titles, read_table(spark, data_dir, "side_files"))


def title_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words of the titles table, of page titles and of document lines: ``source, word, cnt``."""
    lines = {
        "titles": read_table(spark, data_dir, "titles", spread_rows=True).select(F.col("title").alias("line")),
        "pages": page_titles(read_table(spark, data_dir, "pages", spread_rows=True)),
        "documents": document_lines(read_table(spark, data_dir, "documents", spread_rows=True)),
    }
    sources = [rows.select(F.lit(source).alias("source"), "line") for source, rows in lines.items()]
    return count_title_words(
        reduce(DataFrame.unionByName, sources), read_table(spark, data_dir, "side_files"), by=("source",)
    )


def top_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n greatest (cnt, word) title words, larger word first on ties; rank 1..n.

    The full counts are kept as a table; the top rows are exported in ascending order.
    """
    counts = materialize(_title_counts(spark, data_dir))
    top = materialize(top_n(counts, "word", n, ties="desc").select("word", "cnt", "rank"))
    write_pair_lines(top.orderBy(F.col("rank").desc()).coalesce(1), "word", "cnt", new_work_dir(spark, "top_titles"))
    return top


def top_title_statistics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Integer Mean, Sum, Min, Max, Var of the top n title-word counts; written as pairs."""
    stats = materialize(top_statistics(top_n(_title_counts(spark, data_dir), "word", n, ties="desc"), n))
    write_pair_lines(stats.coalesce(1), "stat", "value", new_work_dir(spark, "top_title_statistics"))
    return stats


def top_titles_grid(spark: SparkSession, data_dir: str, ns: tuple[int, ...] = GRADED_N) -> DataFrame:
    """Top rows and statistics for several n at once, from one count and one top-k.

    The top ``max(ns)`` rows are computed once; the top n for every smaller n is a
    prefix of them, since the order (cnt desc, word desc) is total.
    """
    top = materialize(top_n(_title_counts(spark, data_dir), "word", max(ns), ties="desc"))
    parts = []
    for n in ns:
        prefix = top.where(F.col("rank") <= n)
        parts.append(
            prefix.select(
                F.lit(n).alias("n"), F.lit("top").alias("kind"), "rank", "word", F.col("cnt").cast("bigint")
            )
        )
        parts.append(
            top_statistics(prefix, n).select(
                F.lit(n).alias("n"),
                F.lit("stat").alias("kind"),
                F.lit(None).cast("int").alias("rank"),
                F.col("stat").alias("word"),
                F.col("value").alias("cnt"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_head(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n title-count lines in the export order (cnt desc, word desc): ``line_no, line``."""
    counts = _title_counts(spark, data_dir)
    head = head_rows(counts, [F.col("cnt").desc(), F.col("word").desc()], n)
    return head.select("line_no", pair_line("word", "cnt").alias("line"))


def write_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write title counts as ``word<TAB>cnt`` text into a new folder and read the lines back.

    The folder must not exist yet; an existing one fails the job before anything is written.
    """
    target = out_dir or new_work_dir(spark, "pairs")
    write_pair_lines(_title_counts(spark, data_dir), "word", "cnt", target)
    return read_lines_back(spark, target)


def read_side_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word files as sets of entries and the delimiter file as a set of characters."""
    return side_list_sets(read_table(spark, data_dir, "side_files"))


# --- document lines ---------------------------------------------------------------


def count_document_words(documents: DataFrame) -> DataFrame:
    """Lower-cased punctuation tokens of all document lines minus the short stop list."""
    lines = document_lines(documents)
    words = tokenize(lines, "line", "punct").select(F.lower("word").alias("word"))
    return count_words(words.where(~F.col("word").isin(list(SHORT_STOP_WORDS))))


def document_top_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    counts = count_document_words(read_table(spark, data_dir, "documents", spread_rows=True))
    return top_n(counts, "word", n, ties="desc").select("word", "cnt", "rank")


def document_title_statistics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    counts = count_document_words(read_table(spark, data_dir, "documents", spread_rows=True))
    return top_statistics(top_n(counts, "word", n, ties="desc"), n)


# --- the same results in DuckDB SQL (tables registered as views) ---------------

_LOWER = (
    "regexp_replace(lower(replace({x}, chr(304), 'i' || chr(775))), "
    "'(\\pL)σ($|[^\\pL])', '\\1ς\\2', 'g')"
)
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# Title tokens use the delimiter file's characters; its entries hold space, tab and the
# punctuation of the built-in set plus the bar, so the class below is spelled out.
_TITLE_COUNTS = f"""
WITH d AS (
  SELECT DISTINCT unnest(string_split(entry, '')) AS ch FROM side_files
  WHERE file_name = 'delimiters.txt' AND entry <> ''
  UNION SELECT chr(10)),
cls AS (SELECT '[^' || string_agg(CASE WHEN ch IN ('\\', ']', '[', '^', '-') THEN '\\' || ch
                                     WHEN ch = chr(9) THEN '\\t' WHEN ch = chr(10) THEN '\\n'
                                     ELSE ch END, '') || ']+' AS p FROM d),
w AS (SELECT {_LOWER.format(x="unnest(regexp_extract_all(title, (SELECT p FROM cls)))")} AS word FROM titles)
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE {_TRIM.format(x="word")} NOT IN (SELECT entry FROM side_files WHERE file_name = 'stopwords.txt')
GROUP BY word
"""

TITLE_COUNT_SQL = _TITLE_COUNTS

TOP_TITLES_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word DESC)::INT AS rank
FROM ({_TITLE_COUNTS}) ORDER BY cnt DESC, word DESC LIMIT 10
"""


def _stats_sql(top_sql: str, n: int) -> str:
    return f"""
WITH t AS ({top_sql}),
a AS (SELECT count(*) AS k, sum(cnt)::HUGEINT AS s, min(cnt) AS mn, max(cnt) AS mx FROM t),
m AS (SELECT *, s // {n} AS mean FROM a WHERE k > 0),
v AS (SELECT (SELECT sum((cnt - mean)::HUGEINT * (cnt - mean)) FROM t, m) AS vs)
SELECT stat, value FROM (
  SELECT 'Mean' AS stat, mean::BIGINT AS value FROM m UNION ALL
  SELECT 'Sum', s::BIGINT FROM m UNION ALL
  SELECT 'Min', mn::BIGINT FROM m UNION ALL
  SELECT 'Max', mx::BIGINT FROM m UNION ALL
  SELECT 'Var', (vs // {n})::BIGINT FROM m, v)
"""


TOP_TITLE_STATISTICS_SQL = _stats_sql(TOP_TITLES_SQL, 10)

SORTED_HEAD_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word DESC)::INT AS line_no, word || chr(9) || cnt::VARCHAR AS line
FROM ({_TITLE_COUNTS}) ORDER BY cnt DESC, word DESC LIMIT 100
"""

WRITE_PAIRS_SQL = f"""
SELECT word || chr(9) || cnt::VARCHAR AS line FROM ({_TITLE_COUNTS})
"""

_P3 = r"[^ \t,;.?!:@\[\](){}_*/\-]+"

_DOCUMENT_COUNTS = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
w AS (SELECT {_LOWER.format(x=f"unnest(regexp_extract_all(line, '{_P3}'))")} AS word FROM l)
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE word NOT IN ('a','am','an','and','are','at','in','is','not','of','the','to')
GROUP BY word
"""

DOCUMENT_TOP_TITLES_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word DESC)::INT AS rank
FROM ({_DOCUMENT_COUNTS}) ORDER BY cnt DESC, word DESC LIMIT 10
"""

DOCUMENT_TITLE_STATISTICS_SQL = _stats_sql(DOCUMENT_TOP_TITLES_SQL, 10)

READ_SIDE_LIST_SQL = """
SELECT DISTINCT file_name, entry AS item FROM side_files WHERE file_name <> 'delimiters.txt'
UNION
SELECT DISTINCT 'delimiters.txt', unnest(string_split(entry, '')) FROM side_files
WHERE file_name = 'delimiters.txt' AND entry <> ''
UNION SELECT 'delimiters.txt', chr(10)
"""

PAGE_TITLE_COUNT_SQL = _TITLE_COUNTS.replace(
    "FROM titles",
    "FROM (SELECT regexp_extract(html, '<title>([^<]*)</title>', 1) AS title FROM pages "
    "WHERE regexp_matches(html, '<title>[^<]*</title>') AND strpos(html, '<title>') = "
    "strpos(html, regexp_extract(html, '<title>[^<]*</title>')))",
)

TOP_TITLES_GRID_SQL = f"""
WITH c AS ({_TITLE_COUNTS}),
r AS (SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word DESC) AS rank FROM c),
ns AS (SELECT unnest([5, 10, 15, 20, 25]) AS n),
top AS (SELECT ns.n::INT AS n, 'top' AS kind, r.rank::INT AS rank, r.word, r.cnt FROM ns JOIN r ON r.rank <= ns.n),
a AS (SELECT n, count(*) AS k, sum(cnt)::HUGEINT AS s, min(cnt) AS mn, max(cnt) AS mx FROM top GROUP BY n),
m AS (SELECT *, s // n AS mean FROM a),
v AS (SELECT t.n, sum((t.cnt - m.mean)::HUGEINT * (t.cnt - m.mean)) AS vs FROM top t JOIN m USING (n) GROUP BY t.n)
SELECT n, kind, rank, word, cnt FROM top
UNION ALL SELECT n, 'stat', NULL, 'Mean', mean::BIGINT FROM m
UNION ALL SELECT n, 'stat', NULL, 'Sum', s::BIGINT FROM m
UNION ALL SELECT n, 'stat', NULL, 'Min', mn::BIGINT FROM m
UNION ALL SELECT n, 'stat', NULL, 'Max', mx::BIGINT FROM m
UNION ALL SELECT m.n, 'stat', NULL, 'Var', (v.vs // m.n)::BIGINT FROM m JOIN v USING (n)
"""

_TITLE_LINES = """(
  SELECT 'titles' AS source, title AS line FROM titles
  UNION ALL SELECT 'pages', regexp_extract(html, '<title>([^<]*)</title>', 1) FROM pages
  WHERE regexp_matches(substr(html, strpos(html, '<title>')), '^<title>[^<]*</title>')
  UNION ALL SELECT 'documents', unnest(string_split(text, chr(10))) FROM documents WHERE text IS NOT NULL)
"""
TITLE_COUNT_BY_SOURCE_SQL = (
    _TITLE_COUNTS.replace("unnest(regexp_extract_all(title,", "unnest(regexp_extract_all(line,")
    .replace("w AS (SELECT ", "w AS (SELECT source, ")
    .replace("FROM titles)", f"FROM {_TITLE_LINES})")
    .replace("SELECT word,", "SELECT source, word,")
    .replace("GROUP BY word", "GROUP BY source, word")
)
