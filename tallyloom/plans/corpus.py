"""Jobs over the prose corpus (``corpus_lines``): tokenizing, word counts, top words.

Every job reads whole lines of the whole table; repeated rows count again. Jobs with an
export write it into a new folder below the session's scratch folder and return the
rows they exported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.formats import colon_line, tuple_line
from tallyloom.functions.text import SHORT_STOP_WORDS, normalized, strip_final_cr
from tallyloom.operators.counting import count_words
from tallyloom.operators.filters import drop_blank as drop_blank_rows
from tallyloom.operators.filters import drop_stop_words as drop_stop_rows
from tallyloom.operators.positions import ordered_rows
from tallyloom.operators.ranking import running_counts, sorted_head, top_n, top_n_per_group
from tallyloom.operators.tokenize import token_array, tokenize
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.side_lists import stop_list
from tallyloom.sources.sinks import write_lines, write_pairs
from tallyloom.sources.tables import read_table, small_parts


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines", spread_rows=True)


# --- tokenizers -------------------------------------------------------------------


def tokens(corpus: DataFrame, profile: str) -> DataFrame:
    """``line_id, pos, word`` for every token of every corpus row under ``profile``."""
    return tokenize(corpus, "line", profile, keep=("line_id",))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_corpus(spark, data_dir), "whitespace")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_corpus(spark, data_dir), "space")


def tokenize_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_corpus(spark, data_dir), "punct")


def tokenize_punct_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_corpus(spark, data_dir), "punct_digits")


def tokenize_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_corpus(spark, data_dir), "sentence")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence tokens lower-cased, then trimmed; empty results are kept."""
    t = tokens(_corpus(spark, data_dir), "sentence")
    return t.select("line_id", "pos", normalized("word").alias("word"))


# --- line filters -----------------------------------------------------------------


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row with one trailing CR removed: ``doc_id, line_no, line``."""
    c = _corpus(spark, data_dir)
    return c.select("doc_id", "line_no", strip_final_cr("line").alias("line"))


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows that keep something after trimming characters up to U+0020."""
    return drop_blank_rows(_corpus(spark, data_dir), "line").select("line_id", "line")


def drop_stop_words(spark: SparkSession, data_dir: str, stop_file: str = "stopwords.txt") -> DataFrame:
    """Punctuation tokens minus those whose lower-cased, trimmed form is in a stop-word file."""
    stop = stop_list(read_table(spark, data_dir, "side_files"), stop_file)
    t = tokens(_corpus(spark, data_dir), "punct")
    return drop_stop_rows(t, "word", stop).select("line_id", "pos", "word")


# --- word counts ------------------------------------------------------------------


def count_whitespace_words(corpus: DataFrame) -> DataFrame:
    return count_words(tokenize(corpus, "line", "whitespace"))


def count_space_words(corpus: DataFrame) -> DataFrame:
    return count_words(tokenize(corpus, "line", "space"))


def count_filtered_words(corpus: DataFrame) -> DataFrame:
    """Punctuation tokens, case kept, minus the short stop list (compared lower-cased and trimmed)."""
    t = tokenize(corpus, "line", "punct")
    return count_words(drop_stop_rows(t, "word", SHORT_STOP_WORDS, lower=True, trim=True))


def count_no_digit_words(corpus: DataFrame) -> DataFrame:
    """Punctuation-and-digit tokens, case kept, minus the short stop list (lower-cased, untrimmed)."""
    t = tokenize(corpus, "line", "punct_digits")
    return count_words(drop_stop_rows(t, "word", SHORT_STOP_WORDS, lower=True, trim=False))


def _export_pairs(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    kept = materialize(counts)
    write_pairs(kept, "word", "cnt", new_work_dir(spark, label))
    return kept


def _export_tuples(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    kept = materialize(counts)
    write_lines(kept, tuple_line("word", "cnt"), new_work_dir(spark, label))
    return kept


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens counted with case kept; exported as ``word<TAB>count`` lines."""
    return _export_pairs(spark, count_whitespace_words(_corpus(spark, data_dir)), "word_count")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space pieces counted, the empty piece included; exported as tuple lines."""
    return _export_tuples(spark, count_space_words(_corpus(spark, data_dir)), "word_count_space")


def word_count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_pairs(spark, count_filtered_words(_corpus(spark, data_dir)), "word_count_filtered")


def word_count_no_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_tuples(spark, count_no_digit_words(_corpus(spark, data_dir)), "word_count_no_digits")


# --- top words --------------------------------------------------------------------


def _export_ascending(spark: SparkSession, top: DataFrame, label: str) -> DataFrame:
    """Keep the top rows and write them ``word<TAB>cnt`` in ascending order (rank n first)."""
    kept = materialize(top)
    write_pairs(kept.orderBy(F.col("rank").desc()).coalesce(1), "word", "cnt", new_work_dir(spark, label))
    return kept


def top_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n greatest (cnt, word) of the filtered counts; the larger word wins ties."""
    top = top_n(count_filtered_words(_corpus(spark, data_dir)), "word", n, ties="desc")
    return _export_ascending(spark, top.select("word", "cnt", "rank"), "top_words")


def top_words_no_digits(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n greatest of the punctuation-and-digit counts, printed as a report; the smaller word wins ties."""
    top = top_n(count_no_digit_words(_corpus(spark, data_dir)), "word", n, ties="asc")
    kept = materialize(top.select("word", "cnt", "rank"))
    print_report(kept)
    return kept


def print_report(top: DataFrame) -> None:
    """Print a top n as ``word: count`` lines in rank order."""
    for row in top.orderBy("rank").select(colon_line("word", "cnt").alias("line")).collect():
        print(row["line"])


def write_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``word: count`` report lines of the no-digit top words, written as one text file."""
    top = top_n(count_no_digit_words(_corpus(spark, data_dir)), "word", n, ties="asc")
    report = materialize(top.select("rank", colon_line("word", "cnt").alias("line")))
    write_lines(report.orderBy("rank").coalesce(1), "line", new_work_dir(spark, "report"))
    return report


# --- per-document counts ----------------------------------------------------------


def _count_by_document(spark: SparkSession, data_dir: str, words: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id, word, cnt`` of the rows ``doc_id, block, word`` that ``words`` makes of the lines.

    A task holds all different words of its documents while it counts, so the lines are dealt out in
    many small parts. They move in blocks of neighbours, and each block is summed before its words move.
    """
    lines = read_table(spark, data_dir, "corpus_lines", ("doc_id", "line"))
    parts = small_parts(lines)
    blocks = lines.withColumn("block", F.floor(F.monotonically_increasing_id() / 1000)).repartition(parts, "block")
    within = count_words(words(blocks), by=("doc_id", "block"))
    return count_words(within.repartition(parts, "doc_id", "word"), weight="cnt", by=("doc_id",))


def word_count_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens counted per document, case kept: ``doc_id, word, cnt``.

    The key is (document, word), so a document that holds a large share of all lines
    still spreads over many tasks, and each task pre-sums its own rows.
    """
    return _count_by_document(spark, data_dir, lambda c: tokenize(c, "line", "whitespace", keep=("doc_id", "block")))


def top_words_per_document(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most frequent whitespace tokens of every document, smaller word first on ties.

    ``doc_id, rank, word, cnt``. The rank filter becomes a per-task group limit ahead of
    the exchange, so no document's whole vocabulary has to meet in one task before it
    is cut to n rows.
    """
    counts = word_count_per_document(spark, data_dir)
    return top_n_per_group(counts, ["doc_id"], "word", n, ties="asc").select("doc_id", "rank", "word", "cnt")


def document_keywords(spark: SparkSession, data_dir: str, n: int = 10, stop_file: str = "long_stop.txt") -> DataFrame:
    """The n words that best tell each document from the others: ``doc_id, rank, word, cnt, docs, score``.

    ``score`` is ``cnt``, the word's occurrences in the document, times the logarithm of all
    documents over ``docs``, those that hold the word; smaller word first on ties.
    """
    stop = stop_list(read_table(spark, data_dir, "side_files"), stop_file)

    def kept(corpus: DataFrame) -> DataFrame:
        words = tokenize(corpus, "line", "punct", keep=("doc_id", "block")).withColumn("word", normalized("word"))
        return drop_stop_rows(words.where("word != ''"), "word", stop, lower=False, trim=False)

    counts = materialize(_count_by_document(spark, data_dir, kept), "document-words")
    total = read_table(spark, data_dir, "corpus_lines", ("doc_id",)).distinct().count()
    docs = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    score = F.round(F.col("cnt") * F.log(F.lit(total) / F.col("docs")), 6)
    scored = counts.join(docs, "word").withColumn("score", score)
    top = top_n_per_group(scored, ["doc_id"], "word", n, ties="asc", cnt="score")
    return top.select("doc_id", "rank", "word", "cnt", "docs", "score")


def corpus_phrases(spark: SparkSession, data_dir: str, n: int = 100, stop_file: str = "long_stop.txt") -> DataFrame:
    """The n two-word phrases whose words stand together most beyond chance: ``rank, first_word, second_word, cnt, score``.

    ``score`` is ``cnt`` times the logarithm of how much more often the pair occurs than its words would meet
    if all pairs were formed by chance. Pairs with a stop word count as others do but are not listed.
    """
    words = F.transform(token_array("line", "punct"), normalized)
    kept = _corpus(spark, data_dir).select(F.filter(words, lambda w: w != "").alias("w")).where("size(w) > 1")
    pairs = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first_word"), F.slice("w", 2, F.size("w") - 1).alias("second_word"))
    counts = kept.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt"))
    counts = materialize(counts, "word-pairs")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    stop = stop_list(read_table(spark, data_dir, "side_files"), stop_file)
    listed = counts
    for word, name in (("first_word", "begins"), ("second_word", "ends")):
        sums = counts.groupBy(word).agg(F.sum("cnt").alias(name))
        listed = drop_stop_rows(listed, word, stop, lower=False, trim=False).join(sums, word)
    chance = F.col("begins").cast("double") * F.col("ends")
    scored = listed.withColumn("score", F.round(F.col("cnt") * F.log(F.col("cnt") * F.lit(float(total)) / chance), 6))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    top = sorted_head(scored, order, n, line_no="rank")
    return top.select("rank", "first_word", "second_word", "cnt", "score")


# --- running counts ---------------------------------------------------------------


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each whitespace token with its word's count so far, in document order.

    Order: doc_id, line_no, line_id; the copies of a row follow each other, each with all
    its tokens in position order.
    """
    stored = read_table(spark, data_dir, "corpus_lines", ("doc_id", "line_no", "line_id", "line"), row_identity=True)
    lines = ordered_rows(stored, ["doc_id", "line_no", "line_id", "row_file", "row_index"])
    return running_counts(tokenize(lines, "line", "whitespace", keep=("line_id", "at"))).drop("at")


# --- the same results in DuckDB SQL (tables registered as views) ---------------

_P1 = r"[^ \t\n\r\f]+"
_P3 = r"[^ \t,;.?!:@\[\](){}_*/\-]+"
_P4 = r"[^ \t\x21-\x3b?@\[\]{}_]+"
_SHORT = "('a','am','an','and','are','at','in','is','not','of','the','to')"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '{_P1}')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_SPACE_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_FILTERED_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '{_P3}')) AS word FROM corpus_lines)
WHERE regexp_replace(lower(word), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') NOT IN {_SHORT}
GROUP BY word
"""

WORD_COUNT_NO_DIGITS_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '{_P4}')) AS word FROM corpus_lines)
WHERE lower(word) NOT IN {_SHORT}
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word DESC)::INT AS rank
FROM ({WORD_COUNT_FILTERED_SQL}) ORDER BY cnt DESC, word DESC LIMIT 10
"""

TOP_WORDS_NO_DIGITS_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word ASC)::INT AS rank
FROM ({WORD_COUNT_NO_DIGITS_SQL}) ORDER BY cnt DESC, word ASC LIMIT 10
"""

WRITE_REPORT_SQL = f"""
SELECT rank, word || ': ' || cnt::VARCHAR AS line FROM ({TOP_WORDS_NO_DIGITS_SQL})
"""

TOKENIZE_WHITESPACE_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '{_P1}') AS t FROM corpus_lines)
"""

TOKENIZE_SPACE_SQL = """
SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word
FROM (SELECT line_id, string_split(line, ' ') AS t FROM corpus_lines)
"""

TOKENIZE_PUNCT_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '{_P3}') AS t FROM corpus_lines)
"""

TOKENIZE_PUNCT_DIGITS_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '{_P4}') AS t FROM corpus_lines)
"""

READ_LINES_SQL = r"""
SELECT doc_id, line_no, regexp_replace(line, '\r$', '') AS line FROM corpus_lines
"""

DROP_BLANK_SQL = r"""
SELECT line_id, line FROM corpus_lines
WHERE length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0
"""

DROP_STOP_WORDS_SQL = f"""
WITH t AS (
  SELECT line_id, (generate_subscripts(a, 1) - 1)::INT AS pos, unnest(a) AS word
  FROM (SELECT line_id, regexp_extract_all(line, '{_P3}') AS a FROM corpus_lines))
SELECT line_id, pos, word FROM t
WHERE regexp_replace(lower(word), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') NOT IN
      (SELECT entry FROM side_files WHERE file_name = 'stopwords.txt')
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS row_tag FROM corpus_lines),
t AS (
  SELECT doc_id, line_no, line_id, row_tag, (generate_subscripts(a, 1) - 1)::INT AS pos, unnest(a) AS word
  FROM (SELECT *, regexp_extract_all(line, '{_P1}') AS a FROM r))
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, line_id, row_tag, pos)::BIGINT AS cnt
FROM t
"""

_SENTENCE = r"[\x09-\x0d\x20-\x2c\x2e-\x40\x5b-\x60{}~]+"

TOKENIZE_SENTENCE_SQL = f"""
WITH s AS (
  SELECT line_id, line, regexp_replace(line, '{_SENTENCE}$', '') AS body FROM corpus_lines),
a AS (
  SELECT line_id,
         CASE WHEN length(line) > 0 AND length(body) = 0 THEN []::VARCHAR[]
              ELSE regexp_split_to_array(body, '{_SENTENCE}') END AS t
  FROM s)
SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS word FROM a
"""


def java_lower_sql(expr: str) -> str:
    """DuckDB text for Java's locale-independent lower-casing of ``expr``.

    DuckDB maps one character to one character; Java also lower-cases a dotted capital I
    to i plus a combining dot, and a sigma at the end of a word to a final sigma.
    """
    dotted = f"replace({expr}, chr(304), 'i' || chr(775))"
    return f"regexp_replace(lower({dotted}), '(\\pL)σ($|[^\\pL])', '\\1ς\\2', 'g')"


NORMALIZE_TOKENS_SQL = f"""
SELECT line_id, pos,
       regexp_replace({java_lower_sql('word')}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS word
FROM ({TOKENIZE_SENTENCE_SQL})
"""

WORD_COUNT_PER_DOCUMENT_SQL = f"""
SELECT doc_id, word, count(*)::BIGINT AS cnt
FROM (SELECT doc_id, unnest(regexp_extract_all(line, '{_P1}')) AS word FROM corpus_lines)
GROUP BY doc_id, word
"""

TOP_WORDS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, rank, word, cnt FROM (
  SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY cnt DESC, word ASC)::INT AS rank, word, cnt
  FROM ({WORD_COUNT_PER_DOCUMENT_SQL}))
WHERE rank <= 3
"""


DOCUMENT_KEYWORDS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(line, '{_P3}')) AS raw FROM corpus_lines),
w AS (SELECT doc_id, regexp_replace({java_lower_sql("raw")}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS word FROM t),
c AS (SELECT doc_id, word, count(*) AS cnt FROM w
      WHERE word <> '' AND word NOT IN (SELECT entry FROM side_files WHERE file_name = 'long_stop.txt')
      GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS docs FROM c),
r AS (SELECT *, round(cnt * ln((SELECT count(DISTINCT doc_id) FROM corpus_lines) / docs), 6) AS score FROM s)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INT AS rank, word, cnt, docs, score
FROM r QUALIFY rank <= 10
"""

CORPUS_PHRASES_SQL = f"""
WITH t AS (SELECT list_filter(list_transform(regexp_extract_all(line, '{_P3}'),
                    lambda w: regexp_replace({java_lower_sql('w')}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), lambda w: w <> '') AS w FROM corpus_lines),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM t WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*)::BIGINT AS cnt FROM p GROUP BY ALL),
s AS (SELECT *, sum(cnt) OVER () AS n, sum(cnt) OVER (PARTITION BY first_word) AS l, sum(cnt) OVER (PARTITION BY second_word) AS r FROM c),
x AS (SELECT first_word, second_word, cnt, round(cnt * ln(cnt * n::DOUBLE / (l::DOUBLE * r)), 6) AS score FROM s
      WHERE first_word NOT IN (SELECT entry FROM side_files WHERE file_name = 'long_stop.txt')
        AND second_word NOT IN (SELECT entry FROM side_files WHERE file_name = 'long_stop.txt'))
SELECT (row_number() OVER (ORDER BY score DESC, first_word, second_word))::INT AS rank, first_word, second_word, cnt, score
FROM x ORDER BY rank LIMIT 100
"""
