"""Seeded sampling jobs: exact draws with replacement of line positions, the drawn
lines with their weights, and the top words of the weighted sample.

Positions number the corpus rows from 0 in order ``doc_id, line_no, line_id`` (copies
of a row take positions of their own). Draw ``i`` of seed ``s`` is a digest of
``s:i``, so the sample does not depend on partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import normalized
from tallyloom.operators.counting import count_words
from tallyloom.operators.filters import drop_stop_words
from tallyloom.operators.joins import bounded_side_join
from tallyloom.operators.positions import (
    draw_weights,
    draws,
    draws_for_seeds,
    first_positions,
    first_rows,
    locate_positions,
    number_rows,
    weighted_starts,
)
from tallyloom.operators.ranking import top_n, top_n_per_group
from tallyloom.operators.tokenize import tokenize
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.lines import document_lines
from tallyloom.sources.side_lists import stop_list
from tallyloom.sources.sinks import write_lines
from tallyloom.sources.tables import read_table

SAMPLE_DRAWS = 10_000
POPULATION_LIMIT = 50_000
TOP_WORDS = 20
DEFAULT_SEED = "42"
USER_SEEDS = ("42", "user-7", " User-7 ", "u9")
LINE_ORDER = ("doc_id", "line_no", "line_id")
# Copies of a row are told apart by where they are stored, so a large group of copies
# still splits across ranges when rows are numbered.
ROW_ORDER = (*LINE_ORDER, "row_file", "row_index")


def corpus_population(corpus: DataFrame, limit: int = POPULATION_LIMIT) -> tuple[int, int]:
    """``(population, rows)``: the table's row count capped at ``limit``, and the count."""
    rows = corpus.count()
    return min(limit, rows), rows


def numbered_head(corpus: DataFrame, population: int, rows: int | None = None) -> DataFrame:
    """The first ``population`` corpus rows with their positions: ``position, line_id, line``.

    When the population is the whole table (``rows`` known and not larger), every row
    is a candidate and the bounding pass is skipped.
    """
    keyed = corpus.select(*ROW_ORDER, "line")
    whole = rows is not None and population >= rows
    candidates = keyed if whole else first_rows(keyed, list(ROW_ORDER), population)
    numbered, _ = number_rows(candidates, list(ROW_ORDER))
    return first_positions(numbered, population).select("position", "line_id", "line")


def weighted_top_words(lines: DataFrame, long_stop: DataFrame, by: Sequence[str] = (), n: int = TOP_WORDS) -> DataFrame:
    """Top words of weighted lines (``by..., line, weight``): ``by..., rank, word, cnt``.

    Punctuation tokens are lower-cased, then trimmed (an emptied token stays, as ''),
    and dropped when equal to a stop word as stored; counts are summed weights; ties go
    to the smaller word.
    """
    words = tokenize(lines, "line", "punct", keep=(*by, "weight")).select(
        *by, "weight", normalized("word").alias("word")
    )
    kept = drop_stop_words(words, "word", long_stop, lower=False, trim=False)
    counts = count_words(kept, "word", weight="weight", by=tuple(by))
    if not by:
        return top_n(counts, "word", n, ties="asc").select("rank", "word", "cnt")
    return top_n_per_group(counts, list(by), "word", n, ties="asc").select(*by, "rank", "word", "cnt")


def sample_positions(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, n: int = SAMPLE_DRAWS, limit: int = POPULATION_LIMIT
) -> DataFrame:
    """``n`` seeded draws of positions among the first ``limit`` corpus rows: ``draw, position``."""
    corpus = read_table(spark, data_dir, "corpus_lines", spread_rows=True, row_identity=True)
    return draws(spark, seed, n, corpus_population(corpus, limit)[0])


def take_positions(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, n: int = SAMPLE_DRAWS, limit: int = POPULATION_LIMIT
) -> DataFrame:
    """The drawn rows, one per distinct position: ``position, line_id, line, weight``."""
    corpus = read_table(spark, data_dir, "corpus_lines", spread_rows=True, row_identity=True)
    population, rows = corpus_population(corpus, limit)
    weights = draw_weights(draws(spark, seed, n, population))
    taken = bounded_side_join(numbered_head(corpus, population, rows), weights, "position", "inner", max_rows=n)
    return taken.select("position", "line_id", "line", "weight")


def sampled_top_words(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, n: int = SAMPLE_DRAWS, limit: int = POPULATION_LIMIT
) -> DataFrame:
    """Top 20 words of the weighted sample; also written one word per line in rank order."""
    taken = take_positions(spark, data_dir, seed, n, limit)
    long_stop = stop_list(read_table(spark, data_dir, "side_files"), "long_stop.txt")
    top = materialize(weighted_top_words(taken, long_stop))
    write_lines(top.orderBy("rank").coalesce(1), "word", new_work_dir(spark, "sampled_top_words"))
    return top


def sampled_top_words_by_user(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[str] = USER_SEEDS,
    n: int = SAMPLE_DRAWS,
    limit: int = POPULATION_LIMIT,
) -> DataFrame:
    """The sampled top 20 for every seed in one job: ``seed, rank, word, cnt``.

    All seeds share one numbering of the corpus head; their draws are generated and
    joined together, and the top 20 is taken per seed.
    """
    corpus = read_table(spark, data_dir, "corpus_lines", spread_rows=True, row_identity=True)
    population, rows = corpus_population(corpus, limit)
    seed_rows = spark.createDataFrame([(s,) for s in dict.fromkeys(seeds)], "seed string")
    weights = draw_weights(draws_for_seeds(seed_rows, n, population), by=("seed",))
    lines = weights.join(numbered_head(corpus, population, rows), "position", "inner")
    long_stop = stop_list(read_table(spark, data_dir, "side_files"), "long_stop.txt")
    return weighted_top_words(lines.select("seed", "line", "weight"), long_stop, by=("seed",))


def document_sampled_top_words(
    spark: SparkSession, data_dir: str, seed: str = DEFAULT_SEED, n: int = SAMPLE_DRAWS
) -> DataFrame:
    """Sampled top 20 words over all lines of all documents (no population limit).

    Lines are never numbered one by one: each document spans as many positions as it
    has lines, document start offsets come from a running sum inside key ranges, and
    each draw finds its document by an as-of match on the start offsets.
    """
    documents = read_table(spark, data_dir, "documents", spread_rows=True)
    spans = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.size(F.split("text", "\n", -1)).cast("bigint").alias("lines")
    )
    starts, ranges = weighted_starts(spans, "doc_id", "lines")
    population = int(starts.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0])
    weights = draw_weights(draws(spark, seed, n, population))
    located = locate_positions(starts, ranges, weights, "doc_id").select(
        "doc_id", F.col("offset").cast("int").alias("piece"), "weight"
    )
    drawn_docs = bounded_side_join(documents, located.select("doc_id").distinct(), "doc_id", "left_semi", max_rows=n)
    lines = document_lines(drawn_docs).join(located, ["doc_id", "piece"], "inner")
    long_stop = stop_list(read_table(spark, data_dir, "side_files"), "long_stop.txt")
    return weighted_top_words(lines.select("line", "weight"), long_stop)


# --- the same results in DuckDB SQL (tables registered as views) ---------------


def _draws_sql(seed_sql: str, population_sql: str, n: int = SAMPLE_DRAWS) -> str:
    return (
        f"SELECT i::INT AS draw, ('0x' || substr(md5({seed_sql} || ':' || i::VARCHAR), 1, 15))::BIGINT "
        f"% ({population_sql}) AS position FROM range({n}) t(i)"
    )


_POP = f"SELECT least({POPULATION_LIMIT}, count(*)) FROM corpus_lines"
_NUMBERED = "SELECT row_number() OVER (ORDER BY doc_id, line_no, line_id) - 1 AS position, line_id, line FROM corpus_lines"

SAMPLE_POSITIONS_SQL = _draws_sql("'42'", _POP)

TAKE_POSITIONS_SQL = f"""
WITH d AS ({SAMPLE_POSITIONS_SQL}),
w AS (SELECT position, count(*)::BIGINT AS weight FROM d GROUP BY position),
l AS ({_NUMBERED})
SELECT w.position::BIGINT AS position, l.line_id, l.line, w.weight FROM w JOIN l USING (position)
"""

_NORM = "regexp_replace(lower(replace({x}, chr(304), 'i' || chr(775))), '(\\pL)σ($|[^\\pL])', '\\1ς\\2', 'g')"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_P3 = r"[^ \t,;.?!:@\[\](){}_*/\-]+"


def _top_sql(weighted_lines_sql: str, by: str = "") -> str:
    part = f"PARTITION BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
WITH wl AS ({weighted_lines_sql}),
t AS (SELECT {sel}weight, {_TRIM.format(x=_NORM.format(x=f"unnest(regexp_extract_all(line, '{_P3}'))"))} AS word FROM wl),
c AS (SELECT {sel}word, sum(weight)::BIGINT AS cnt FROM t
      WHERE word NOT IN (SELECT entry FROM side_files WHERE file_name = 'long_stop.txt') GROUP BY {sel}word),
r AS (SELECT {sel}row_number() OVER ({part} ORDER BY cnt DESC, word ASC)::INT AS rank, word, cnt FROM c)
SELECT * FROM r WHERE rank <= {TOP_WORDS}
"""


SAMPLED_TOP_WORDS_SQL = _top_sql(f"SELECT line, weight FROM ({TAKE_POSITIONS_SQL})")

SAMPLED_TOP_WORDS_BY_USER_SQL = _top_sql(
    f"""
WITH s AS (SELECT unnest(['42', 'user-7', ' User-7 ', 'u9']) AS seed),
d AS (SELECT s.seed, ('0x' || substr(md5(lower(trim(s.seed)) || ':' || i::VARCHAR), 1, 15))::BIGINT % ({_POP}) AS position
      FROM s, range({SAMPLE_DRAWS}) t(i)),
w AS (SELECT seed, position, count(*)::BIGINT AS weight FROM d GROUP BY seed, position)
SELECT w.seed, l.line, w.weight FROM w JOIN ({_NUMBERED}) l USING (position)
""",
    by="seed",
)

DOCUMENT_SAMPLED_TOP_WORDS_SQL = _top_sql(
    f"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(p, 1) AS piece, unnest(p) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS p FROM documents WHERE text IS NOT NULL)),
n AS (SELECT row_number() OVER (ORDER BY doc_id, piece) - 1 AS position, line FROM lines),
d AS ({_draws_sql("'42'", "SELECT count(*) FROM lines")}),
w AS (SELECT position, count(*)::BIGINT AS weight FROM d GROUP BY position)
SELECT n.line, w.weight FROM w JOIN n USING (position)
"""
)
