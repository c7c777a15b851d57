"""Link-graph jobs: parsing adjacency text, in-degrees, orphans, most-linked pages and
league ranks, over the adjacency text table or the order-to-part graph of ``lineitem``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import graph as g
from tallyloom.operators.joins import small_side_join
from tallyloom.operators.ranking import rank_by_count, top_n
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.adjacency import edges_from_pairs
from tallyloom.sources.adjacency import parse_adjacency as split_adjacency
from tallyloom.sources.sinks import write_lines, write_pairs, write_quarantine
from tallyloom.sources.tables import read_table

# League of the order-to-part graph: a fixed member list.
ORDER_PART_LEAGUE = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 1400, 14000, 140000, 999999999)


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed adjacency lines (``file, offset, src, dsts``); invalid lines are left out."""
    return split_adjacency(read_table(spark, data_dir, "link_lines", spread_rows=True))[0]


def load_graph(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Parsed adjacency lines (``file, offset, src, dsts``); invalid lines go to a quarantine table."""
    graph, invalid = split_adjacency(read_table(spark, data_dir, "link_lines", spread_rows=True))
    write_quarantine(invalid, new_work_dir(spark, f"{label}-rejected-links"))
    return graph


def league_members(spark: SparkSession, data_dir: str, league: int | None = None) -> DataFrame:
    """Distinct members of one league (``page``), or of every league (``league_id, page``)."""
    leagues = read_table(spark, data_dir, "leagues")
    if league is None:
        return leagues.select("league_id", F.col("page_id").alias("page")).distinct()
    return leagues.where(F.col("league_id") == league).select(F.col("page_id").alias("page")).distinct()


def parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_graph(spark, data_dir, "parse_adjacency")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per target occurrence: ``file, offset, pos, src, dst``."""
    return g.edges(link_graph(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degree(g.edges(link_graph(spark, data_dir), keep=()))


def in_degree_with_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degree_with_zero(g.endpoints(link_graph(spark, data_dir)))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources no page links to; also written one page id per line."""
    orphans = materialize(g.orphan_pages(g.endpoints(load_graph(spark, data_dir, "orphan_pages"))))
    write_lines(orphans, F.col("page").cast("string"), new_work_dir(spark, "orphan_pages"))
    return orphans


def top_linked_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most-linked pages, larger id first on ties; exported ascending as ``page<TAB>cnt``."""
    counts = g.in_degree(g.edges(load_graph(spark, data_dir, "top_linked_pages"), keep=()))
    top = materialize(top_n(counts, "page", n, ties="desc").select("page", "cnt", "rank"))
    write_pairs(top.orderBy(F.col("rank").desc()).coalesce(1), "page", "cnt", new_work_dir(spark, "top_linked"))
    return top


def restrict_to_league(spark: SparkSession, data_dir: str, league: int = 0) -> DataFrame:
    """Occurrences of one league's members by role (``source`` lines, ``target`` links)."""
    roles = g.endpoints(link_graph(spark, data_dir))
    return g.occurrences_by_role(g.restrict_to(roles, league_members(spark, data_dir, league)))


def league_rank_rows(page_roles: DataFrame, members: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``group..., page, cnt, league_rank`` for members that occur anywhere in the graph.

    The members are joined in first (a broadcast of the size-checked league), so only
    their occurrences reach the aggregate.
    """
    restricted = small_side_join(page_roles, members, "page", "inner")
    counts = restricted.groupBy(*group, "page").agg(
        F.sum(F.when(F.col("role") == g.TARGET, 1).otherwise(0)).cast("bigint").alias("cnt")
    )
    return rank_by_count(counts, "cnt", group, "league_rank")


def league_ranks(spark: SparkSession, data_dir: str, league: int = 0) -> DataFrame:
    """Rank of each member of one league; written as ``page<TAB>rank`` lines."""
    roles = g.endpoints(link_graph(spark, data_dir))
    ranks = materialize(league_rank_rows(roles, league_members(spark, data_dir, league)))
    write_pairs(ranks, "page", "league_rank", new_work_dir(spark, "league_ranks"))
    return ranks.select("page", "cnt", "league_rank")


def league_ranks_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """League ranks of every league in one pass over the graph."""
    roles = g.endpoints(link_graph(spark, data_dir))
    ranks = league_rank_rows(roles, league_members(spark, data_dir), ("league_id",))
    return ranks.select("league_id", "page", "cnt", "league_rank")


def rank_by_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its in-degree and the number of pages with a strictly smaller one."""
    counts = g.in_degree_with_zero(g.endpoints(link_graph(spark, data_dir)))
    return rank_by_count(counts, "cnt", (), "league_rank").select("page", "cnt", "league_rank")


def page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Rank of every page; a page passes its rank on in equal shares over its links."""
    return g.page_rank(link_graph(spark, data_dir), damping, tolerance)


def link_distances(spark: SparkSession, data_dir: str, league: int = 0) -> DataFrame:
    """Fewest clicks from any page of one league to every page; null where no path leads."""
    return g.link_distances(link_graph(spark, data_dir), league_members(spark, data_dir, league))


# --- the order-to-part graph ------------------------------------------------------


def order_part_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lineitem row is one link from its order key to its part key (``src, dst``)."""
    return edges_from_pairs(read_table(spark, data_dir, "lineitem", spread_rows=True), "l_orderkey", "l_partkey")


def order_part_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.orphan_pages(g.edge_endpoints(order_part_edges(spark, data_dir)))


def order_part_top_linked(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    counts = g.in_degree(order_part_edges(spark, data_dir))
    return top_n(counts, "page", n, ties="desc").select("page", "cnt", "rank")


def order_part_league_ranks(
    spark: SparkSession, data_dir: str, members: Sequence[int] = ORDER_PART_LEAGUE
) -> DataFrame:
    roles = g.edge_endpoints(order_part_edges(spark, data_dir))
    league = spark.createDataFrame([(int(m),) for m in members], "page bigint").distinct()
    return league_rank_rows(roles, league).select("page", "cnt", "league_rank")


# --- the same results in DuckDB SQL (tables registered as views) ---------------

_PARSED = r"""
WITH b AS (
  SELECT file, "offset", line,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body FROM link_lines),
c AS (
  SELECT *, strpos(body, ':') AS colon FROM b WHERE length(body) > 0),
p AS (
  SELECT file, "offset",
         regexp_replace(substr(body, 1, colon - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
         regexp_extract_all(substr(body, colon + 1), '[^ \t\r\n\f]+') AS t
  FROM c WHERE colon > 0)
SELECT file, "offset", TRY_CAST(s AS BIGINT) AS src, list_transform(t, lambda x: TRY_CAST(x AS BIGINT)) AS dsts
FROM p
WHERE regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
  AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
      IS NOT FALSE
"""

PARSE_ADJACENCY_SQL = _PARSED

LINK_EDGES_SQL = f"""
SELECT file, "offset", (generate_subscripts(dsts, 1) - 1)::INT AS pos, src, unnest(dsts) AS dst
FROM ({_PARSED})
"""

_ROLES = f"""
SELECT src AS page, 'source' AS role FROM ({_PARSED})
UNION ALL SELECT unnest(dsts) AS page, 'target' AS role FROM ({_PARSED})
"""

IN_DEGREE_SQL = f"""
SELECT dst AS page, count(*)::BIGINT AS cnt FROM ({LINK_EDGES_SQL}) GROUP BY dst
"""

IN_DEGREE_WITH_ZERO_SQL = f"""
SELECT page, sum(CASE WHEN role = 'target' THEN 1 ELSE 0 END)::BIGINT AS cnt FROM ({_ROLES}) GROUP BY page
"""

ORPHAN_PAGES_SQL = f"""
SELECT page FROM ({IN_DEGREE_WITH_ZERO_SQL}) WHERE cnt = 0
"""

TOP_LINKED_PAGES_SQL = f"""
SELECT page, cnt, row_number() OVER (ORDER BY cnt DESC, page DESC)::INT AS rank
FROM ({IN_DEGREE_SQL}) ORDER BY cnt DESC, page DESC LIMIT 10
"""

RESTRICT_TO_LEAGUE_SQL = f"""
SELECT page, role, count(*)::BIGINT AS occurrences FROM ({_ROLES})
WHERE page IN (SELECT page_id FROM leagues WHERE league_id = 0)
GROUP BY page, role
"""

LEAGUE_RANKS_SQL = f"""
WITH c AS (
  SELECT page, sum(CASE WHEN role = 'target' THEN 1 ELSE 0 END)::BIGINT AS cnt FROM ({_ROLES})
  WHERE page IN (SELECT page_id FROM leagues WHERE league_id = 0) GROUP BY page)
SELECT page, cnt, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS league_rank FROM c
"""

LEAGUE_RANKS_ALL_SQL = f"""
WITH m AS (SELECT DISTINCT league_id, page_id AS page FROM leagues),
c AS (
  SELECT m.league_id, r.page, sum(CASE WHEN role = 'target' THEN 1 ELSE 0 END)::BIGINT AS cnt
  FROM ({_ROLES}) r JOIN m ON r.page = m.page GROUP BY m.league_id, r.page)
SELECT league_id, page, cnt, (rank() OVER (PARTITION BY league_id ORDER BY cnt) - 1)::BIGINT AS league_rank FROM c
"""

RANK_BY_IN_DEGREE_SQL = f"""
SELECT page, cnt, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS league_rank FROM ({IN_DEGREE_WITH_ZERO_SQL})
"""

ORDER_PART_ORPHANS_SQL = """
SELECT DISTINCT l_orderkey AS page FROM lineitem
WHERE l_orderkey NOT IN (SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
"""

ORDER_PART_TOP_LINKED_SQL = """
SELECT l_partkey AS page, count(*)::BIGINT AS cnt,
       row_number() OVER (ORDER BY count(*) DESC, l_partkey DESC)::INT AS rank
FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey ORDER BY cnt DESC, page DESC LIMIT 10
"""

ORDER_PART_LEAGUE_RANKS_SQL = f"""
WITH m AS (SELECT unnest([{", ".join(str(m) for m in ORDER_PART_LEAGUE)}])::BIGINT AS page),
seen AS (SELECT page FROM m WHERE page IN (SELECT l_orderkey FROM lineitem)
         OR page IN (SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)),
c AS (SELECT page, (SELECT count(*) FROM lineitem WHERE l_partkey = seen.page)::BIGINT AS cnt FROM seen)
SELECT page, cnt, (rank() OVER (ORDER BY cnt) - 1)::BIGINT AS league_rank FROM c
"""
