"""Link-graph operators over a parsed adjacency table (``src, dsts``) or an edge table.

Hubs that receive a large share of all links are harmless here: every count is a
partial aggregate inside each task before the exchange, so a hub moves as one row per
task, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import small_side_join
from tallyloom.session import bucketed, materialize, new_work_dir

SOURCE = "source"
TARGET = "target"


def edges(graph: DataFrame, keep: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """One row per link: ``keep..., pos, src, dst``; duplicates and self-links kept."""
    return graph.select(*keep, "src", F.posexplode("dsts").alias("pos", "dst")).select(
        *keep, "pos", "src", "dst"
    )


def endpoints(graph: DataFrame) -> DataFrame:
    """Every page occurrence of an adjacency table: ``page, role``.

    One ``source`` row per line and one ``target`` row per listed target, produced by a
    single generator over one scan.
    """
    items = F.concat(
        F.array(F.struct(F.col("src").alias("page"), F.lit(SOURCE).alias("role"))),
        F.transform("dsts", lambda d: F.struct(d.alias("page"), F.lit(TARGET).alias("role"))),
    )
    return graph.select(F.inline(items))


def edge_endpoints(edge_rows: DataFrame) -> DataFrame:
    """Page occurrences of an edge table (``src, dst``; a null ``dst`` names only its source)."""
    items = F.array(
        F.struct(F.col("src").alias("page"), F.lit(SOURCE).alias("role")),
        F.struct(F.col("dst").alias("page"), F.lit(TARGET).alias("role")),
    )
    return edge_rows.select(F.inline(items)).where(F.col("page").isNotNull())


def in_degree(edge_rows: DataFrame) -> DataFrame:
    """Inbound links per linked page: ``page, cnt``. Pages never linked do not appear."""
    return (
        edge_rows.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("page"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def in_degree_with_zero(page_roles: DataFrame) -> DataFrame:
    """Inbound links for every page seen as a source or a target: ``page, cnt``; sources only get 0."""
    return page_roles.groupBy("page").agg(
        F.sum(F.when(F.col("role") == TARGET, 1).otherwise(0)).cast("bigint").alias("cnt")
    )


def orphan_pages(page_roles: DataFrame) -> DataFrame:
    """Sources that no page links to (a self-link counts as a link): ``page``."""
    return in_degree_with_zero(page_roles).where(F.col("cnt") == 0).select("page")


def restrict_to(page_roles: DataFrame, members: DataFrame) -> DataFrame:
    """Occurrences of member pages only (``members`` has column ``page``); a semi join."""
    return small_side_join(page_roles, members.select("page").distinct(), "page", "left_semi")


def occurrences_by_role(page_roles: DataFrame) -> DataFrame:
    """``page, role, occurrences``."""
    return page_roles.groupBy("page", "role").agg(F.count(F.lit(1)).alias("occurrences"))


#: Steps of the page ranks between two writes.
STEPS_A_WRITE = 4


def page_rank(graph: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``page, rank`` for every page seen as a source or a target; ranks sum to 1.

    A page's rank is ``(1 - damping) / N`` plus ``damping`` times what it receives: equal shares of
    the ranks of the pages that link to it (repeated links count) and, from every page without
    links, a share for all N pages. No pages give no rows.

    All pages get the same from the pages without links, so the ranks are in proportion to the
    weights ``1 + damping * (shares of the weights of linking pages)``, which are found step by step.
    All weights together are off by at most the sum of their last moves over ``1 - damping``. Where that
    is within ``tolerance / 2`` of a page's weight, the page has settled. Once no other page moves by more than
    ``tolerance / 2`` in a step, every rank is within ``tolerance`` of the solution, relative to its own size.
    Groups of pages that lead nowhere else settle slowest, so the weights of two writes are blended
    into those that would move least.
    """
    links = graph.select("src", F.explode("dsts").alias("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    links = materialize(links, "links")
    shares = links.join(links.groupBy("src").agg(F.sum("n").alias("all")), "src").select(
        "src", "dst", (F.col("n") / F.col("all")).alias("share"), F.lit(False).alias("own")
    )
    pages = materialize(endpoints(graph).select("page").distinct(), "pages")
    # A row from each page to itself carries its last weights along and keeps pages that nobody links to.
    own = pages.selectExpr("page AS src", "page AS dst", "0D AS share", "true AS own")
    start = pages.select("page", F.lit(1 / (1 - damping)).alias("weight"))
    # The links stay where they are; a step moves only weights and partial sums.
    with bucketed(shares.unionByName(own), "src", "shares") as shares:
        return _settled_ranks(shares, start, damping, tolerance)


def _settled_ranks(shares: DataFrame, weights: DataFrame, damping: float, tolerance: float) -> DataFrame:
    move, before, blend_below = F.col("weight") - F.col("last"), None, float("inf")
    while True:
        for _ in range(STEPS_A_WRITE):
            sent = shares.join(weights.withColumnRenamed("page", "src"), "src")
            weights = sent.groupBy(F.col("dst").alias("page")).agg(
                (F.sum(F.col("weight") * F.col("share")) * damping + 1).alias("weight"),
                F.max(F.when(F.col("own"), F.col("weight"))).alias("last"),
            )
        written = weights = materialize(weights, "weights")
        moved, total = written.agg(F.sum(F.abs(move)), F.sum("weight")).first()
        settled = F.col("weight") * (1 - damping) * tolerance / 2 >= (moved or 0.0)
        if written.where(~settled & (F.abs(move) > tolerance / 2)).isEmpty():
            return written.select("page", (F.col("weight") / F.lit(total)).alias("rank"))
        # A blend may move more in sum; plain steps then bring the sum down before the next one.
        if before is not None and moved <= blend_below:
            weights, blend_below = _blended(written, before), moved * damping**STEPS_A_WRITE
        before = written


def _blended(weights: DataFrame, before: DataFrame) -> DataFrame:
    """``page, weight``: the blend of two writes (``page, weight, last``) with the least sum of squared moves."""
    older = before.select("page", F.col("weight").alias("old"), (F.col("weight") - F.col("last")).alias("old_move"))
    both = weights.join(older, "page").withColumn("move", F.col("weight") - F.col("last"))
    change = F.col("move") - F.col("old_move")
    part = both.agg(F.try_divide(F.sum(change * F.col("move")), F.sum(change * change))).first()[0] or 0.0
    return both.select("page", (F.col("weight") - (F.col("weight") - F.col("old")) * part).alias("weight"))


def link_distances(graph: DataFrame, starts: DataFrame) -> DataFrame:
    """``page, clicks``: fewest links from any page in ``starts`` (column ``page``) to every page.

    Null where no path leads. Each step follows the links of the pages found in the step
    before and keeps those not found yet; steps are written to shared storage, and there are as
    many as the longest of the shortest paths.
    """
    spark = graph.sparkSession
    links = materialize(graph.select("src", F.explode("dsts").alias("page")).where("src != page").distinct(), "links")
    pages = materialize(endpoints(graph).select("page").distinct(), "pages")
    folder, clicks = new_work_dir(spark, "clicks"), 0
    found = pages.join(starts.select("page"), "page", "left_semi")
    while True:
        step = f"{folder}/clicks={clicks}"
        found.write.parquet(step)
        reached = spark.read.schema("page bigint, clicks int").parquet(folder)
        newest = spark.read.schema("page bigint").parquet(step)
        if newest.isEmpty():
            return pages.join(reached, "page", "left")
        ahead = links.join(newest.withColumnRenamed("page", "src"), "src", "left_semi").select("page").distinct()
        found, clicks = ahead.join(reached, "page", "left_anti"), clicks + 1
