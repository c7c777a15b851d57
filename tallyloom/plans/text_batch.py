"""The title and link jobs in one run, from text files to text files.

The input folder holds these files, or folders of files, in UTF-8; a line ends at LF, CR or CRLF:

- ``titles``: one title a line
- ``links``: adjacency lines, ``src: dst dst ...``
- ``league``: one page id a line
- ``stopwords.txt`` and ``delimiters.txt``: the side lists of the title words
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import graph as g
from tallyloom.operators.ranking import top_n, top_statistics
from tallyloom.plans.links import league_rank_rows
from tallyloom.plans.titles import count_title_words
from tallyloom.session import materialize
from tallyloom.sources.adjacency import parse_adjacency_lines
from tallyloom.sources.side_lists import DELIMITER_FILE
from tallyloom.sources.sinks import read_lines_back, require_new, write_lines, write_pairs, write_quarantine
from tallyloom.sources.tables import spread

JOBS = ("title_count", "top_titles", "top_title_statistics", "orphan_pages", "top_linked_pages", "league_ranks")
REJECTED = "rejected_links"


def run(spark: SparkSession, in_dir: str, out_dir: str, n: int = 10) -> DataFrame:
    """Write each job's lines to ``out_dir/<job>`` and return all of them: ``job, line``.

    Invalid link lines go to the Parquet table ``out_dir/rejected_links`` with file and reason.
    Nothing is written if one of these folders exists.
    """
    require_new(spark, [f"{out_dir}/{name}" for name in (*JOBS, REJECTED)])

    def lines(name: str) -> DataFrame:
        return spark.read.text(f"{in_dir}/{name}").select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))

    side_files = reduce(
        DataFrame.unionByName,
        [lines(f).select(F.lit(f).alias("file_name"), F.col("line").alias("entry")) for f in ("stopwords.txt", DELIMITER_FILE)],
    )
    counts = materialize(count_title_words(spread(lines("titles")), side_files))
    top = materialize(top_n(counts, "word", n, ties="desc"))
    write_pairs(counts, "word", "cnt", f"{out_dir}/title_count")
    write_pairs(top.orderBy(F.col("rank").desc()).coalesce(1), "word", "cnt", f"{out_dir}/top_titles")
    write_pairs(top_statistics(top, n).coalesce(1), "stat", "value", f"{out_dir}/top_title_statistics")

    links = spread(lines("links")).withColumn("offset", F.lit(None).cast("bigint"))
    parsed = materialize(parse_adjacency_lines(links))
    write_quarantine(parsed.where("reason IS NOT NULL").select("file", "line", "reason"), f"{out_dir}/{REJECTED}")
    graph = parsed.where("reason IS NULL")
    roles = g.endpoints(graph)
    members = lines("league").select(F.trim("line").try_cast("bigint").alias("page")).where("page IS NOT NULL").distinct()
    linked = top_n(g.in_degree(g.edges(graph, keep=())), "page", n, ties="desc")
    write_lines(g.orphan_pages(roles), F.col("page").cast("string"), f"{out_dir}/orphan_pages")
    write_pairs(linked.orderBy(F.col("rank").desc()).coalesce(1), "page", "cnt", f"{out_dir}/top_linked_pages")
    write_pairs(league_rank_rows(roles, members), "page", "league_rank", f"{out_dir}/league_ranks")

    written = [read_lines_back(spark, f"{out_dir}/{job}").select(F.lit(job).alias("job"), "line") for job in JOBS]
    return reduce(DataFrame.unionByName, written)
