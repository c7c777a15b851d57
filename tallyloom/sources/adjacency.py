"""Link graphs: adjacency text ``src: dst dst ...`` and edge tables.

Grammar of one adjacency line: trim characters up to U+0020 from both ends; an empty
result is a blank line and is skipped. The rest must contain ``:``. The source is the
text before the first ``:`` with surrounding white space removed; the targets are the
tokens after it, separated by runs of space, tab, CR, LF or form feed (``12:34`` is
valid). Source and targets must be unsigned decimal integers that fit a signed 64-bit
value. A line breaking any rule is invalid as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import trim_control

_ID = r"^[0-9]+\z"
_TARGET = r"[^ \t\r\n\f]+"


def _valid_id(text) -> F.Column:
    return text.rlike(_ID) & text.try_cast("bigint").isNotNull()


def parse_adjacency_lines(link_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parse: ``file, offset, line, src, dsts, reason``."""
    # The trimmed line is computed once and referenced by every rule below.
    link_lines = link_lines.select("file", "offset", "line", trim_control("line").alias("_body"))
    body = F.col("_body")
    colon = F.instr(body, ":")
    src_text = trim_control(body.substr(F.lit(1), colon - 1))
    targets = F.regexp_extract_all(F.substr(body, colon + 1), F.lit(_TARGET), 0)
    targets_ok = F.forall(targets, lambda t: _valid_id(t))
    reason = (
        F.when(colon == 0, F.lit("no colon"))
        .when(~_valid_id(src_text), F.lit("bad source"))
        .when(~targets_ok, F.lit("bad target"))
    )
    parsed = link_lines.select(
        "file",
        "offset",
        "line",
        F.when(colon > 0, src_text).alias("_src"),
        F.when(colon > 0, targets).alias("_targets"),
        reason.alias("reason"),
        (F.length(body) == 0).alias("_blank"),
    ).where(~F.col("_blank"))
    return parsed.select(
        "file",
        "offset",
        "line",
        F.when(F.col("reason").isNull(), F.col("_src").cast("bigint")).alias("src"),
        F.when(
            F.col("reason").isNull(), F.transform("_targets", lambda t: t.cast("bigint"))
        ).alias("dsts"),
        "reason",
    )


def parse_adjacency(link_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split adjacency lines into ``(graph, invalid)``.

    graph: one row per valid line, ``file, offset, src, dsts`` (targets in line order,
    duplicates and self-links kept, empty when none). invalid: ``file, offset, line, reason``.
    Blank lines appear in neither.
    """
    parsed = parse_adjacency_lines(link_lines)
    graph = parsed.where(F.col("reason").isNull()).select("file", "offset", "src", "dsts")
    invalid = parsed.where(F.col("reason").isNotNull()).select("file", "offset", "line", "reason")
    return graph, invalid


def edges_from_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """An edge table from two id columns: ``src, dst`` (a null target gives ``dst`` null).

    Each row is one link; repeated rows are repeated links. A row with a null target
    still names its source, so the source counts as a page of the graph.
    """
    return pairs.select(F.col(src_col).cast("bigint").alias("src"), F.col(dst_col).cast("bigint").alias("dst"))
