"""Line sources: corpus lines, document text cut into lines, titles embedded in pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import strip_final_cr


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per LF- or CRLF-terminated line of text files: ``file, line``."""
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.input_file_name().alias("file"), strip_final_cr("value").alias("line"))


def document_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut each document's text at every LF, keeping empty pieces: ``doc_id, piece, line``.

    Null text gives no line. ``piece`` is the 0-based index of the line in its document.
    """
    return documents.where(F.col(text_col).isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("piece", "line")
    )


def page_titles(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The text between the first ``<title>`` and the next ``</title>`` of each page.

    Tags are matched exactly and case-sensitively; a title holds no ``<``. Pages without
    one, or with null html, give no row.
    """
    title = F.regexp_extract(F.col(html_col), r"<title>([^<]*)</title>", 1)
    has_title = F.col(html_col).rlike(r"<title>[^<]*</title>")
    # The first '<title>' must be the one that is closed: an earlier unclosed tag wins.
    first_open = F.locate("<title>", F.col(html_col))
    match_at = F.regexp_instr(F.col(html_col), F.lit(r"<title>[^<]*</title>"), F.lit(0))
    return pages.where(has_title & (first_open == match_at)).select("page_id", title.alias("line"))
