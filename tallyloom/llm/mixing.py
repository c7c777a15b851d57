"""Mix sources to target weights: which documents, and how many of their words, a training mix takes.

Every source has a target of words. Its documents are put in random order by a hash, and the mix
takes them from the front until the target is reached, several times over if it exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.positions import number_rows, ordered_rows, row_range
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

SEED = 2024
WEIGHTS = (1, 2, 3)
#: A document is taken at most this often.
MOST_EPOCHS = 3
WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
RESULTS = ("source_size", "target", "taken")


def words_in(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACES, -1))).otherwise(0).cast("bigint")


def word_targets(
    sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.0, most_epochs: int = MOST_EPOCHS
) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words that the mix should take of each.

    In code-point order, a missing source last, the sources weigh ``weights``, repeated as often
    as needed, and divide ``share`` of all words by weight. A target ends at ``most_epochs`` times the
    source's size; what it can't use is divided among the others, again by weight.
    """
    order = sources.withColumn("__missing", F.col("source").isNull())
    numbered, _ = number_rows(order, ["__missing", "source"])
    turn = (F.col("position") % len(weights) + 1).cast("int")
    weighed = materialize(
        numbered.select(
            "source",
            "source_size",
            F.element_at(F.array(*map(F.lit, weights)), turn).cast("bigint").alias("__weight"),
            (F.col("source_size") * most_epochs).alias("__most"),
        ),
        "source-weights",
    )
    total = int((weighed.agg(F.sum("source_size")).first()[0] or 0) * share)
    a_weight, full = 0.0, -1
    while True:
        above = F.col("__most") <= F.lit(a_weight) * F.col("__weight")
        now, used, open_weight = weighed.agg(
            F.count_if(above), F.sum(F.when(above, F.col("__most"))), F.sum(F.when(~above, F.col("__weight")))
        ).first()
        if now == full or not open_weight:
            break
        full, a_weight = now, (total - (used or 0)) / open_weight
    target = F.when(above, F.col("__most").cast("double")).otherwise(F.lit(a_weight) * F.col("__weight"))
    return weighed.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = 1.0,
    most_epochs: int = MOST_EPOCHS,
    seed: int = SEED,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (see :func:`word_targets`) and ``taken``, the words taken of each row.

    The taken words of a source add up to its target without the fraction: the last document is
    cut where the target is reached. Rows are ranked by a hash of seed and id, so a rerun takes the
    same; equal ids follow one another by size, and a null id is an id like any other. A document without words gives
    none. Columns of ``docs`` that are named like a result are replaced.

    The rows are dealt into ranges of (source, hash), so a large source lies in many ranges, and
    only one sum per range and source is needed to know how many words come before a range.
    """
    kept = [c for c in docs.columns if c not in RESULTS]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.col(source_column).alias("source"),
        F.coalesce(F.col(size_column), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"),
        F.col(id_column).alias("id"),
    )
    rows = ordered_rows(rows, ["source", "key", "id", "size"]).withColumn("range", row_range("at"))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    targets = word_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    t, s = targets.alias("t"), starts.alias("s")
    spans = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "target").alias("p")
    r = rows.alias("r")
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.range") == F.col("p.range"))
    joined = r.join(spans, same).select("r.*", "start", *RESULTS[:2])
    inside = Window.partitionBy("source", "range").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    goal = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    rest = goal - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return joined.select("row.*", *RESULTS[:2], (whole * F.col("size") + part).cast("bigint").alias("taken"))


def mixed_texts(mixed: DataFrame, text_column: str = "text", size_column: str = "size") -> DataFrame:
    """The mix itself: a row of :func:`mix` for each time its text is taken, numbered in ``epoch`` from 1.

    A text that is taken in part ends after its last word taken; white space before that stays.
    """
    size, taken = F.col(size_column), F.col("taken")
    times = F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")))
    copies = mixed.where((taken > 0) & (size > 0)).withColumn("epoch", times)
    left = F.least(size, taken - (F.col("epoch") - 1) * size).cast("int")
    words = F.regexp_extract_all(text_column, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    cut = F.array_join(F.slice(words, F.lit(1), left), "")
    return copies.withColumn(text_column, F.when(left == size, F.col(text_column)).otherwise(cut))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "source", "text"))
    sized = docs.select("doc_id", "source", words_in(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "size", *RESULTS, "source")
