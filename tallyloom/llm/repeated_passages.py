"""Passages of 50 or more words that occur in several documents, by a sparse suffix array.

Only suffixes that start at minimisers are kept: the smallest word-group hash of every 19
consecutive positions. Two copies of a 50-word passage keep a suffix at the same place of
its first 19 words, and at least 32 words follow there. So the suffixes, sorted by their
next 32 words, have an equal neighbour from another document wherever a passage repeats.
From there the match is extended left and right: every 50-word run around such a suffix
is looked up in all other documents, and runs found there are joined into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.words import text_slices, window_hashes, words_of
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

PASSAGE_WORDS, SUFFIX_WORDS, GROUP_WORDS = 50, 32, 4
SPREAD = PASSAGE_WORDS - SUFFIX_WORDS + 1


def kept_suffixes(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimisers with enough words after them, and the hashes of their next words."""
    if len(hashes) < SUFFIX_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    groups = window_hashes(hashes, GROUP_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(groups, SPREAD).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    at = at[at + SUFFIX_WORDS <= len(hashes)]
    at = at[row[at] == row[at + SUFFIX_WORDS - 1]]
    return at, window_hashes(hashes, SUFFIX_WORDS)[at]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"))
            at, keys = kept_suffixes(words.hash, words.row)
            doc = np.asarray(part.column("doc_id"), np.int64)[words.row[at]]
            rows = np.unique(np.stack([keys.view(np.int64), doc], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["suffix", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes -> those equal to a neighbour, and the first and last of the partition.

    ``edge`` marks the latter, whose other neighbour lies in another partition.
    """
    held, first = np.zeros((0, 2), np.int64), True

    def compared(rows: np.ndarray, last: bool) -> pa.RecordBatch:
        nonlocal first
        same = rows[1:, 0] == rows[:-1, 0]
        shared = np.append(same, False) | np.insert(same, 0, False)
        edge = np.zeros(len(rows), bool)
        edge[0], edge[-1] = first, last
        # The row before and the row after only serve for comparison.
        out = np.arange(len(rows))[0 if first else 1 : len(rows) if last else -1]
        out = out[shared[out] | edge[out]]
        first = first and not len(rows) > 1
        columns = [rows[out, 0], rows[out, 1], shared[out], edge[out]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["suffix", "doc_id", "shared", "edge"])

    for batch in batches:
        rows = np.concatenate([held, np.stack([np.asarray(c, np.int64) for c in batch.columns], axis=1)])
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(1)
        rows = rows[new]
        if len(rows) > 2:
            yield compared(rows, False)
            rows = rows[-2:]
        held = rows
    if len(held):
        yield compared(held, True)


def shared_suffixes(docs: DataFrame) -> DataFrame:
    """(doc_id, suffix) for every kept suffix whose next words also occur in another document.

    Ranges over (suffix, doc_id) split a suffix that very many documents share over many tasks.
    """
    order = ["suffix", "doc_id"]
    suffixes = docs.mapInArrow(_suffixes, "suffix bigint, doc_id bigint")
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = materialize(array.mapInArrow(_neighbours, "suffix bigint, doc_id bigint, shared boolean, edge boolean"), "suffixes")
    met = compared.where("edge").groupBy("suffix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    late = compared.where("edge AND NOT shared").join(met, "suffix", "left_semi")
    return compared.where("shared").unionByName(late).select("doc_id", "suffix")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 50-word run around the shared suffixes of a document."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"))
            at, keys = kept_suffixes(words.hash, words.row)
            lists = part.column("suffixes")
            owner = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths(), np.int64))
            wanted = np.stack([owner, np.asarray(lists.flatten(), np.int64)], axis=1)
            own = np.stack([words.row[at], keys.view(np.int64)], axis=1)
            pair = np.dtype([("row", np.int64), ("key", np.int64)])
            at = at[np.isin(np.ascontiguousarray(own).view(pair).ravel(), np.ascontiguousarray(wanted).view(pair).ravel())]
            starts = np.unique((at[:, None] - np.arange(SPREAD)).ravel())
            starts = starts[(starts >= 0) & (starts + PASSAGE_WORDS <= len(words.hash))]
            starts = starts[words.row[starts] == words.row[starts + PASSAGE_WORDS - 1]]
            runs = window_hashes(words.hash, PASSAGE_WORDS)
            firsts = np.searchsorted(words.row, np.arange(part.num_rows))
            row = words.row[starts]
            columns = [np.asarray(part.column("doc_id"), np.int64)[row], starts - firsts[row], runs[starts].view(np.int64) if len(starts) else starts]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "word", "run"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word) of each longest stretch of ``docs`` (doc_id, text) that other documents repeat.

    Words are separated by white space and counted from 0; the end is exclusive. Null, empty
    and short texts have no passages. Rows with a null id are left out, and rows that share an
    id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    marked = shared_suffixes(docs).groupBy("doc_id").agg(F.collect_set("suffix").alias("suffixes"))
    runs = materialize(docs.join(marked, "doc_id").mapInArrow(_runs, "doc_id bigint, word bigint, run bigint"), "runs")
    common = runs.groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("run")
    found = runs.join(common, "run", "left_semi").select("doc_id", "word").distinct()
    by_place = Window.partitionBy("doc_id").orderBy("word")
    apart = F.coalesce((F.col("word") - F.lag("word").over(by_place) > PASSAGE_WORDS).cast("int"), F.lit(0))
    passages = found.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(by_place))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("word").alias("first_word"), (F.max("word") + PASSAGE_WORDS).alias("end_word")
    ).drop("passage")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents", ("doc_id", "text")))
