"""Quality selection by an ordinal regression on graded ratings.

One weight per hashed text feature is shared by all grades; ordered thresholds cut the
score into grades (a cumulative-link model): P(grade <= k) = sigmoid(threshold_k - score).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.words import STEP, mixed, text_slices, words_of
from tallyloom.sources.tables import read_table

FEATURE_BITS = 18
#: Most labelled documents the model is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 8192
#: Documents whose probability of the best grade is lower are rejected.
MIN_PROBABILITY = 0.5
#: A feature counts when at least this many sampled documents have it.
MIN_DOCUMENTS = 5
PENALTY = 3e-3


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def features(texts: pa.Array, active: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs: words, their last byte, and words that repeat the one before."""
    words = words_of(texts, lower=True)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    last = mixed(words.last.astype(np.uint64) + STEP)
    rows = np.concatenate([words.row, words.row, words.row[again]])
    kinds = np.concatenate([words.hash, last, np.full(len(again), 12345, np.uint64)])
    found = (kinds >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    if active is not None:
        kept = active[found]
        rows, found = rows[kept], found[kept]
    pairs = np.unique(rows << FEATURE_BITS | found)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit(rows: np.ndarray, found: np.ndarray, grades: np.ndarray, steps: int = 200, penalty: float = PENALTY) -> OrdinalModel:
    """Fit on (row, feature) pairs by full-batch AdaGrad; grades are 0, 1, ... without gaps.

    The absolute-value penalty leaves most features, the chance finds of rare words, at zero.
    """
    n, top = len(grades), int(grades.max(initial=0))
    weights = np.zeros(1 << FEATURE_BITS)
    if not top:
        return OrdinalModel(weights, np.zeros(0))
    common = np.bincount(found, minlength=len(weights)) >= min(MIN_DOCUMENTS, n)
    rows, found = rows[common[found]], found[common[found]]
    below = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    cuts = np.log(below / (1 - below))
    squares, cut_squares = np.full(len(weights), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        scores = np.bincount(rows, weights[found], n)
        edges = np.concatenate([np.full((n, 1), -np.inf), cuts - scores[:, None], np.full((n, 1), np.inf)], axis=1)
        chance = 1 / (1 + np.exp(-edges.clip(-40, 40)))
        at = np.arange(n)
        high, low = chance[at, grades + 1], chance[at, grades]
        mass = (high - low).clip(1e-12)
        slope_high, slope_low = high * (1 - high) / mass, low * (1 - low) / mass
        gradient = np.bincount(found, ((slope_high - slope_low) / n)[rows], len(weights))
        cut_gradient = np.array([(slope_low[grades == k + 1].sum() - slope_high[grades == k].sum()) / n for k in range(top)])
        squares += gradient**2
        cut_squares += cut_gradient**2
        rate = 0.3 / np.sqrt(squares)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        cuts = np.maximum.accumulate(cuts - 0.1 * cut_gradient / np.sqrt(cut_squares) + 1e-9 * np.arange(top))
    return OrdinalModel(weights, cuts)


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``sample_rows`` of the ``ratings`` (doc_id, grade) joined to ``docs`` (doc_id, text)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, found = features(part.column("text"))
                cuts = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("grade"), lists], ["grade", "found"])

    chosen = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("grade").cast("int").alias("grade"), "text")
    sample = rated.mapInArrow(extract, "grade int, found array<int>").toArrow()
    lists = sample.column("found").combine_chunks()
    rows = np.repeat(np.arange(sample.num_rows), np.asarray(pc.list_value_length(lists), np.int64))
    levels, grades = np.unique(np.asarray(sample.column("grade"), np.int64), return_inverse=True)
    return fit(rows, np.asarray(lists.flatten(), np.int64), grades if len(levels) else np.zeros(0, np.int64))


def _scored(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of batches with P(grade > k) per row and threshold."""
    active = model.weights != 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows, found = features(part.column("text"), active)
            yield part, model.tails(np.bincount(rows, model.weights[found], part.num_rows))


def _best(tails: np.ndarray) -> np.ndarray:
    """Chance of the highest grade; certain where the ratings had one grade or none."""
    return tails[:, -1] if tails.shape[1] else np.ones(len(tails))


def rate(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, expected_grade and best_probability, the chance of the highest grade.

    Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tails in _scored(batches, shared.value):
            columns = [part.column("doc_id"), pa.array(tails.sum(1)), pa.array(_best(tails))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_grade", "best_probability"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, expected_grade double, best_probability double")


def keep_good(docs: DataFrame, model: OrdinalModel, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, that likely have the highest grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tails in _scored(batches, shared.value):
            yield part.filter(pa.array(_best(tails) >= min_probability))

    return docs.mapInArrow(keep, docs.schema)


def grades_of(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity marks: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents worth training on, with their expected grade and probability of the best one."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    model = train(docs, grades_of(read_table(spark, data_dir, "labels")))
    return rate(docs, model).where(F.col("best_probability") >= MIN_PROBABILITY)
