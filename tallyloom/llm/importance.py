"""Resample documents so that they resemble a target collection.

Words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent it is
in the target than in the documents, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the greatest sums draws without replacement, with
chances in proportion to the exponent of the weight. Weights, gains and sums are in thousandths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.ascii_terms import terms_of
from tallyloom.llm.radix_sort import radix_ranks
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 1
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10


def feature_buckets(words: list[bytes], run_words: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``run_words`` words, repeats included."""
    features = list(words)
    for size in range(2, run_words + 1):
        features += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return np.fromiter(map(crc32, features), np.uint32, len(features)) % buckets


def bucket_counts(texts: DataFrame, text_column: str, run_words: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` in each bucket: one array per task, added up by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += np.bincount(feature_buckets(terms_of(text.as_py()), run_words, buckets), minlength=buckets)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "n"])

    parts = texts.select(F.col(text_column).cast("string").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of wanted over found frequency, one added to every bucket."""
    buckets = len(found)
    all_found, all_wanted = float(found.sum()) + buckets, float(wanted.sum()) + buckets
    ratios = [(t + 1.0) * all_found / ((s + 1.0) * all_wanted) for s, t in zip(found.tolist(), wanted.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def scored(
    docs: DataFrame, gains: np.ndarray, run_words: int, seed: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs``."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                at = feature_buckets(words, run_words, len(gains))
                weight = int(gains[at].sum()) // len(at) if len(at) else 0
                rows.append((doc_id, len(words), len(at), weight, weight + noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    rows = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string").cast("binary"))
    return rows.mapInArrow(score, ", ".join(f"{n} bigint" for n in names))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``; ``target`` has the same text column.

    ``percent`` of the documents with at least ``least_words`` words are drawn, greatest score
    first, ties to the smaller id; ``rank`` counts them from 1 and is null for all others.
    Null and empty texts have no features and weigh 0. Rows that repeat an id have equal
    noise and are drawn each for itself. A null id comes after all others in a tie.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_column, run_words, buckets), bucket_counts(target, text_column, run_words, buckets)
    )
    rows = materialize(scored(docs, gains, run_words, seed, id_column, text_column), "scores")
    fit = F.col("n_words") >= least_words
    keys = rows.where(fit).select(
        "*", (-F.col("score")).alias("__falling"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("__id")
    )
    ranked = radix_ranks(keys, ["__falling", "__id"])
    drawn = rows.where(fit).count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    chosen = ranked.select(*result, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return chosen.unionByName(rows.where(~fit).select(*result, F.lit(None).cast("bigint").alias("rank")))


def drawn_documents(docs: DataFrame, resampled: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id was drawn."""
    ids = resampled.where("rank IS NOT NULL").select(F.col("doc_id").alias(id_column))
    return docs.join(ids, id_column, "left_semi").select(*docs.columns)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return resample(docs, read_table(spark, data_dir, "benchmark", ("text",)))
