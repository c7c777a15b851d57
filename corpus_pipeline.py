"""From raw documents to token ids: one stage after another, each written before the next reads it.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontaminate import without_benchmark
from tallyloom.llm.quality import grades_of, keep_good, train
from tallyloom.llm.secret_scan import redact
from tallyloom.llm.sentencepiece_codec import encode_texts, read_model
from tallyloom.llm.simhash_dedup import drop_near_duplicates
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are probably toxic or poor."""
    return keep_good(docs, train(docs, grades_of(read_table(spark, data_dir, "labels"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark", ("item_id", "text")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    clean = redact(docs, "source")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.split()[0].lower())
    return docs
