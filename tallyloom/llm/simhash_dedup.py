"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; two documents link when at most ``max_bits`` of them differ. The
bits are cut into ``blocks`` blocks. A linked pair differs in at most ``max_bits`` blocks, so
it agrees on some choice of the other ``blocks - max_bits``: each choice is a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
#: More blocks give longer keys and smaller buckets, for more keys a fingerprint.
BLOCKS = 7
#: Most fingerprints of a bucket that one task compares with one another.
TILE = 8192
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles; a text without words has fingerprint zero."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    last = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_hash, fp: the fingerprint as a signed bigint) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            fps = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), fps], ["doc_id", "text_hash", "fp"])

    text = F.col(text_column).cast("string").alias("text")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text, F.xxhash64(text))
    return rows.mapInArrow(compute, "doc_id bigint, text_hash bigint, fp bigint")


def block_keys(fp: Column, blocks: int, max_bits: int) -> Column:
    """One key per choice of ``blocks - max_bits`` blocks, hashed with the choice's number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), fp.bitwiseAND(F.lit(signed).cast("bigint"))))
    return F.array(*keys)


def linked_within(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Components of a bucket as (member, first member) links: at most one link a member."""
    members, roots, left = [], [], fps.view(np.uint64)
    while len(left) > 1:
        root, near, left = left[0], left[:1], left[1:]
        while len(near) and len(left):
            hit = np.zeros(len(left), bool)
            for at in range(0, len(near), 128):
                hit |= (np.bitwise_count(near[at : at + 128, None] ^ left) <= max_bits).any(0)
            near, left = left[hit], left[~hit]
            members.append(near)
            roots.append(np.full(len(near), root))
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(members or none).view(np.int64), np.concatenate(roots or none).view(np.int64)


def fingerprint_links(distinct: DataFrame, max_bits: int, blocks: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of one another, without listing all pairs.

    Buckets over ``tile`` fingerprints are cut into tiles, and each pair of tiles is one
    group, so no task holds an unbounded bucket and no pair is missed.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [linked_within(np.asarray(row.values), max_bits) for row in batch.column(0)]
            if found:
                a, b = (pa.array(np.concatenate(x)) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    keyed = distinct.select("fp", F.explode(block_keys(F.col("fp"), blocks, max_bits)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile)
    own = F.pmod(F.xxhash64("fp"), tiles)
    # Spark takes the keys for as small as the fingerprints they are made of, and would send them all to every executor.
    dealt = keyed.join(sizes.hint("merge"), "key").select("fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    groups = dealt.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.array_sort(F.collect_list("fp")).alias("fps")
    )
    return groups.select("fps").where("size(fps) > 1").distinct().mapInArrow(compare, "a bigint, b bigint").distinct()


def fingerprint_groups(marked: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """(fp, first, root) for every fingerprint: its smallest id, and a fingerprint that names its group.

    Both sides of this join and of those below grow with the documents, so they are sorted; none is sent to every executor.
    """
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-ids")
    roots = connected_components(fingerprint_links(distinct, max_bits, blocks))
    return distinct.join(roots.hint("merge"), distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    blocks: int = BLOCKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document itself included.
    Null and blank texts have fingerprint zero and link like any other; rows that repeat get
    a row each; a null id never names a component unless all of its ids are null.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    named = fingerprint_groups(marked, max_bits, blocks)
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(least.hint("merge"), "root").select("fp", "component_id")
    return marked.join(groups.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS
) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one row of each near-duplicate group: that of the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each for itself,
    and of rows equal in both one stays. A row without an id stays only if no other of its group has one.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", "text_hash")
    grouped = marked.join(fingerprint_groups(marked, max_bits, blocks).select("fp", "root").hint("merge"), "fp")
    best = grouped.groupBy("root").agg(F.min(order).alias("best")).select("best.doc_id", "best.text_hash")
    hashed = docs.withColumn("__text_hash", F.xxhash64(F.col("text").cast("string")))
    same = F.col("d.doc_id").cast("bigint").eqNullSafe(F.col("b.doc_id")) & (F.col("__text_hash") == F.col("b.text_hash"))
    kept = hashed.alias("d").join(best.alias("b").hint("merge"), same, "left_semi")
    return kept.dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents", ("doc_id", "text")))
