"""Exact top-k search by inner product, with most vectors ruled out by segment statistics.

A vector is cut into segments. With the mean m and the deviation d (root of the summed squared
differences from the mean) of each segment of length n, a segment's inner product is at most
n * m * m' + d * d'. Coarse segments rule out most pairs, finer ones more, and only the rest are multiplied
out. (A bound from above on the product is a bound from below on the distance.)

Queries and vectors are cut into blocks, and each pair of blocks is one task's work. Inside a task similar
queries are handled together, so that what is out of reach for one is mostly out of reach for all of them.
Vectors without any preferred direction lie within each other's bounds, and nearly all are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.sources.tables import read_table

TOP = 20
SCALE = 64
#: Segments per level, coarse to fine.
LEVELS = (4, 16)
#: Size of a block of queries or vectors, as 8-byte components.
BLOCK_BYTES = 64 << 20
QUERY_CHUNK, VECTOR_CHUNK = 64, 4096


def usable(ids: pa.Array, vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components; rows with a null, a null component or one that is not finite are left out.

    Shorter vectors are filled up with zeros.
    """
    sizes = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    values = np.asarray(vectors.flatten().cast(pa.float64()), np.float64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    good = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    good[row[~np.isfinite(values)]] = False
    whole = np.zeros((len(vectors), width), np.int64)
    kept = good[row]
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole[row[kept], place[kept]] = np.floor(SCALE * values[kept])
    return np.asarray(ids.fill_null(0), np.int64)[good], whole[good]


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of the vectors from above."""
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segments)))
    parts = padded.reshape(len(vectors), segments, -1)
    means = parts.mean(2)
    return np.concatenate([means * np.sqrt(parts.shape[2]), np.sqrt(((parts - means[..., None]) ** 2).sum(2))], axis=1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point, which is faster, where that is exact too."""
    size = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if size < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class Search:
    """The best ``top`` vectors so far for each query; ``multiplied`` counts the pairs not ruled out."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, top: int):
        # Queries that are high in the same segment come together.
        means = statistics(queries, LEVELS[-1])[:, : LEVELS[-1]]
        order = np.lexsort((means.max(1, initial=0), means.argmax(1))) if len(ids) else np.arange(0)
        self.ids, self.queries, self.top, self.multiplied = ids[order], queries[order], top, 0
        self.bounds = [statistics(self.queries, n) for n in LEVELS]
        self.least = np.full(len(ids), -(2**63), np.int64)
        self.best = np.zeros((0, 3), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [statistics(vectors, n) for n in LEVELS]
        found = [self.best]
        for at in range(0, len(self.ids), QUERY_CHUNK):
            rows = slice(at, at + QUERY_CHUNK)
            columns = np.arange(len(ids))
            # Rounding of the statistics must not rule out a pair that reaches the bound.
            floor = (self.least[rows] - 1e-6 * np.abs(self.least[rows]) - 1)[:, None]
            for bounds, level in zip(self.bounds, levels):
                open_ = bounds[rows] @ level[columns].T >= floor
                columns = columns[open_.any(0)]
            open_ = open_[:, open_.any(0)]
            scores = products(self.queries[rows], vectors[columns])
            self.multiplied += scores.size
            open_ &= (scores >= self.least[rows, None]) & (ids[columns] != self.ids[rows, None])
            crowded = np.flatnonzero(open_.sum(1) > self.top)
            if len(crowded):
                reached = np.where(open_[crowded], scores[crowded], -(2**63))
                reached = np.partition(reached, -self.top, axis=1)[:, -self.top]
                self.least[at + crowded] = np.maximum(self.least[at + crowded], reached)
                open_ &= scores >= self.least[rows, None]
            row, column = np.nonzero(open_)
            found.append(np.stack([row + at, scores[row, column], ids[columns[column]]], axis=1))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        counts = np.bincount(rows[:, 0], minlength=len(self.ids))
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.best = rows[place < self.top]
        full = self.best[np.flatnonzero(place[place < self.top] == self.top - 1)]
        self.least[full[:, 0]] = np.maximum(self.least[full[:, 0]], full[:, 1])


def _usable_rows(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    if not rows.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, width), np.int64)
    return usable(*(rows.column(c).combine_chunks() for c in ("vec_id", "embedding")), width)


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``top`` highest scores per query over all ``vectors`` but its own.

    Both have (vec_id, embedding). Scores are inner products of floor(64 * x); ties go to the
    smaller id. Rows with a null id or an unusable vector take no part; of queries that repeat
    an id, the smallest vector counts.
    """
    vectors, queries = (d.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) for d in (vectors, queries))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    queries = queries.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(good)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sizes = [d.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first() for d in (queries, vectors)]
    width = max(1, *[size for _, size in sizes])
    parts, blocks = (rows * width * 8 // BLOCK_BYTES + 1 for rows, _ in sizes)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        state = Search(*_usable_rows(asked, width), top)
        ids, values = _usable_rows(block, width)
        for at in range(0, len(ids), VECTOR_CHUNK):
            state.add(ids[at : at + VECTOR_CHUNK], values[at : at + VECTOR_CHUNK])
        columns = [state.ids[state.best[:, 0]], state.best[:, 2], state.best[:, 1]]
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    part, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (parts, blocks))
    every = [F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in (parts, blocks)]
    asked = queries.select("vec_id", "embedding", part.alias("part"), every[1].alias("block"))
    searched = vectors.select("vec_id", "embedding", every[0].alias("in_part"), block.alias("in_block"))
    pairs = asked.groupBy("part", "block").cogroup(searched.groupBy("in_part", "in_block"))
    matches = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings", ("vec_id", "embedding"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
