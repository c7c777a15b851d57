"""Benchmark passages inside documents, found by SimHash of item-sized windows.

An item of n words is compared with the windows of n words of every text, and with the whole
of a text that is shorter. A window is a candidate when its 64-bit SimHash is within ``RADIUS`` bits of the item's: of the eight
bytes at least one then differs in at most ``RADIUS // 8`` bits, so a table per byte that
lists the items around each value finds every such item. Candidates are kept when their
word shingles, weighted by how often they occur, have Jaccard similarity 0.8 or more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.words import text_slices, window_hashes, words_of
from tallyloom.sources.tables import read_table

SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
#: Two windows that share 80 % of their shingles differ in 9 bits on average, and in over 20 about once in 10,000.
RADIUS = 20
#: A whole text has fewer shingles than the item, which moves more bits when both are short. The tables per byte find all up to here.
WHOLE_RADIUS = 23
#: Benchmark text and items that one index holds; more is dealt into several indexes. An item takes about 2.5 KB
#: of tables beside its text, so an index stays below 200 MB.
INDEX_BYTES, INDEX_ITEMS = 32 << 20, 20_000


def simhashes(shingles: np.ndarray) -> np.ndarray:
    """One fingerprint per row of shingle hashes."""
    out = []
    for at in range(0, len(shingles), 2048):
        part = np.ascontiguousarray(shingles[at : at + 2048])
        bits = np.unpackbits(part.view(np.uint8).reshape(*part.shape, 8), axis=2, bitorder="little")
        out.append(np.packbits(bits.sum(1, dtype=np.int32) * 2 > part.shape[1], axis=1, bitorder="little"))
    return np.concatenate(out or [np.zeros((0, 8), np.uint8)])


class ItemsOfLength:
    """Items of one word count: shingle weights, fingerprints and the per-byte candidate tables."""

    def __init__(self, words: int, ids: list[int], hashes: np.ndarray):
        self.words, self.ids = words, ids
        self.size = min(SHINGLE_WORDS, words)
        shingles = np.stack([window_hashes(row, self.size) for row in hashes])
        self.weights = [Counter(row.tolist()) for row in shingles]
        self.shingles = np.unique(shingles)
        self.prints = simhashes(shingles)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ self.prints) <= RADIUS // 8
        self.around = [[np.flatnonzero(near[value, :, byte]) for value in range(256)] for byte in range(8)]

    def matches(self, windows: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[int, int, float]]:
        """(window, item, similarity) for rows of shingle hashes, as many as an item has or fewer."""
        both = windows.shape[1] + self.words - self.size + 1
        for at, mark in enumerate(simhashes(windows)):
            items = np.unique(np.concatenate([self.around[byte][value] for byte, value in enumerate(mark)]))
            items = items[np.bitwise_count(self.prints[items] ^ mark).sum(1) <= radius]
            own = Counter(windows[at].tolist()) if len(items) else None
            for item in items.tolist():
                shared = (own & self.weights[item]).total()
                similarity = shared / (both - shared)
                if similarity >= MIN_SIMILARITY:
                    yield at, item, similarity


def build_index(ids: list[int], texts: list[str]) -> list[ItemsOfLength]:
    """Items without words have nothing to match and are left out."""
    words = words_of(pa.array(texts, pa.string()), lower=True)
    counts = np.bincount(words.row, minlength=len(ids))
    first = np.cumsum(counts) - counts
    return [
        ItemsOfLength(n, [ids[i] for i in rows], np.stack([words.hash[first[i] : first[i] + n] for i in rows]))
        for n in np.unique(counts[counts > 0]).tolist()
        for rows in [np.flatnonzero(counts == n).tolist()]
    ]


def find_in(texts: pa.Array, index: list[ItemsOfLength]) -> dict[tuple[int, int], tuple[float, int]]:
    """(row, item id) -> (similarity, first word) of the best window.

    A window can only reach the similarity if that share of the item's number of shingles occurs in
    an item of that length, so other windows are not fingerprinted.
    """
    words = words_of(texts, lower=True)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    by_size = {size: window_hashes(words.hash, size) for size in {g.size for g in index}}
    counts = np.bincount(words.row, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    rough = {}
    for size, hashes in by_size.items():
        known = np.zeros(1 << 20, bool)
        for group in index:
            if group.size == size:
                known[(group.shingles >> np.uint64(44)).astype(np.int64)] = True
        rough[size] = np.flatnonzero(known[(hashes >> np.uint64(44)).astype(np.int64)])
    for group in index:
        hashes, at = by_size[group.size], rough[group.size]
        span = group.words - group.size + 1
        at = at[np.isin(hashes[at], group.shingles)]
        if not len(at):
            continue
        short = np.flatnonzero((counts < group.words) & (counts - group.size + 1 >= MIN_SIMILARITY * span))
        sizes = counts[short] - group.size + 1
        hits = np.searchsorted(at, firsts[short] + sizes) - np.searchsorted(at, firsts[short])
        short, sizes = short[hits >= MIN_SIMILARITY * span], sizes[hits >= MIN_SIMILARITY * span]
        for size in np.unique(sizes).tolist():
            rows = short[sizes == size]
            for window, item, similarity in group.matches(hashes[firsts[rows][:, None] + np.arange(size)], WHOLE_RADIUS):
                key = int(rows[window]), group.ids[item]
                best[key] = max(best.get(key, (0.0, 0)), (similarity, -int(firsts[rows[window]])))
        starts = np.unique((at[:, None] - np.arange(span)).ravel())
        starts = starts[(starts >= 0) & (starts + group.words <= len(words.hash))]
        starts = starts[words.row[starts] == words.row[starts + group.words - 1]]
        hits = np.searchsorted(at, starts + span) - np.searchsorted(at, starts)
        starts = starts[hits >= MIN_SIMILARITY * span]
        for part in np.array_split(starts, len(starts) * span // (1 << 20) + 1):
            for window, item, similarity in group.matches(hashes[part[:, None] + np.arange(span)]):
                key = int(words.row[part[window]]), group.ids[item]
                best[key] = max(best.get(key, (0.0, 0)), (similarity, -int(part[window])))
    return {key: (similarity, -at - int(firsts[key[0]])) for key, (similarity, at) in best.items()}


def _indexes(items: DataFrame) -> Iterator[Broadcast]:
    """Indexes over all ``items`` (item_id, text), each of bounded size, sent to the workers."""
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    size, count = items.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = max((size or 0) // INDEX_BYTES, count // INDEX_ITEMS) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        yield items.sparkSession.sparkContext.broadcast(build_index([r.item_id for r in rows], [r.text for r in rows]))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every benchmark item (item_id, text) found in ``docs`` (doc_id, text).

    Letter case of A-Z and white space do not matter. Null and blank texts match nothing;
    an item shorter than a shingle matches its whole word sequence; rows that repeat are
    reported once each.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(index: Broadcast) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_slices(batch, "text"):
                    hits = find_in(piece.column("text"), index.value)
                    ids = piece.column("doc_id").take(pa.array([row for row, _ in hits], pa.int64()))
                    columns = [[item for _, item in hits], [x for x, _ in hits.values()], [x for _, x in hits.values()]]
                    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", "item_id", "similarity", "first_word"])

        return texts.mapInArrow(find, "doc_id bigint, item_id bigint, similarity double, first_word bigint")

    return reduce(DataFrame.unionByName, map(search, _indexes(items)))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` holds no benchmark item."""

    def clean(rows: DataFrame, index: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_slices(batch, "text"):
                    kept = np.ones(piece.num_rows, bool)
                    kept[[row for row, _ in find_in(piece.column("text"), index.value)]] = False
                    yield piece.filter(pa.array(kept))

        return rows.mapInArrow(keep, rows.schema)

    return reduce(clean, _indexes(items), docs)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the similarity."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    return benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
