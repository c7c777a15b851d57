"""Ranked search by words over an inverted index, with Block-Max MaxScore.

The index is a table. Its documents are cut into shards, and a shard has one row per term: the
documents that hold it, in compressed blocks, and for every block the greatest share of a score that
one of its documents can get. A search reads the rows of its terms alone. In each shard it goes
through the lists from the greatest bound to the least. Once the bounds of the remaining lists add
up to less than the worst of the best scores so far, no new document can enter; those already found
are then ruled out by the bounds of their blocks, and only blocks that still matter are unpacked.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.ascii_terms import terms_of
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.tables import read_table

TOP = 10
BLOCK = 128
#: A shard is closed once it lists this many (document, term) pairs.
SHARD_POSTINGS = 1 << 21
#: Query terms that one task looks up at a time.
QUERY_TERMS = 1 << 20
HEAD = np.dtype([("last", "<u4"), ("best", "<u4"), ("end", "<u4")])
#: A row without a term is the shard's own: its number of documents, their ids and their lengths.
INDEX_SCHEMA = "shard bigint, term binary, listed bigint, heads binary, packed binary"
INDEX_COLUMNS = ["shard", "term", "listed", "heads", "packed"]


def share_of_score(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` adds to a score, in millionths of its weight."""
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * lengths)


def term_weight(documents: int, found_in: int) -> int:
    """Thousandths of the logarithm of how rare a term is."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in + 1)))


def packed_lists(terms: np.ndarray, docs: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> tuple:
    """Lists of all terms as (documents in the list, heads, blocks), for pairs in order of term and document.

    A block holds steps from one document to the next, then how often each has the term, both in
    the fewest of 1, 2 or 4 bytes that hold all of them.
    """
    new = np.append(True, terms[1:] != terms[:-1])
    lists = np.flatnonzero(new)
    sizes = np.diff(np.append(lists, len(terms)))
    place = np.arange(len(terms)) - np.repeat(lists, sizes)
    steps = np.where(new, docs, docs - np.append(0, docs[:-1]))
    blocks = np.flatnonzero(place % BLOCK == 0)
    held = np.diff(np.append(blocks, len(terms)))
    greatest = np.maximum.reduceat(np.maximum(steps, times), blocks)
    width = np.select([greatest < 1 << 8, greatest < 1 << 16], [1, 2], 4)
    ends = np.cumsum(2 * held * width)
    widths = np.repeat(width, held)
    at = np.repeat(ends - 2 * held * width, held) + (np.arange(len(terms)) - np.repeat(blocks, held)) * widths
    data = np.zeros(ends[-1], np.uint8)
    for byte in range(4):
        wide = widths > byte
        data[at[wide] + byte] = steps[wide] >> 8 * byte & 255
        data[at[wide] + np.repeat(held, held)[wide] * widths[wide] + byte] = times[wide] >> 8 * byte & 255
    heads = np.empty(len(blocks), HEAD)
    heads["last"] = docs[blocks + held - 1]
    heads["best"] = np.maximum.reduceat(share_of_score(times, lengths[docs]), blocks)
    first_block = np.searchsorted(blocks, lists)
    before = np.append(0, ends)[first_block]
    heads["end"] = ends - np.repeat(before, np.diff(np.append(first_block, len(blocks))))
    return sizes, _binary(heads.view(np.uint8), first_block * HEAD.itemsize), _binary(data, before)


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``data`` cut at ``starts`` into binary values."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Shard:
    """Documents gathered for one shard of the index."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids, self.lengths, self.held = array("q"), array("q"), array("q")
        self.terms, self.times = array("q"), array("q")

    def add(self, doc_id: int, terms: list[bytes], length: int) -> None:
        found = Counter(terms)
        self.doc_ids.append(doc_id)
        self.lengths.append(length)
        self.held.append(len(found))
        self.terms.extend(map(self.numbers.__getitem__, found))
        self.times.extend(found.values())

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        own = [[number], [None], [len(self.doc_ids)], [self.doc_ids.tobytes()], [self.lengths.tobytes()]]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(own, types)], INDEX_COLUMNS)
        docs = np.repeat(np.arange(len(self.held)), np.array(self.held))
        terms = np.array(self.terms)
        order = np.argsort(terms, kind="stable")
        sizes, heads, packed = packed_lists(terms[order], docs[order], np.array(self.times)[order], np.array(self.lengths))
        columns = [np.full(len(sizes), number), pa.array(list(self.numbers), pa.binary()), sizes, heads, packed]
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], INDEX_COLUMNS)


def build_index(
    docs: DataFrame, path: str, shard_postings: int = SHARD_POSTINGS, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Index every row of ``docs`` with an id and at least one term, as a table in the new folder ``path``.

    Null and empty texts have no terms. Rows that repeat are documents of their own. The length of a
    document is 100 for one of average length, of which 25 don't depend on its length.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint"), F.col(text_column).cast("string").cast("binary")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(terms_of(text.as_py())) for text in batch.column(1)], np.int64)
            totals = [np.array([np.count_nonzero(sizes)]), np.array([sizes.sum()])]
            yield pa.RecordBatch.from_arrays([pa.array(t, pa.int64()) for t in totals], ["documents", "terms"])

    documents, terms = rows.mapInArrow(measure, "documents bigint, terms bigint").agg(F.sum("documents"), F.sum("terms")).first()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, shard = count(TaskContext.get().partitionId() << 32), Shard()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms_of(text.as_py()):
                    shard.add(doc_id, found, 25 + 75 * len(found) * documents // terms)
                if len(shard.terms) >= shard_postings:
                    yield from shard.rows(next(numbers))
                    shard = Shard()
        if shard.doc_ids:
            yield from shard.rows(next(numbers))

    rows.mapInArrow(gather, INDEX_SCHEMA).write.parquet(path)


class Postings:
    """One term's list in a shard; a block is unpacked when it is first read."""

    def __init__(self, listed: int, heads: bytes, packed: bytes):
        self.listed, self.packed = listed, packed
        self.last, self.best, self.end = (np.frombuffer(heads, HEAD)[name].astype(np.int64) for name in HEAD.names)
        self.greatest = int(self.best.max())
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and how often each has the term."""
        if number not in self.unpacked:
            data = self.packed[self.end[number - 1] if number else 0 : self.end[number]]
            held = min(BLOCK, self.listed - number * BLOCK)
            values = np.frombuffer(data, f"<u{len(data) // (2 * held)}").astype(np.int64)
            before = self.last[number - 1] if number else 0
            self.unpacked[number] = before + np.cumsum(values[:held]), values[held:]
        return self.unpacked[number]

    def blocks(self, numbers: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        docs, times = zip(*map(self.block, numbers))
        return np.concatenate(docs), np.concatenate(times)


def worst_of_best(scores: np.ndarray, top: int) -> int:
    """The score that a document needs to be among the ``top`` best; 1 while there are fewer."""
    return max(1, int(np.partition(scores, len(scores) - top)[len(scores) - top])) if len(scores) >= top else 1


def best_documents(lists: list[tuple[int, Postings]], lengths: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a shard's ``top`` best documents; each list comes with the weight of its term."""
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: -x[0] * x[1].greatest)
    bounds = np.array([weight * postings.greatest for weight, postings in lists], np.int64)
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what the lists from here on can add
    scores, needed, at = np.zeros(len(lengths), np.int64), 1, 0
    while at < len(lists) and rest[at] >= needed:
        weight, postings = lists[at]
        docs, times = postings.blocks(range(len(postings.last)))
        scores[docs] += weight * share_of_score(times, lengths[docs])
        needed, at = worst_of_best(scores, top), at + 1
    found = np.flatnonzero((scores > 0) & (scores + rest[at] >= needed))
    for (weight, postings), later in zip(lists[at:], rest[at + 1 :]):
        block = np.searchsorted(postings.last, found)
        bound = np.append(weight * postings.best, 0)[block]
        open_still = scores[found] + bound + later >= needed
        found, block = found[open_still], block[open_still]
        read = np.unique(block[block < len(postings.last)]).tolist()
        if read:
            docs, times = postings.blocks(read)
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            hit = docs[place] == found
            scores[found[hit]] += weight * share_of_score(times[place[hit]], lengths[found[hit]])
            needed = worst_of_best(scores[found], top)
    best = np.lexsort((ids[found], -scores[found]))[:top]
    return ids[found[best]], scores[found[best]]


def _search_shard(rows: pa.Table, documents: int, top: int) -> pa.Table:
    """The best documents of one shard for every query of one part."""
    lists, weights, wanted = {}, {}, {}
    for row in rows.to_pylist():
        if row["term"] is None:
            ids, lengths = np.frombuffer(row["heads"], np.int64), np.frombuffer(row["packed"], np.int64)
            for one in row["wanted"]:
                wanted.setdefault(one["query"], []).append((one["term"], one["times"]))
        else:
            lists[row["term"]] = Postings(row["listed"], row["heads"], row["packed"])
            weights[row["term"]] = term_weight(documents, row["found_in"])
    found = [np.zeros((3, 0), np.int64)]
    for query, terms in wanted.items():
        chosen = [(times * weights[term], lists[term]) for term, times in terms if term in lists]
        best, scores = best_documents(chosen, lengths, ids, top)
        found.append(np.stack([np.full(len(best), query), best, scores]))
    return pa.table(list(np.concatenate(found, axis=1)), names=["query", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``top`` documents with the greatest scores above 0 for each row of ``items``: item_id, rank, doc_id, score.

    Equal scores go by ascending id. Every row of ``items`` is a query of its own, also if
    it repeats; one without a term that the index knows gives no rows. Each (shard, part of the
    queries) is searched by one task, and the best of all shards are merged.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(terms_of(text.as_py()))
                columns = [pa.array([query] * len(found), pa.int64()), pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["query", "term", "times"])

    queries = materialize(
        items.select(F.monotonically_increasing_id().alias("query"), F.col(id_column).alias("item_id"), F.col(text_column).cast("string").cast("binary").alias("text")),
        "queries",
    )
    wanted = materialize(queries.select("query", "text").mapInArrow(count_terms, "query bigint, term binary, times bigint"), "query-terms")
    parts = max(1, -(-wanted.count() // QUERY_TERMS))
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)))
    documents = index.where("term IS NULL").agg(F.sum("listed")).first()[0] or 0
    found_in = index.join(wanted.select("term"), "term", "left_semi").groupBy("term").agg(F.sum("listed").alias("found_in"))
    terms = wanted.select("part", "term").distinct().join(found_in, "term")
    lists = index.join(terms, "term").select("part", *INDEX_COLUMNS, "found_in")
    part_queries = wanted.groupBy("part").agg(F.collect_list(F.struct("query", "term", "times")).alias("wanted"))
    own = index.where("term IS NULL").withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
    groups = lists.unionByName(own.join(part_queries, "part"), allowMissingColumns=True).groupBy("shard", "part")
    best = groups.applyInArrow(lambda rows: _search_shard(rows, documents, top), "query bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = new_work_dir(spark, "lexical-index")
    build_index(read_table(spark, data_dir, "documents", ("doc_id", "text")), path)
    return search(spark.read.parquet(path), read_table(spark, data_dir, "benchmark", ("item_id", "text")))
