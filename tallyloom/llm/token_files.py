"""Token-id files compressed by pair replacement (Re-Pair), readable at any position.

A file set is a Parquet table with one row per block: documents in ascending ``doc_id``
order, each followed by an end id. Inside a block, frequent neighbouring ids are replaced
by a new symbol, again and again. A block keeps its symbols, the pair behind each new
symbol and the number of ids that it expands to, so a reader finds any range of ids by
summing lengths and expands only the symbols that cover it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.byte_bpe import byte_bpe
from tallyloom.llm.words import text_slices
from tallyloom.session import new_work_dir
from tallyloom.sources.tables import read_table

END_ID = 2
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 20
#: Hash slots of a pass, as a power of two, at most; a pass over few places takes fewer.
SLOT_BITS = 20
#: Text that is encoded at a time.
SLICE_BYTES = 2 << 20
#: Rarer pairs cost more in the table than they save.
LEAST_COUNT = 8
BLOCK_SCHEMA = (
    "part int, block int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>,"
    " first_symbol bigint, pairs binary, lengths binary, symbols binary"
)


class Grammar(NamedTuple):
    """``pairs[k]`` are the two symbols behind ``first + k``, and ``lengths[k]`` the ids it stands for."""

    first: int
    pairs: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind ``symbols``, copied from a table of what every new symbol stands for."""
        behind = np.arange(self.first, self.first + len(self.pairs), dtype=np.uint32)
        while (new := behind >= self.first).any():
            at = np.arange(len(behind)) + np.cumsum(new) - new
            out = np.empty(len(behind) + new.sum(), np.uint32)
            out[at] = behind
            pairs = self.pairs[behind[new] - self.first]
            out[at[new]], out[at[new] + 1] = pairs[:, 0], pairs[:, 1]
            behind = out
        table = np.concatenate([np.arange(self.first, dtype=np.uint32), behind])
        sizes = np.concatenate([np.ones(self.first, np.int64), self.lengths])
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[symbols]
        before = np.cumsum(lengths) - lengths
        return table[np.repeat(starts[symbols] - before, lengths) + np.arange(lengths.sum())]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block."""
        sizes = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= self.first
        sizes[new] = self.lengths[self.symbols[new] - self.first]
        ends = np.cumsum(sizes)
        low, high = np.searchsorted(ends, [start, stop - 1], side="right")
        before = ends[low - 1] if low else 0
        return self.expand(self.symbols[low : high + 1])[start - before : stop - before]


def apart(places: np.ndarray, following: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Which ``places`` to count: all but every second one of a run of equal symbols, so that no two overlap."""
    at = np.flatnonzero(equal)
    if not len(at):
        return np.ones(len(places), bool)
    new_run = np.append(True, following[at[:-1]] != places[at[1:]])
    order = np.arange(len(at))
    within = order - np.maximum.accumulate(np.where(new_run, order, 0))
    counted = np.ones(len(places), bool)
    counted[at[within % 2 == 1]] = False
    return counted


def chosen_pairs(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Frequent pairs to replace together, greatest counts first: no symbol is first in one and second in another."""
    firsts, seconds, chosen = set(), set(), []
    order = np.lexsort((codes, -counts))
    for i, code in zip(order.tolist(), codes[order].tolist()):
        a, b = code >> 32, code & 0xFFFFFFFF
        if a not in seconds and b not in firsts:
            firsts.add(a)
            seconds.add(b)
            chosen.append(i)
    return np.array(chosen, np.int64)


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent neighbours by new symbols, many pairs a pass, until none occurs ``LEAST_COUNT`` times.

    The symbols form a chain, and only open places are looked at. A pair that is not frequent never becomes
    so again, because a replacement only makes pairs with the new symbol. So its places are closed, and
    a replacement opens its own place and the one before. A pass counts one pair per hash
    slot exactly; pairs that share its slot stay open for the next pass, which hashes differently.
    """
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    pairs, lengths = [np.zeros((0, 2), np.uint32)], np.ones(first, np.uint32)
    size = len(symbols)
    after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
    open_, there = np.ones(size, bool), np.ones(size, bool)
    open_[size - 1 :] = False
    for number in count():
        places = np.flatnonzero(open_).astype(np.int32)
        if not len(places):
            break
        bits = min(max(len(places).bit_length(), 8), SLOT_BITS)
        following = after[places]
        left, right = symbols[places], symbols[following]
        codes = left.astype(np.uint64) << np.uint64(32) | right
        slots = (codes * np.uint64(0x9E3779B97F4A7C15 + 2 * number) >> np.uint64(64 - bits)).astype(np.int64)
        counted = apart(places, following, left == right)
        rare = np.bincount(slots[counted], minlength=1 << bits)[slots] < LEAST_COUNT
        open_[places[rare]] = False
        frequent_slots = np.flatnonzero(~rare)
        places, following, codes, slots, counted = (x.take(frequent_slots) for x in (places, following, codes, slots, counted))
        owner = np.zeros(1 << bits, np.uint64)
        owner[slots] = codes
        owned = owner[slots] == codes
        counts = np.bincount(slots[owned & counted], minlength=1 << bits)
        open_[places[owned & (counts[slots] < LEAST_COUNT)]] = False
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            continue
        chosen = frequent[chosen_pairs(owner[frequent], counts[frequent])]
        symbol_of = np.zeros(1 << bits, np.uint32)
        symbol_of[chosen] = np.arange(len(lengths), len(lengths) + len(chosen))
        both = np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64)
        pairs.append(both.astype(np.uint32))
        lengths = np.concatenate([lengths, lengths[both].sum(1, dtype=np.uint32)])
        new = symbol_of.take(slots)
        hit = np.flatnonzero(owned & counted & (new > 0))
        at, gone = places.take(hit), following.take(hit)
        symbols[at] = new.take(hit)
        there[gone] = open_[gone] = False
        after[at] = after[gone]
        inner = after[at] < size
        before[after[at[inner]]] = at[inner]
        open_[at] = inner
        open_[before[at[before[at] >= 0]]] = True
    return Grammar(first, np.concatenate(pairs), lengths[first:], symbols[there])


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int = END_ID) -> None:
    """Write ``docs`` (doc_id, text) to a new folder ``path``; ``model`` is a tokenizers-library JSON.

    Null and empty texts hold only the end id. Null ids come first; rows that repeat an id are
    kept, next to each other. Memory is bounded by a block and the longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_bpe(shared.value), TaskContext.get().partitionId()
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []
        start, block = 0, 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([w[1] for w in waiting])
            sizes = np.concatenate([w[2] for w in waiting])
            g = compress(ids)
            row = {
                "part": part, "block": block, "start": start, "n_ids": len(ids),
                "doc_ids": [d for w in waiting for d in w[0]], "doc_sizes": sizes, "first_symbol": g.first,
                "pairs": g.pairs.tobytes(), "lengths": g.lengths.tobytes(), "symbols": g.symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for piece in text_slices(batch, "text", SLICE_BYTES):
                ids, sizes = encoder.ids(piece.column("text").to_pylist())
                waiting.append((piece.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1))
                if sum(len(w[1]) for w in waiting) >= BLOCK_IDS:
                    row = close()
                    yield row
                    start, block, waiting = start + row.column("n_ids")[0].as_py(), block + 1, []
        if waiting:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, BLOCK_SCHEMA)
    blocks.write.mode("errorifexists").parquet(path)


BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("first_symbol", pa.int64()),
        ("pairs", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()),
    ]
)


def grammar_of(row: dict) -> Grammar:
    pairs, lengths, symbols = (np.frombuffer(row[k], np.uint32) for k in ("pairs", "lengths", "symbols"))
    return Grammar(row["first_symbol"], pairs.reshape(-1, 2), lengths, symbols)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: where its ids start in the whole file set, how many there are, and their checksum."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    base, bases = 0, []
    for part, total in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_ids")).collect())):
        bases.append((part, base))
        base += total

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict(bases)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                grammar = grammar_of(row)
                ids, sizes = grammar.expand(grammar.symbols), np.array(row["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[b - n : b].astype("<u4")) for b, n in zip(ends.tolist(), sizes.tolist())]
                starts = before[row["part"]] + row["start"] + ends - sizes
                arrays = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token files and list what the files hold per document.

    ``tokenizer`` is a tokenizers-library file (default: the 50k byte-level BPE in
    ``$TOKENIZER_DIR``).
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents", ("doc_id", "text")), path, model)
    return read_token_files(spark, path)
