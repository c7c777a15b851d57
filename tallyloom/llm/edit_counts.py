"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves of about ``LEAF`` characters at places where the tokenizer always
starts a new token. A segment tree keeps the token count of every leaf and of every pair of
subtrees, in heap order: node 1 is the whole text. An edit re-encodes the leaves that it touches
and one on either side, whose boundary it may have changed, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import text_slices
from tallyloom.session import materialize

LEAF = 512
#: One space between characters that are not white space always starts a new token.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """An encoding from the lines of a rank file, kept between tasks."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def read_ranks(path: str | None = None) -> str:
    """A tiktoken rank file (default: the 50k byte-level BPE in ``$TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


class TokenTree:
    """``ends`` are the leaves' ends in the text, ``sums`` the token counts in heap order."""

    def __init__(self, ends: list[int], sums: list[int]):
        self.ends, self.sums = ends, sums

    @classmethod
    def of(cls, text: str, encoder: tiktoken.Encoding) -> TokenTree:
        ends, at = [], 0
        while (cut := BOUNDARY.search(text, at + LEAF)) is not None:
            at = cut.start()
            ends.append(at)
        ends.append(len(text))
        leaves = [text[a:b] for a, b in zip([0, *ends], ends)]
        sums = [0] * len(ends) + [len(x) for x in encoder.encode_ordinary_batch(leaves, num_threads=1)]
        for node in range(len(ends) - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(ends, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def replace(self, text: str, start: int, end: int, new: str, encoder: tiktoken.Encoding) -> tuple[str, int]:
        """Put ``new`` in place of ``text[start:end]``; returns the text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        n = len(self.ends)
        low = next(i for i, e in enumerate(self.ends) if e >= start)
        high = next(i for i, e in enumerate(self.ends) if e >= end)
        low, high = max(low - 1, 0), min(high + 1, n - 1)
        text, grown = text[:start] + new + text[end:], len(new) - (end - start)
        begin = self.ends[low - 1] if low else 0
        self.ends[high:] = [e + grown for e in self.ends[high:]]
        # The first touched leaf takes what the others held, so no other leaf moves in the tree.
        self.ends[low:high] = [self.ends[high]] * (high - low)
        counts = [len(encoder.encode_ordinary(text[begin : self.ends[high]]))] + [0] * (high - low)
        above = set()
        for leaf, count in enumerate(counts, n + low):
            self.sums[leaf] = count
            above.add(leaf // 2)
        while above - {0}:
            for node in above - {0}:
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            above = {node // 2 for node in above}
        return text, self.ends[high] - begin


def build_trees(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, text_hash, ends, sums), about 3 % of the size of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                trees = [TokenTree.of(t or "", encoder) for t in part.column("text").to_pylist()]
                lists = [pa.array([getattr(t, k) for t in trees], pa.list_(pa.int32())) for k in ("ends", "sums")]
                keys = [part.column("doc_id"), part.column("text_hash")]
                yield pa.RecordBatch.from_arrays([*keys, *lists], ["doc_id", "text_hash", "ends", "sums"])

    return keyed_texts(docs).mapInArrow(build, "doc_id bigint, text_hash bigint, ends array<int>, sums array<int>")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text: (doc_id, text_hash, text)."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, ranks: str) -> DataFrame:
    """New trees (doc_id, before, ends, sums, n_encoded) of the rows of ``docs`` that ``edits`` change.

    ``edits`` (doc_id, start, end, new) replace characters ``start`` to ``end``, exclusive, of every
    row with their id. They are applied from the last to the first, so each finds its place in the old text;
    one that reaches into another works on what that one left. Places outside the text are moved to its
    ends, a null ``new`` deletes, and edits with a null id or place are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for row in part.to_pylist():
                    tree, text, encoded = TokenTree(row["ends"], row["sums"]), row["text"] or "", 0
                    before = tree.total
                    for edit in reversed(row["edits"]):
                        text, n = tree.replace(text, edit["start"], edit["end"], edit["new"] or "", encoder)
                        encoded += n
                    rows.append({"doc_id": row["doc_id"], "before": before, "ends": tree.ends, "sums": tree.sums, "n_encoded": encoded})
                yield pa.RecordBatch.from_pylist(rows, schema=RECOUNTED)

    whole = edits.where("doc_id IS NOT NULL AND start IS NOT NULL AND `end` IS NOT NULL")
    lists = whole.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "new"))).alias("edits"))
    key = ["doc_id", "text_hash"]
    changed = lists.join(trees.dropDuplicates(key), "doc_id").join(keyed_texts(docs), key)
    schema = "doc_id bigint, before bigint, ends array<int>, sums array<int>, n_encoded bigint"
    return changed.select("doc_id", "text", "ends", "sums", "edits").mapInArrow(apply, schema)


RECOUNTED = pa.schema(
    [("doc_id", pa.int64()), ("before", pa.int64()), ("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32())), ("n_encoded", pa.int64())]
)


def token_counts(docs: DataFrame, edits: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, n_tokens_before, n_tokens, n_encoded) per document, after ``edits``.

    ``n_encoded`` is the number of characters that the edits made necessary to encode.
    Null and empty texts have no tokens. Every row of ``docs`` gives one row, also if it repeats; the edits
    of an id change each of its rows.
    """
    ranks = ranks or read_ranks()
    trees = materialize(build_trees(docs, ranks), "token-trees")
    known = edits.where("start IS NOT NULL AND `end` IS NOT NULL").select("doc_id")
    total = F.col("sums")[1].cast("bigint")
    changed = recount(docs, trees, edits, ranks).select("doc_id", F.col("before").alias("n_tokens_before"), total.alias("n_tokens"), "n_encoded")
    same = trees.join(known, "doc_id", "left_anti").select(
        "doc_id", total.alias("n_tokens_before"), total.alias("n_tokens"), F.lit(0).cast("bigint").alias("n_encoded")
    )
    return changed.unionByName(same)
