"""SentencePiece encoding and decoding with the tokenizers library as the engine.

The model file is a protobuf message. Its pieces, scores, normaliser and byte fallback are
read here and rebuilt as a tokenizers-library model, which encodes batches on several threads.
Every distinct piece of text that it encodes is also encoded by the sentencepiece library,
and documents with a piece on which the two differ are marked.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tallyloom.llm.pieces import PieceCache
from tallyloom.llm.words import text_slices
from tallyloom.sources.tables import read_table

MARK = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, BYTE = 2, 3, 6
#: Words with the spaces before them, and spaces at the end.
WORDS = re.compile(" *[^ ]+| +")
#: Pieces that the tokenizers library encodes in one call.
BATCH = 4096


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel:
    """A parsed model file and the tokenizers rebuilt from it."""

    def __init__(self, data: bytes):
        self.data = data
        self.pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(Piece(piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = any(p.kind == BYTE for p in self.pieces)
        self.charsmap = normalizer.get(2, b"")
        self.dummy_prefix, self.trims, self.marks = (bool(normalizer.get(k, 1)) for k in (3, 4, 5))
        self.unknown = next((i for i, p in enumerate(self.pieces) if p.kind == UNKNOWN), None)

    @cached_property
    def splits(self) -> bool:
        """Whether words can be encoded apart: nothing is rewritten, and no piece spans the start of a word."""
        plain = not self.charsmap and not self.trims and self.dummy_prefix and self.marks
        return plain and self.kind == BPE and not any(re.search(f"[^{MARK}]{MARK}", p.text) for p in self.pieces)

    def _model(self) -> models.Model:
        if self.kind == UNIGRAM:
            return models.Unigram([(p.text, p.score) for p in self.pieces], self.unknown, self.byte_fallback)
        if self.kind != BPE:
            raise ValueError(f"models of type {self.kind} are neither unigram nor BPE")
        ids = {p.text: i for i, p in enumerate(self.pieces)}
        joins = [
            (-p.score, ids[p.text[:at]], ids[p.text[at:]], p.text[:at], p.text[at:])
            for p in self.pieces
            if p.kind not in (UNKNOWN, CONTROL, BYTE)
            for at in range(1, len(p.text))
            if p.text[:at] in ids and p.text[at:] in ids
        ]
        unknown = self.pieces[self.unknown].text if self.unknown is not None else None
        merges = [(left, right) for *_, left, right in sorted(joins)]
        return models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=self.byte_fallback)

    def tokenizer(self, dummy_prefix: bool | None = None) -> Tokenizer:
        """The whole chain of the model: character map, spaces, marker, pieces."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trims:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix if dummy_prefix is None else dummy_prefix:
            steps.append(normalizers.Prepend(MARK if self.marks else " "))
        if self.marks:
            steps.append(normalizers.Replace(" ", MARK))
        made = Tokenizer(self._model())
        made.normalizer = normalizers.Sequence(steps)
        if self.splits:
            made.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        return made


class Codec:
    """Encodes and decodes batches, and checks each distinct piece against the sentencepiece library."""

    def __init__(self, data: bytes):
        self.model = PieceModel(data)
        self._engine = self.model.tokenizer(dummy_prefix=False if self.model.splits else None)
        self._check = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._cache = PieceCache(self._encode)
        self._differs: set[str] = set()
        raw = [
            bytes([int(p.text[3:-1], 16)]) if p.kind == BYTE else b"" if p.kind == CONTROL
            else " ⁇ ".encode() if p.kind == UNKNOWN else p.text.replace(MARK, " ").encode()
            for p in self.model.pieces
        ]
        self._bytes = np.frombuffer(b"".join(raw), np.uint8)
        self._ends = np.concatenate([[0], np.cumsum([len(r) for r in raw])])

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        # A result holds offsets, masks and texts besides the ids, so few are held at once.
        parts = (pieces[at : at + BATCH] for at in range(0, len(pieces), BATCH))
        ids = [e.ids for part in parts for e in self._engine.encode_batch_fast(part, add_special_tokens=False)]
        # The library puts a space before a text itself, so a word goes in without its first one.
        expected = self._check.encode([p[1:] for p in pieces] if self.model.splits else pieces, num_threads=1)
        self._differs.update(p for p, a, b in zip(pieces, ids, expected) if a != b and p != " ")
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many each text has, and whether the two libraries agree on it."""
        texts = [(t or "").replace(MARK, " ") if self.model.splits else t or "" for t in texts]
        pieces = [WORDS.findall(" " + t) if t else [] for t in texts] if self.model.splits else [[t] for t in texts]
        ids, sizes = self._cache.ids(pieces)
        agree = [not self._differs or self._differs.isdisjoint(p) for p in pieces]
        return ids, sizes, np.array(agree, bool)

    def forget(self) -> None:
        """Free what was learnt from texts; the model stays."""
        self._cache.clear()
        self._differs.clear()

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of the ids; bytes that are not UTF-8 become replacement characters."""
        lengths = self._ends[ids + 1] - self._ends[ids]
        before = np.concatenate([[0], np.cumsum(lengths)])
        data = self._bytes[np.repeat(self._ends[ids] - before[:-1], lengths) + np.arange(before[-1])].tobytes()
        cuts = before[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])].tolist()
        skip = int(self.model.dummy_prefix)
        return [data[a:b].decode(errors="replace")[skip:] for a, b in zip(cuts, cuts[1:])]


@lru_cache(2)
def codec(data: bytes) -> Codec:
    """One codec per worker process, kept between tasks."""
    return Codec(data)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, ids, n_tokens, same_as_library, round_trip.

    ``round_trip`` tells whether decoding the ids gives the text back; it is false for texts
    that hold the marker character itself. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "ids", "n_tokens", "same_as_library", "round_trip"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = codec(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                texts = part.column("text").to_pylist()
                ids, sizes, agree = engine.encode(texts)
                back = [a == (b or "") for a, b in zip(engine.decode(ids, sizes), texts)]
                cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(cuts, pa.array(ids))
                columns = [part.column("doc_id"), lists, pa.array(sizes), pa.array(agree), pa.array(back, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names)
        engine.forget()  # the worker lives on and shares its machine with other stages

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, ids array<int>, n_tokens bigint, same_as_library boolean, round_trip boolean"
    return texts.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) -> doc_id, text; a null list of ids gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = codec(shared.value)
        for batch in batches:
            lists = [np.array(x or [], np.int64) for x in batch.column("ids").to_pylist()]
            texts = engine.decode(np.concatenate([np.zeros(0, np.int64), *lists]), np.array([len(x) for x in lists]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), "ids").mapInArrow(decode, "doc_id bigint, text string")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file (default: the 32k model in ``$TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, checked against the sentencepiece library and by decoding."""
    return encode_texts(read_table(spark, data_dir, "documents", ("doc_id", "text")), read_model())
