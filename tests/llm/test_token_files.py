from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm.byte_bpe import CROWDED, ByteBpe
from tallyloom.llm.token_files import LEAST_COUNT, apart, compress, grammar_of, read_token_files, write_token_files
from tallyloom.session import new_work_dir

TEXTS = [
    "", " ", "  a  b", "a\n\nb \n c", "x  y", "<|endoftext|> a", "a <|endoftext|>b", "\x1c a", "a \x1cb", "it's  don't 'S",
    "a　 b", "tab\t x", " lead", "trail ", "the the the the", "日本 語 😀 é",
]


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> str:
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def plain_ids(model: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(model)
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_encode_like_whole_texts(model):
    ids, sizes = ByteBpe(model).ids(TEXTS)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == plain_ids(model, TEXTS)


def test_words_encoded_together_have_the_ids_of_their_texts(model):
    pick = random.Random(4)
    words = ["the", "it's", "\u2003x", "end\n", "\u00a0", "12", "naïve", "日本", "😀", "a\tb", "\x1cq", "don't!"]
    texts = [" ".join(pick.choice(words) + pick.choice(["", str(pick.randint(0, 999))]) for _ in range(pick.randint(1, 30))) for _ in range(300)]
    encoder = ByteBpe(model, kept_characters=300)  # words are forgotten all the time
    for at in range(0, 300, 7):
        for part in ([t for t in texts[at : at + 7] if not CROWDED.search(t)], texts[at : at + 7]):
            ids, sizes = encoder.ids(part)
            assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == (plain_ids(model, part) or [[]])


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_grammar_round_trip_and_random_access(n):
    ids = np.random.default_rng(1).zipf(1.3, n).clip(max=50_000)
    grammar = compress(ids)
    assert (grammar.expand(grammar.symbols) == ids).all()
    for a, b in ((0, n), (n // 3, n // 2), (n - 1, n)):
        if 0 <= a < b:
            assert (grammar.read(a, b) == ids[a:b]).all()


def test_repeated_ids_shrink():
    ids = np.tile(np.arange(64), 100)
    grammar = compress(ids)
    assert len(grammar.symbols) < len(ids) / 20 and grammar.lengths.max() > 20


def test_no_frequent_pair_remains():
    ids = np.concatenate([np.random.default_rng(2).zipf(1.2, 200_000).clip(max=50_000), np.full(1001, 7)])
    grammar = compress(ids)
    symbols = grammar.symbols
    every = np.arange(len(symbols) - 1)
    places = every[apart(every, every + 1, symbols[:-1] == symbols[1:])]
    pairs = np.stack([symbols[places], symbols[places + 1]], axis=1)
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < LEAST_COUNT
    assert (grammar.expand(symbols) == ids).all()


def test_runs_of_one_id_shrink():
    """Too few pairs for a new symbol stay at the end, and at most one odd id per halving."""
    for n in (1000, 1001, 100_000):
        grammar = compress(np.full(n, 7))
        assert len(grammar.symbols) < 2 * LEAST_COUNT + np.log2(n) and (grammar.expand(grammar.symbols) == np.full(n, 7)).all()


def test_files_hold_all_ids_in_order(spark, model):
    docs = spark.createDataFrame([(i * 7 % 97, TEXTS[i % len(TEXTS)] * (i % 5)) for i in range(97)], "doc_id bigint, text string")
    path = new_work_dir(spark, "files")
    write_token_files(docs, path, model)
    found = [tuple(r) for r in read_token_files(spark, path).orderBy("doc_id").collect()]
    texts = dict(docs.collect())
    at, expected = 0, []
    for doc, ids in zip(sorted(texts), plain_ids(model, [texts[d] for d in sorted(texts)])):
        ids.append(2)
        expected.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        at += len(ids)
    assert found == expected
    block = spark.read.parquet(path).first().asDict()
    assert len(grammar_of(block).read(0, block["n_ids"])) == block["n_ids"]


def test_odd_rows(spark, model, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        path = new_work_dir(spark, "files")
        write_token_files(docs, path, model)
        assert read_token_files(spark, path).count() == docs.count()
