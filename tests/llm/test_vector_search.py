from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyloom.llm import vector_search
from tallyloom.llm.vector_search import Search, top_matches

SCHEMA = "vec_id bigint, embedding array<float>, query_id string"


@pytest.mark.parametrize("block_bytes", [64 << 20, 9000])
def test_matches_equal_those_of_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)  # small blocks: many tasks
    pick = random.Random(13)
    rows = [(i, [pick.choice([pick.gauss(0, 0.3), 0.5]) for _ in range(20)], "") for i in range(600)]
    rows += [(i + 600, rows[i % 5][1], "") for i in range(60)]  # many ties
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in frame.collect()}
    found = {}
    for r in top_matches(frame, frame.where("vec_id % 20 = 0"), top=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query in range(0, 660, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert found[query] == {n + 1: (i, -s) for n, (s, i) in enumerate(scores[:7])}


def test_most_pairs_of_clustered_vectors_are_ruled_out():
    pick = np.random.default_rng(5)
    centres = np.repeat(np.eye(16), 4, axis=1) * 200  # each cluster is high in its own segment
    rows = centres[pick.integers(0, 16, 20_000)] + pick.normal(0, 20, (20_000, 64))
    vectors, ids = np.floor(rows).astype(np.int64), np.arange(20_000)
    state = Search(ids[:1000], vectors[:1000], 20)
    for at in range(0, 20_000, 4096):
        state.add(ids[at : at + 4096], vectors[at : at + 4096])
    assert state.multiplied < 0.3 * 1000 * 20_000
    for query in (0, 500, 999):
        scores = vectors @ vectors[query]
        expected = [i for i in np.lexsort((ids, -scores)) if i != query][:20]
        at = np.flatnonzero(state.ids == query)[0]
        assert state.best[state.best[:, 0] == at, 2].tolist() == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 2.0]), (20, None), (40, [1.0, None]), (60, [nan, 1.0]), (80, [inf, 1.0]), (None, [1.0, 1.0]), (1, [3.0]), (2, []), (3, [-1e6, 1e6])]
    frame = spark.createDataFrame([(i, v, "") for i, v in vectors], SCHEMA)
    found = [tuple(r) for r in top_matches(frame, frame.where("vec_id % 20 = 0")).orderBy("rank").collect()]
    assert found == [(0, 1, 3, 64 * 64 * 10**6), (0, 2, 1, 3 * 64 * 64), (0, 3, 2, 0)]
    assert top_matches(frame.limit(0), frame.limit(0)).count() == 0
