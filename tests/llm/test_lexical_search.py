from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import lexical_search
from tallyloom.llm.lexical_search import Postings, best_documents, build_index, packed_lists, search
from tallyloom.session import new_work_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def by_brute_force(docs, items, top):
    """Every document scored for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, found in held:
            m = 25 + 75 * sum(found.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                for t in terms(text)
                if t in found
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=repr)


def made_texts(pick, count):
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "x9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(pick.choices(words, weights, k=pick.randint(1, 120))) for _ in range(count)]


@pytest.mark.parametrize(("shard", "part"), [(1 << 21, 1 << 20), (900, 40)])
def test_ranks_equal_those_of_all_documents(spark, monkeypatch, shard, part):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", part)
    pick = random.Random(5)
    docs = [(i * 3, t) for i, t in enumerate(made_texts(pick, 400))]
    docs += [(2000 + i, docs[7][1].upper()) for i in range(20)]  # ties
    items = [(i, t) for i, t in enumerate(made_texts(pick, 12))] + [(90, "w3 w3, W3! unheard"), (91, "unheard")]
    path = new_work_dir(spark, "index")
    build_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), path, shard_postings=shard)
    found = search(spark.read.parquet(path), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(docs, items, 10)


def test_most_blocks_stay_packed():
    pick = np.random.default_rng(3)
    n = 60_000
    lengths, ids = np.full(n, 100), np.arange(n)
    lists = []
    for share, weight in ((0.5, 700), (0.3, 1200), (0.002, 6000), (0.001, 7000)):
        docs = np.flatnonzero(pick.random(n) < share)
        sizes, heads, packed = packed_lists(np.zeros(len(docs), int), docs, pick.integers(1, 9, len(docs)), lengths)
        lists.append((weight, Postings(int(sizes[0]), heads[0].as_py(), packed[0].as_py())))
    whole = np.zeros(n, np.int64)
    for weight, postings in lists:
        docs, times = _copy(postings).blocks(range(len(postings.last)))
        whole[docs] += weight * lexical_search.share_of_score(times, lengths[docs])
    best, scores = best_documents(lists, lengths, ids, 10)
    order = np.lexsort((ids, -whole))[:10]
    assert best.tolist() == order.tolist() and scores.tolist() == whole[order].tolist()
    assert sum(len(p.unpacked) for _, p in lists) < 0.5 * sum(len(p.last) for _, p in lists)


def _copy(postings):
    """The same list with nothing unpacked yet."""
    new = object.__new__(Postings)
    new.__dict__ = postings.__dict__ | {"unpacked": {}}
    return new


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "same row", 0), (1, "same row", 0), (None, "SAME", 0), (3, None, 0), (4, "", 0)], "item_id int, text string, doc_id int")
    path = new_work_dir(spark, "index")
    build_index(odd_docs, path)
    index = spark.read.parquet(path)
    found = Counter((r.item_id, r["rank"], r.doc_id) for r in search(index, items).collect())
    assert found == {(1, 1, 5): 2, (1, 2, 5): 2, (None, 1, 5): 1, (None, 2, 5): 1}
    assert search(index, items.limit(0)).count() == 0
    empty = new_work_dir(spark, "index")
    build_index(no_docs, empty)
    assert search(spark.read.schema(lexical_search.INDEX_SCHEMA).parquet(empty), items).count() == 0
