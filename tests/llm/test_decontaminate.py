from __future__ import annotations

import random
from collections import Counter

from tallyloom.llm.decontaminate import benchmark_matches, without_benchmark


def similarity(a: list[str], b: list[str]) -> float:
    size = min(5, len(a))
    x, y = (Counter(tuple(w[i : i + size]) for i in range(len(w) - size + 1)) for w in (a, b))
    return (x & y).total() / (x | y).total()


def test_matches_equal_those_of_all_windows(spark):
    pick = random.Random(7)
    words = [f"v{i}" for i in range(500)]
    items = [(i, pick.choices(words, k=n)) for i, n in enumerate([1, 3, 5, 12, 12, 30, 30, 60])]
    docs = []
    for doc in range(60):
        text = pick.choices(words, k=pick.randint(0, 150))
        planted = list(pick.choice(items)[1])
        for _ in range(pick.choice([0, 0, 1, 2])):
            planted[pick.choice([0, -1, pick.randrange(len(planted))])] = "changed"
        docs.append((doc, text + planted + pick.choices(words, k=10)))
    expected = {
        (doc, item): round(best, 9)
        for doc, text in docs
        for item, wanted in items
        if (best := max((similarity(wanted, text[i : i + len(wanted)]) for i in range(len(text) - len(wanted) + 1)), default=0)) >= 0.8
    }
    texts = spark.createDataFrame([(d, " ".join(t).upper()) for d, t in docs], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, "\n".join(t)) for i, t in items], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_matches(texts, bench).collect()}
    assert found == expected and len(found) > 30
    clean = {r.doc_id for r in without_benchmark(texts, bench).collect()}
    assert clean == {d for d, _ in docs} - {d for d, _ in expected}


def test_texts_shorter_than_the_item(spark):
    pick = random.Random(3)
    words = [f"v{i}" for i in range(5000)]
    items = [(i, pick.choices(words, k=n)) for i, n in enumerate([1, 3, 5, 6, 9, 10, 14, 30, 60, 60] * 20)]
    texts = [w[a : len(w) - b] for _, w in items for a, b in ((0, 1), (1, 0), (2, 3), (0, 12), (6, 7))]
    expected = {
        (doc, item): round(alike, 9)
        for doc, text in enumerate(texts)
        for item, wanted in items
        if len(text) < len(wanted) and len(set(text) & set(wanted)) > 3 and (alike := similarity(wanted, text)) >= 0.8
    }
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items if len(t) > 3], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in benchmark_matches(docs, bench).collect()}
    assert found == {key: (alike, 0) for key, alike in expected.items()} and len(found) > 250
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, " "), (3, "Same row"), (3, "Same row"), (None, "word3 word4")], "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id or 0) for r in benchmark_matches(odd_docs, items).collect())
    assert found == [(4, 0), (5, 3), (5, 3)]
    assert without_benchmark(odd_docs, items).count() == odd_docs.count() - 3
    assert benchmark_matches(no_docs, items).count() == 0
    assert without_benchmark(odd_docs, items.limit(0)).count() == odd_docs.count()
