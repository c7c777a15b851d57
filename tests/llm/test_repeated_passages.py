from __future__ import annotations

import random

from tallyloom.llm.repeated_passages import repeated_passages


def plain_passages(docs: dict[int, list[str]]) -> set[tuple[int, int, int]]:
    owners: dict[tuple, set[int]] = {}
    for doc, words in docs.items():
        for i in range(len(words) - 49):
            owners.setdefault(tuple(words[i : i + 50]), set()).add(doc)
    found = set()
    for doc, words in docs.items():
        spans: list[list[int]] = []
        for i in range(len(words) - 49):
            if len(owners[tuple(words[i : i + 50])]) > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + 50
                else:
                    spans.append([i, i + 50])
        found |= {(doc, a, b) for a, b in spans}
    return found


def test_passages_equal_those_of_all_runs(spark):
    pick = random.Random(11)
    fresh = lambda n: [f"u{pick.getrandbits(40)}" for _ in range(n)]
    shared = [fresh(n) for n in (45, 49, 50, 51, 60, 200)] + [["again"] * 80]
    docs = {}
    for doc in range(150):
        words = fresh(pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            words += pick.choice(shared) + fresh(pick.choice([0, 0, 1, 30]))
        docs[doc] = words
    rows = spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id bigint, text string")
    found = {tuple(r) for r in repeated_passages(rows.repartition(7)).collect()}
    assert found == plain_passages(docs) and len(found) > 100


def test_odd_rows(odd_docs, no_docs):
    assert repeated_passages(odd_docs).count() == 0
    assert repeated_passages(no_docs).count() == 0
