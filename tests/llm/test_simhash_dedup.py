from __future__ import annotations

import random

import numpy as np
import xxhash

from tallyloom.llm.simhash_dedup import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ("", "One", "ONE two\tthree", "a b c d a b c d a b c d", "É é x Y z\n w"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_equal_those_over_all_pairs(spark):
    pick = random.Random(3)
    prints = {0}
    for _ in range(40):
        start = pick.getrandbits(64)
        prints.add(start)
        for _ in range(pick.randint(0, 12)):
            for _ in range(pick.randint(1, 6)):
                start ^= 1 << pick.randrange(64)
            prints.add(start)
    values = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")

    def components(pairs):
        root = {int(v): int(v) for v in values.view(np.int64)}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[top(a)] = top(b)
        groups = {}
        for x in root:
            groups.setdefault(top(x), set()).add(x)
        return {frozenset(g) for g in groups.values()}

    signed = values.view(np.int64).tolist()
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = components((signed[i], signed[j]) for i, j in zip(*np.nonzero(near)))
    for tile in (8192, 3):  # tiny tiles split every bucket
        links = fingerprint_links(rows, max_bits=4, blocks=7, tile=tile).collect()
        assert components(map(tuple, links)) == expected


def test_keys_are_not_broadcast(spark):
    links = fingerprint_links(spark.range(1000).selectExpr("id AS fp"), max_bits=4, blocks=7)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_joins_that_grow_with_the_documents_are_not_broadcast(spark, odd_docs):
    for found in (near_duplicates(odd_docs), drop_near_duplicates(odd_docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_different_texts_under_one_id_stay(spark):
    texts = {name: " ".join(f"{name}{i * i}" for i in range(60)) for name in "ABCD"}
    rows = [(1, "A"), (2, "A"), (2, "B"), (4, "C"), (4, "D"), (4, "D"), (None, "D")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id int, text string, name string")
    assert sorted((r.doc_id, r.name) for r in drop_near_duplicates(docs).collect()) == [(1, "A"), (2, "B"), (4, "C"), (4, "D")]


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    blank = {r.doc_id: r.component_id for r in rows if r.fingerprint == "0" * 16}
    assert blank == {1: 1, 2: 1, 3: 1}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
