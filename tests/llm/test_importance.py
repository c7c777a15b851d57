from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallyloom.llm import radix_sort
from tallyloom.llm.importance import drawn_documents, resample
from tallyloom.llm.radix_sort import radix_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def features(text, run):
    words = WORD.findall((text or "").translate(UPPER))
    return words, [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def by_brute_force(docs, target, percent, least, run, buckets):
    """Every document weighed one by one, then sorted."""

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    found = Counter(bucket(f) for _, t in docs for f in features(t, run)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, run)[1])
    s_all, t_all = sum(found.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, parts = features(text, run)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((found[b] + 1) * t_all))) for b in map(bucket, parts)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(parts), weight, score, len(words) >= least))
    fit = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {doc_id: n + 1 for n, (_, doc_id) in enumerate(fit[: len(fit) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("run", [1, 2])
def test_draw_equals_that_of_one_list(spark, run):
    pick = random.Random(2)
    words = ["alpha", "Beta", "gamma7", "Ünder", "x", "rare"]
    docs = [(i * 7, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(500)]
    target = ["alpha beta Alpha", "gamma7, ünder?", ""]
    frames = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4), spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resample(*frames, percent=30, run_words=run, buckets=50)
    assert sorted(map(tuple, drawn.collect()), key=lambda r: r[0]) == by_brute_force(docs, target, 30, 20, run, 50)
    assert drawn_documents(frames[0], drawn).count() == drawn.where("rank IS NOT NULL").count() > 0


def test_ranks_follow_all_keys(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "CHUNK_BITS", 5)  # many chunks, one of them full of one key
    pick = random.Random(4)
    rows = [(pick.choice([-5, 0, 0, 0, 7, 1 << 40]), pick.choice([-(1 << 63), -1, 3, 70_000, (1 << 63) - 1]), i) for i in range(700)]
    ranked = radix_ranks(spark.createDataFrame(rows, "place bigint, digit bigint, row int").repartition(6), ["place", "digit"]).collect()
    ranked.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 701))
    assert [(r.place, r.digit) for r in ranked] == sorted((a, b) for a, b, _ in rows)
    assert {r.row for r in ranked} == set(range(700))


def test_odd_rows(spark, odd_docs, no_docs):
    found = resample(odd_docs, odd_docs.select("text"), percent=100, least_words=1).collect()
    assert len(found) == odd_docs.count()
    ranks = {(r.doc_id, r.n_features): r["rank"] for r in found}
    assert ranks[1, 0] is ranks[2, 0] is ranks[3, 0] is None and ranks[4, 40_000]
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert resample(no_docs, no_docs).count() == 0
