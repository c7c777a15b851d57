from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.mixing import mix, mixed_texts, word_targets, words_in


def targets_by_hand(sizes, weights, most):
    """Share all words by weight; fix the sources above their limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if shares[s] > most * sizes[s]]
        if not above:
            return fixed | shares
        for s in above:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.fixture(scope="module")
def sized(spark):
    pick = random.Random(8)
    sources = ["web"] * 300 + ["wiki", "b", "Z", "é", None] * 20 + ["tiny"]
    rows = [(i, s, 1 if s == "tiny" else pick.choice([0, 1, 5, 300, pick.randint(1, 99)])) for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, size int").repartition(5)


def test_every_source_meets_its_target(spark, sized):
    rows = mix(sized).collect()
    assert len(rows) == sized.count()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert target == pytest.approx(targets_by_hand(size, (1, 2, 3), 3))
    assert any(t == 3 * size[s] for s, t in target.items())
    for source in size:
        assert target[source] - 1.001 < taken[source] <= target[source] + 0.001
        times = {r.taken / r.size for r in rows if r.source == source and r.size}
        assert len([t for t in times if t % 1]) <= 1  # one document at most is cut


def test_a_rerun_takes_the_same(spark, sized):
    first = {r.doc_id: r.taken for r in mix(sized).collect()}
    assert first == {r.doc_id: r.taken for r in mix(sized.repartition(9, "size")).collect()}
    assert first != {r.doc_id: r.taken for r in mix(sized, seed=1).collect()}


def test_texts_hold_the_words_taken(spark):
    texts = [(i, "a" if i % 3 else "b", " ".join(f" w{j}\n" for j in range(i))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id int, source string, text string").withColumn("size", words_in(F.col("text")))
    mixed = mix(docs, weights=(1, 5))
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    found = defaultdict(int)
    for r in mixed_texts(mixed).collect():
        found[r.doc_id] += len(r.text.split())
        assert texts[r.doc_id][2].startswith(r.text)
    assert found == {i: n for i, n in taken.items() if n}


def test_odd_rows(spark, odd_docs, no_docs):
    sizes = {r.doc_id: r.size for r in odd_docs.select("doc_id", words_in(F.col("text")).alias("size")).collect()}
    assert sizes == {None: 3, 1: 0, 2: 0, 3: 0, 4: 40_000, 5: 2, 6: 3}
    # Extra columns named like inner ones or like results.
    docs = odd_docs.withColumn("size", words_in(F.col("text"))).withColumn("taken", F.lit("x")).withColumn("row", F.lit(1)).withColumn("at", F.lit(2))
    found = mix(docs).collect()
    assert len(found) == 8 and sum(r.taken for r in found) == 40_010
    assert mix(no_docs.withColumn("size", F.lit(1))).count() == 0
    assert word_targets(spark.createDataFrame([], "source string, source_size bigint")).count() == 0


def test_words_are_cut_at_six_characters(spark):
    text = "\x0b a\x0bb\x0c c   d\r\n"
    expected = len(re.findall(r"[^\x20\x09-\x0D]+", text))
    assert spark.createDataFrame([(text,)], "t string").select(words_in(F.col("t"))).first()[0] == expected
