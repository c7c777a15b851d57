from __future__ import annotations

import random

import numpy as np
import pytest

from tallyloom.llm.quality import grades_of, keep_good, rate, train


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: grade 0 has insults, grade 1 stray bars, grade 2 neither."""
    pick, rows = random.Random(5), []
    common = [f"w{i}" for i in range(300)]
    for doc in range(900):
        grade = pick.choice([0, 1, 2, 2, 2])
        words = pick.choices(common, k=pick.randint(20, 200))
        for _ in range(pick.randint(3, 8)):
            words.insert(pick.randrange(len(words)), {0: "idiot", 1: "|", 2: "plain"}[grade])
        rows.append((doc, " ".join(words), grade))
    return spark.createDataFrame(rows, "doc_id bigint, text string, grade int").cache()


def test_held_out_rows_are_told_apart(rated):
    model = train(rated.drop("grade"), rated.where("doc_id < 600").select("doc_id", "grade"))
    assert np.all(np.diff(model.thresholds) > 0)
    held = rate(rated.where("doc_id >= 600"), model).join(rated, "doc_id").toPandas()
    assert ((held.best_probability >= 0.5) == (held.grade == 2)).mean() > 0.97
    means = held.groupby("grade").expected_grade.mean()
    assert means[0] < means[1] < means[2]
    kept = keep_good(rated.where("doc_id >= 600"), model)
    assert kept.count() == (held.best_probability >= 0.5).sum()


def test_odd_rows(spark, rated, odd_docs, no_docs):
    model = train(rated, rated.select("doc_id", "grade"))
    assert rate(odd_docs, model).count() == odd_docs.count()
    assert keep_good(odd_docs, model).columns == odd_docs.columns
    assert keep_good(no_docs, model).count() == 0
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0), (4, 1, 0)], "doc_id bigint, quality int, toxic int")
    single = train(odd_docs, grades_of(labels))
    assert keep_good(odd_docs, single).count() == odd_docs.count()
    assert keep_good(odd_docs, train(no_docs, grades_of(labels.limit(0)))).count() == odd_docs.count()
