"""The pipeline's stages on rows that show what each of them removes."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tallyloom.session import new_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
#: Made up for the test.
SECRET = "ghp_" + "a1B2c3D4e5F6g7H8i9J0" + "k1L2m3N4o5P6q7R8"


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]

    def text(*more):
        return " ".join([*pick.choices(words, k=pick.randint(80, 160)), *more])

    docs, labels = {}, []
    for i in range(600):
        toxic = i % 6 == 0
        docs[i] = text(*["idiot"] * 6) if toxic else text()
        labels.append((i, 0 if toxic else 1, int(toxic)))
    item = " ".join(f"question{i}" for i in range(60))
    docs |= {1001: docs[1], 1002: text(item), 1003: text(f'token = "{SECRET}"'), 1004: text(), 1006: text(*["idiot"] * 6)}
    rows = [(i, t, "en", "src", len(t)) for i, t in docs.items()]
    odd = [(None, text(), None, None, None), (1004, docs[1004], "en", "src", 1), (1004, text(), "en", "src", 1), (1007, None, None, None, None)]
    path = new_work_dir(spark, "pipeline-input")
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        kept[name] = sorted((r.doc_id is None, r.doc_id or 0) for r in docs.select("doc_id").collect())
    rated, single, clean, masked = ([i for missing, i in rows if not missing] for rows in kept.values())
    assert 1006 not in rated and not {i for i in range(0, 600, 6)} & set(rated)
    assert {1, 1001, 1002, 1003} <= set(rated) and rated.count(1004) == 3
    assert 1 in single and 1001 not in single and single.count(1004) == 2  # two different texts, one of them twice
    assert set(single) - set(clean) == {1002}
    assert masked == clean
    text = docs.where("doc_id = 1003").first()
    assert SECRET not in text.text and "[SECRET]" in text.text and text.n_chars == len(text.text)
    assert any(missing for missing, _ in kept["secret scans"])


def test_the_run_encodes_what_is_left(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("doc_id IN (1001, 1002, 1006)").count() == 0
    assert encoded.where("doc_id = 1003").count() == 1


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    assert 0 < corpus_pipeline.run(spark, odd).count() < spark.read.parquet(f"{odd}/documents.parquet").count()
