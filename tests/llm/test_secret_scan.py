from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.secret_scan import FEATURES, candidates, find_secrets, redact, training_rows


@pytest.fixture(scope="module")
def notes(spark):
    """Made-up keys in assignments, and digests and names that only look like keys."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [f'set api_key = "{digest(i)}" now' for i in range(100)]
    rows += [f"commit {digest(i)} fixed it" for i in range(100, 200)]
    rows += [f"password: your-example-password-value-{i}" for i in range(200, 300)]
    return spark.createDataFrame([(i, t, "src/a") for i, t in enumerate(rows)], "doc_id bigint, text string, source string")


def test_false_alarms_are_removed(notes):
    found = {r.doc_id: (r.start, r.end) for r in find_secrets(notes, "source").collect()}
    assert found == {i: (15, 55) for i in range(100)}


def test_redaction_keeps_the_rest(notes):
    clean = {r.doc_id: r.text for r in redact(notes, "source").collect()}
    before = {r.doc_id: r.text for r in notes.collect()}
    assert all(clean[i] == 'set api_key = "[SECRET]" now' for i in range(100))
    assert all(clean[i] == before[i] for i in range(100, 300))


def test_labelled_findings_decide(notes):
    found = candidates(notes, "source")
    labelled = found.selectExpr("*", "cast(doc_id between 100 and 199 as double) as label")
    assert {r.doc_id for r in find_secrets(notes, "source", labelled).collect()} == set(range(100, 200))


def test_unquoted_assignments_and_url_parameters(spark):
    """All keys are made up for the test."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    padded = lambda i: digest(i)[:22] + "=="
    issued = lambda i: "AKIA" + digest(i)[:16].upper()
    forms = [
        ("api_key={} in .env", digest), ("export AWS_ACCESS_KEY_ID={}", issued), ("CLIENT_SECRET={}\n", padded),
        ("GET https://host/v1/items?page=2&access_token={}&sort=up", digest), ("commit={} fixed it", digest),
    ]
    rows = [(i, forms[i % 5][0], forms[i % 5][1](i)) for i in range(300)]
    texts = spark.createDataFrame([(i, form.format(key), "src/a") for i, form, key in rows], "doc_id bigint, text string, source string")
    clean = {r.doc_id: r.text for r in redact(texts, "source").collect()}
    assert clean == {i: form.format(key if "commit" in form else "[SECRET]") for i, form, key in rows}


def test_longer_names_and_url_paths(spark):
    """All keys are made up for the test."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    issued = lambda i: "ghp_" + digest(i)[:36]
    forms = [
        ("API_KEY_PROD={}", digest), ('"secret-key-2" : "{}"', digest), ("curl https://host/hooks/{}/run", issued), ("commit {} fixed it", digest),
        ("see https://host/items/{}/history", digest),
    ]
    rows = [(i, forms[i % 5][0], forms[i % 5][1](i)) for i in range(300)]
    texts = spark.createDataFrame([(i, form.format(key)) for i, form, key in rows], "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in redact(texts).collect()}
    assert clean == {i: form.format(key if i % 5 > 2 else "[SECRET]") for i, form, key in rows}


def test_padding_counts_towards_the_length(spark):
    """Short strings, made up for the test."""
    texts = ["x=a1b2c3d4e5f6g7==", "x=a1b2c3d4e5f6g7h=", "x=a1b2c3d4e5f6g7=", "a1b2c3d4e5f6g7h=y", "a1b2c3d4e5f6g7h8=y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.value for r in candidates(docs).collect()}
    assert found == {0: "a1b2c3d4e5f6g7==", 1: "a1b2c3d4e5f6g7h=", 4: "a1b2c3d4e5f6g7h8"}


def test_much_copied_findings_leave_room_for_others(spark):
    """Far more copies of a false alarm than the forest is trained on; the keys are made up for the test."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = spark.createDataFrame([(i, f'api_key = "{key(1)}"') for i in range(50)], "doc_id bigint, text string")
    copies = spark.range(100, 30_100).select(F.col("id").alias("doc_id"), F.lit(f"commit {key(1000)} fixed it").alias("text"))
    assert {r.doc_id for r in find_secrets(texts.union(copies)).collect()} == set(range(50))


def test_training_rows_stand_for_all_findings(spark):
    columns = [F.lit(0.0).alias(f) for f in FEATURES if f != "length"]
    kinds = spark.range(5001).select(
        F.when(F.col("id") < 5, 1.0).otherwise(0.0).alias("label"), F.col("id").cast("double").alias("length"), *columns,
        F.when(F.col("id") == 5000, 100_000).otherwise(1).alias("n"),
    )
    totals = kinds.groupBy("label").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).collect()
    rows = training_rows(kinds, totals, 1000)
    found = {r.label: r for r in rows.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    assert (found[1.0].n, found[1.0].weight) == (5, 5)
    assert 1500 < found[0.0].n < 2100 and abs(found[0.0].weight / 104_995 - 1) < 0.02
    assert rows.where("length = 5000").count() > 900


def test_odd_rows(odd_docs, no_docs):
    assert find_secrets(odd_docs).count() == 0
    assert sorted(map(str, redact(odd_docs, "source").collect())) == sorted(map(str, odd_docs.collect()))
    assert redact(no_docs).count() == 0
