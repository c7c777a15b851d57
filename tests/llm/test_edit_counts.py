from __future__ import annotations

import random

from tallyloom.llm.edit_counts import TokenTree, encoding, read_ranks, token_counts


def test_counts_after_edits_equal_a_full_count():
    encoder, pick = encoding(read_ranks()), random.Random(17)
    for _ in range(60):
        text = "".join(pick.choice(["word ", "it's ", "  ", "\n", "é", "12 ", "x", ". "]) for _ in range(pick.randint(0, 2000)))
        tree = TokenTree.of(text, encoder)
        for _ in range(8):
            start = pick.randint(0, len(text))
            text, encoded = tree.replace(text, start, start + pick.choice([0, 1, 30, 900]), pick.choice(["", " ", "'s", " new words ", "\n"]), encoder)
            assert tree.total == len(encoder.encode_ordinary(text))


def test_an_edit_encodes_only_its_surroundings():
    encoder = encoding(read_ranks())
    text = "some words here " * 5000
    assert TokenTree.of(text, encoder).replace(text, 40_000, 40_005, "other", encoder)[1] < 2500


def test_odd_rows(spark, odd_docs, no_docs):
    schema = "doc_id bigint, start int, end int, new string"
    edits = spark.createDataFrame([(1, 0, 9, "two words"), (5, 0, 4, None), (99, 0, 1, "x"), (None, 0, 1, "x"), (6, None, 1, "x"), (2, -5, 900, "a")], schema)
    rows = token_counts(odd_docs, edits).collect()
    counts = {r.doc_id: (r.n_tokens_before, r.n_tokens) for r in rows}
    assert counts[1] == (0, 2) and counts[2] == (0, 1) and counts[5] == (2, 1)
    assert len(rows) == odd_docs.count() and len(counts) == 7
    assert token_counts(no_docs, edits).count() == 0


def test_every_text_under_an_id_is_counted_for_itself(spark):
    texts = ["one two three", "one two three", "a much longer text than that", "untouched"]
    docs = spark.createDataFrame(list(zip([1, 1, 1, 2], texts)), "doc_id int, text string")
    edits = spark.createDataFrame([(1, 0, 3, "x y"), (1, 2, 6, "")], "doc_id int, start int, end int, new string")
    encoder = encoding(read_ranks())

    def edited(text):
        text = text[:2] + text[6:]
        return "x y" + text[3:]

    expected = sorted((i, len(encoder.encode_ordinary(t)), len(encoder.encode_ordinary(edited(t) if i == 1 else t))) for i, t in zip([1, 1, 1, 2], texts))
    assert sorted(tuple(r)[:3] for r in token_counts(docs, edits).collect()) == expected
