"""Tokenizer profiles on hand-made lines with worked answers."""

from __future__ import annotations

import pytest

from tallyloom.operators.tokenize import tokenize

# The double quotes are part of the line, and there are two spaces after The.
LINE = '"The  well-known R2D2\'s A&B"'

EXPECTED = {
    "whitespace": ['"The', "well-known", "R2D2's", 'A&B"'],
    "space": ['"The', "", "well-known", "R2D2's", 'A&B"'],
    "punct": ['"The', "well", "known", "R2D2's", 'A&B"'],
    "punct_digits": ["The", "well", "known", "R", "D", "s", "A", "B"],
    "sentence": ["", "The", "well-known", "R", "D", "s", "A", "B"],
}


def _tokens(spark, lines, profile):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    rows = tokenize(df, "line", profile, keep=("line_id",)).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r["line_id"], r["pos"])):
        out.setdefault(r["line_id"], []).append(r["word"])
    return [out.get(i, []) for i in range(len(lines))]


@pytest.mark.parametrize("profile", sorted(EXPECTED))
def test_profiles(spark, profile):
    assert _tokens(spark, [LINE], profile) == [EXPECTED[profile]]


def test_sentence_edges(spark):
    lines = ["", "...", "  cow", "cow, moon.", "a\tb\r", "x-y|z", "123"]
    assert _tokens(spark, lines, "sentence") == [
        [""],  # an empty line gives one empty token
        [],  # a line of delimiters only gives none
        ["", "cow"],  # a leading run gives one empty first token
        ["cow", "moon"],  # the trailing run is removed first
        ["a", "b"],
        ["x-y|z"],  # hyphen and bar are word characters
        [],
    ]


def test_space_keeps_empty_pieces(spark):
    assert _tokens(spark, ["", " a  b ", "t\tu"], "space") == [[""], ["", "a", "", "b", ""], ["t\tu"]]


def test_whitespace_keeps_other_spaces(spark):
    # U+000B, no-break space and ideographic space are token characters
    line = "a\x0bb c\u00a0d\u3000e\ff"
    assert _tokens(spark, [line], "whitespace") == [["a\x0bb", "c\u00a0d\u3000e", "f"]]


def test_unknown_profile(spark):
    df = spark.createDataFrame([("x",)], "line string")
    with pytest.raises(ValueError):
        tokenize(df, "line", "nope")
