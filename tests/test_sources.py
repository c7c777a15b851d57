"""Readers and writers: text lines, pair exports, count lines, page titles, side lists."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyloom.session import new_work_dir
from tallyloom.sources.counts import read_counts
from tallyloom.sources.lines import page_titles, read_text_lines
from tallyloom.sources.side_lists import delimiter_chars, read_side_list
from tallyloom.sources.sinks import read_lines_back, write_pairs


def test_text_lines_accept_lf_and_crlf(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"one\r\ntwo\n\nthree\r\r\nlast")
    got = [r["line"] for r in read_text_lines(spark, folder).collect()]
    assert got == ["one", "two", "", "three\r", "last"]


def test_pairs_round_trip_and_refuse_an_existing_folder(spark):
    df = spark.createDataFrame([("", 1), ('say "hi"', 2), ("a b", 3), ("x\r", 4)], "word string, cnt long")
    target = new_work_dir(spark, "pairs-test")
    write_pairs(df, "word", "cnt", target)
    lines = sorted(r["line"] for r in read_lines_back(spark, target).collect())
    assert lines == sorted(["\t1", 'say "hi"\t2', "a b\t3", "x\r\t4"])
    with pytest.raises(Exception):
        write_pairs(df, "word", "cnt", target)


def test_pairs_reject_keys_with_tab_or_lf(spark):
    df = spark.createDataFrame([("a\tb", 1)], "word string, cnt long")
    target = new_work_dir(spark, "pairs-bad")
    with pytest.raises(Exception):
        write_pairs(df, "word", "cnt", target)


def test_count_line_grammar(spark):
    lines = [
        "cow\t3",
        "\t7",  # empty word is kept
        "a b\t-2",  # spaces in the word, negative count
        "big\t9223372036854775807",
        "huge\t9223372036854775808",  # does not fit 64 bits
        "notab",
        "x\t",
        "y\t12a",
        "z\t1\t2",
        "w\t 5",
    ]
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file string, offset long, line string")
    valid, invalid = read_counts(df)
    assert sorted((r["offset"], r["word"], r["cnt"]) for r in valid.collect()) == [
        (0, "cow", 3),
        (1, "", 7),
        (2, "a b", -2),
        (3, "big", 9223372036854775807),
    ]
    assert sorted(r["offset"] for r in invalid.collect()) == [4, 5, 6, 7, 8, 9]


def test_page_titles(spark):
    pages = [
        (1, "<html><title>Blue River</title></html>"),
        (2, "<TITLE>upper</TITLE>"),  # tags are case-sensitive
        (3, None),
        (4, "<title>a<b>x</b></title><title>later</title>"),  # first tag is not closed cleanly
        (5, "<title></title>"),
        (6, "<title>one</title><title>two</title>"),
    ]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = sorted((r["page_id"], r["line"]) for r in page_titles(df).collect())
    assert got == [(1, "Blue River"), (5, ""), (6, "one")]


def test_side_lists_keep_entries_as_stored(spark):
    rows = [
        ("stopwords.txt", 0, "The"),
        ("stopwords.txt", 1, "with "),
        ("stopwords.txt", 2, ""),
        ("stopwords.txt", 3, "the"),
        ("stopwords.txt", 4, "the"),
        ("delimiters.txt", 0, " ,-"),
        ("delimiters.txt", 1, ",|"),
    ]
    side = spark.createDataFrame(rows, "file_name string, line_no int, entry string")
    sets = sorted((r["file_name"], r["item"]) for r in read_side_list(side).collect())
    assert sets == sorted(
        [("stopwords.txt", w) for w in ("The", "with ", "", "the")]
        + [("delimiters.txt", c) for c in (" ", ",", "-", "|", "\n")]
    )
    assert sorted(r["item"] for r in delimiter_chars(side).collect()) == sorted([" ", ",", "-", "|", "\n"])


def test_document_lines_keep_empty_pieces(spark):
    from tallyloom.sources.lines import document_lines

    docs = spark.createDataFrame(
        [(1, "a\n\nb\n"), (2, None), (3, ""), (4, "x\r\ny")], "doc_id long, text string"
    )
    got = sorted((r["doc_id"], r["piece"], r["line"]) for r in document_lines(docs).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (3, 0, ""), (4, 0, "x\r"), (4, 1, "y")]
