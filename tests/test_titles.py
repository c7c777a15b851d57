"""Title counts, top-n with both tie rules, distinct-count top and integer statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.text import SHORT_STOP_WORDS
from tallyloom.operators.counting import count_words
from tallyloom.operators.filters import drop_stop_words
from tallyloom.operators.ranking import top_distinct_counts, top_n, top_statistics
from tallyloom.operators.tokenize import tokenize
from tallyloom.plans.titles import count_title_words

TITLES = ["The_Red_River", "Red_river_(film)", "Blue_River,_Ohio", "A_Blue-Red_Song", "Song_of_1999"]


def _side_files(spark, stop_words, delimiters=" \t,;.?!:@[](){}_*/-"):
    rows = [("stopwords.txt", i, w) for i, w in enumerate(stop_words)]
    rows += [("delimiters.txt", 0, delimiters)]
    return spark.createDataFrame(rows, "file_name string, line_no int, entry string")


def _as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture
def lower_counts(spark):
    lines = spark.createDataFrame([(t,) for t in TITLES], "line string")
    return count_title_words(lines, _side_files(spark, SHORT_STOP_WORDS))


def test_case_kept_counts(spark):
    lines = spark.createDataFrame([(t,) for t in TITLES], "line string")
    words = tokenize(lines, "line", "punct")
    counts = count_words(drop_stop_words(words, "word", SHORT_STOP_WORDS))
    assert _as_dict(counts) == {
        "Red": 3, "Blue": 2, "River": 2, "Song": 2, "1999": 1, "Ohio": 1, "film": 1, "river": 1,
    }


def test_lower_cased_counts(lower_counts):
    assert _as_dict(lower_counts) == {"red": 3, "river": 3, "blue": 2, "song": 2, "1999": 1, "film": 1, "ohio": 1}


def test_top_n_larger_word_wins(lower_counts):
    top = top_n(lower_counts, "word", 3, ties="desc").orderBy("rank").collect()
    assert [(r["word"], r["cnt"], r["rank"]) for r in top] == [("river", 3, 1), ("red", 3, 2), ("song", 2, 3)]


def test_top_n_smaller_word_wins(lower_counts):
    top = top_n(lower_counts, "word", 3, ties="asc").orderBy("rank").collect()
    assert [(r["word"], r["cnt"]) for r in top] == [("red", 3), ("river", 3), ("blue", 2)]


def test_top_distinct_counts(lower_counts):
    top = top_distinct_counts(lower_counts, "word", 10).orderBy("rank").collect()
    assert [(r["word"], r["cnt"]) for r in top] == [("river", 3), ("song", 2), ("ohio", 1)]


def test_statistics_n3(lower_counts):
    stats = _as_dict(top_statistics(top_n(lower_counts, "word", 3), 3), "stat", "value")
    assert stats == {"Mean": 2, "Sum": 8, "Min": 2, "Max": 3, "Var": 0}


def test_statistics_divide_by_n_not_k(lower_counts):
    stats = _as_dict(top_statistics(top_n(lower_counts, "word", 10), 10), "stat", "value")
    assert stats == {"Mean": 1, "Sum": 13, "Min": 1, "Max": 3, "Var": 1}


def test_statistics_wide_integers(spark):
    counts = spark.createDataFrame([("a", 100000), ("b", 1)], "word string, cnt long")
    stats = _as_dict(top_statistics(top_n(counts, "word", 2), 2), "stat", "value")
    assert stats == {"Mean": 50000, "Sum": 100001, "Min": 1, "Max": 100000, "Var": 2499950000}


def test_statistics_no_rows(spark):
    counts = spark.createDataFrame([], "word string, cnt long")
    assert top_statistics(top_n(counts, "word", 5), 5).count() == 0


def test_statistics_reject_bad_n(lower_counts):
    with pytest.raises(ValueError):
        top_statistics(lower_counts, 0)


def test_stop_words_used_exactly_as_stored(spark):
    # 'The' and 'with ' as stored can never match a lower-cased, trimmed token
    lines = spark.createDataFrame([("The_with_of",)], "line string")
    counts = count_title_words(lines, _side_files(spark, ["The", "with ", "of"]))
    assert _as_dict(counts) == {"the": 1, "with": 1}


def test_trailing_cr_stays_in_counted_word(spark):
    lines = spark.createDataFrame([("Red_the\r",)], "line string")
    counts = count_title_words(lines, _side_files(spark, ["the"]))
    # 'the\r' trims to a stop word and is dropped; 'red' is kept
    assert _as_dict(counts) == {"red": 1}
    lines = spark.createDataFrame([("Red\r",)], "line string")
    assert _as_dict(count_title_words(lines, _side_files(spark, ["the"]))) == {"red\r": 1}


def test_delimiters_with_regex_metacharacters(spark):
    lines = spark.createDataFrame([("a^b]c\\d-e",)], "line string")
    counts = count_title_words(lines, _side_files(spark, [], delimiters="^]\\-"))
    assert _as_dict(counts) == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1}


def test_counts_do_not_depend_on_partitioning(spark, lower_counts):
    lines = spark.createDataFrame([(t,) for t in TITLES * 7], "line string").repartition(5)
    again = count_title_words(lines, _side_files(spark, SHORT_STOP_WORDS))
    assert _as_dict(again) == {k: 7 * v for k, v in _as_dict(lower_counts).items()}
    assert again.agg(F.sum("cnt")).first()[0] == 7 * 13
