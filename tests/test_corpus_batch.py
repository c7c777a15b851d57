"""The word-count run from text files to text files and a printed report."""

from __future__ import annotations

import pytest

from tallyloom.plans import corpus_batch


@pytest.fixture
def texts(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.txt").write_bytes("The cow, the cow;\r\nA moon 7\r".encode())
    (tmp_path / "in" / "two.txt").write_bytes("cow's moon\n".encode())
    return tmp_path


def test_lines_are_written_and_the_report_printed(spark, texts, capsys):
    got = {}
    for row in corpus_batch.run(spark, str(texts / "in"), str(texts / "out"), n=2).collect():
        got.setdefault(row.job, []).append(row.line)
    assert {job: sorted(lines) for job, lines in got.items()} == {
        "word_count": ["7\t1", "A\t1", "The\t1", "cow's\t1", "cow,\t1", "cow;\t1", "moon\t2", "the\t1"],
        "word_count_filtered": ["7\t1", "cow\t2", "cow's\t1", "moon\t2"],
        "top_words": ["cow\t2", "moon\t2"],
        "top_words_no_digits": ["cow: 3", "moon: 2"],
        "top_words_distinct_counts": ["cow's\t1", "moon\t2"],
    }
    assert capsys.readouterr().out == "cow: 3\nmoon: 2\n"
    written = "".join(p.read_text() for p in (texts / "out" / "top_words").glob("part-*"))
    assert written == "cow\t2\nmoon\t2\n"


def test_an_existing_job_folder_stops_the_run(spark, texts):
    (texts / "out" / "top_words").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        corpus_batch.run(spark, str(texts / "in"), str(texts / "out"))
    assert [p.name for p in (texts / "out").iterdir()] == ["top_words"]
