"""The run from text files to text files, on inputs written by the test."""

from __future__ import annotations

import collections
from pathlib import Path

import pytest

from tallyloom.plans import text_batch


@pytest.fixture
def inputs(tmp_path) -> Path:
    files = {
        "titles": "The Blue-Moon\r\nblue moon\rThe end\n\n",
        "links": "1: 2 2\n2: 3\n4: x\n",
        "league": "1\n2\n99\n",
        "stopwords.txt": "the\n",
        "delimiters.txt": " -\n\t\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def test_every_job_writes_its_lines(spark, inputs):
    got = collections.defaultdict(set)
    for row in text_batch.run(spark, str(inputs), str(inputs / "out"), n=2).collect():
        got[row["job"]].add(row["line"])
    assert got == {
        "title_count": {"blue\t2", "moon\t2", "end\t1"},
        "top_titles": {"blue\t2", "moon\t2"},
        "top_title_statistics": {"Mean\t2", "Sum\t4", "Min\t2", "Max\t2", "Var\t0"},
        "orphan_pages": {"1"},
        "top_linked_pages": {"2\t2", "3\t1"},
        "league_ranks": {"1\t0", "2\t1"},
    }
    written = "".join(p.read_text() for p in (inputs / "out" / "top_titles").glob("part-*"))
    assert written == "blue\t2\nmoon\t2\n"
    rejected = spark.read.parquet(str(inputs / "out" / "rejected_links")).collect()
    assert [(r["line"], r["reason"]) for r in rejected] == [("4: x", "bad target")]


def test_an_existing_job_folder_stops_the_run_before_it_writes(spark, inputs):
    (inputs / "out" / "league_ranks").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        text_batch.run(spark, str(inputs), str(inputs / "out"))
    assert [p.name for p in (inputs / "out").iterdir()] == ["league_ranks"]
