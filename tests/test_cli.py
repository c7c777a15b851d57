"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from tallyloom.__main__ import main
from tallyloom.session import new_work_dir


def test_runner_writes_the_result(spark, small_dir):
    out = new_work_dir(spark, "cli")
    main(["titles.top_titles", small_dir, "n=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
