"""Every batch job against its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from tallyloom.plans import activity, cells, corpus, count_files, documents, links, sampling, streams, titles
from tests.conftest import assert_matches_sql

MODULES = (corpus, titles, documents, count_files, links, sampling, activity, cells, streams)

CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("module,job", CASES, ids=[job for _, job in CASES])
def test_job_matches_its_sql(spark, small_dir, module, job):
    df = getattr(module, job)(spark, small_dir)
    if module is not streams:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert_matches_sql(df, small_dir, getattr(module, job.upper() + "_SQL"))


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 55
