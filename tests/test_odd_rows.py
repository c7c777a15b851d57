"""Jobs most exposed to nulls, repeated rows and repeated keys, on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tallyloom.plans import activity, cells, corpus, count_files, documents, links, sampling, titles
from tests.conftest import assert_matches_sql

CASES = [
    (corpus, "running_word_counts"),
    (corpus, "word_count_per_document"),
    (corpus, "drop_stop_words"),
    (titles, "title_count"),
    (titles, "document_top_titles"),
    (count_files, "read_counts"),
    (links, "parse_adjacency"),
    (links, "league_ranks_all"),
    (links, "order_part_league_ranks"),
    (sampling, "take_positions"),
    (cells, "cells_put_validation"),
    (cells, "cells_full_scan"),
    (cells, "event_cells_current"),
    (cells, "cells_joint_history"),
    (documents, "document_totals_by_level"),
    (activity, "user_week_activity"),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.mark.parametrize("module,job", CASES, ids=[job for _, job in CASES])
def test_job_on_odd_rows(spark, odd_dir, module, job):
    df = getattr(module, job)(spark, odd_dir)
    assert_matches_sql(df, odd_dir, getattr(module, job.upper() + "_SQL"))
