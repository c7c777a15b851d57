"""Link-graph operators on a small graph with a duplicate link (1 -> 3), a self-link (4),
a source without targets (5) and a page that is only a target (9)."""

from __future__ import annotations

import numpy as np
import pytest

from tallyloom.operators import graph as g
from tallyloom.operators.ranking import rank_by_count, top_n
from tallyloom.plans.links import league_rank_rows
from tallyloom.sources.adjacency import parse_adjacency

LINES = ["1: 2 3 3", "2: 3 9", "3: 2", "4: 4", "5:", "6: 2"]


@pytest.fixture
def graph(spark):
    rows = [("links.txt", i * 10, line) for i, line in enumerate(LINES)]
    parsed, invalid = parse_adjacency(spark.createDataFrame(rows, "file string, offset long, line string"))
    assert invalid.count() == 0
    return parsed


def _pairs(df, a="page", b="cnt"):
    return sorted((r[a], r[b]) for r in df.collect())


def test_in_degree(graph):
    assert _pairs(g.in_degree(g.edges(graph))) == [(2, 3), (3, 3), (4, 1), (9, 1)]


def test_in_degree_with_zero(graph):
    got = _pairs(g.in_degree_with_zero(g.endpoints(graph)))
    assert got == [(1, 0), (2, 3), (3, 3), (4, 1), (5, 0), (6, 0), (9, 1)]


def test_orphans(graph):
    assert sorted(r["page"] for r in g.orphan_pages(g.endpoints(graph)).collect()) == [1, 5, 6]


def test_top_linked_larger_id_wins(graph):
    top = top_n(g.in_degree(g.edges(graph)), "page", 3, ties="desc").orderBy("rank").collect()
    assert [(r["page"], r["cnt"]) for r in top] == [(3, 3), (2, 3), (9, 1)]


def test_league_ranks(spark, graph):
    members = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 5, 77)], "page long")
    ranks = league_rank_rows(g.endpoints(graph), members)
    assert _pairs(ranks, "page", "league_rank") == [(1, 0), (2, 3), (3, 3), (4, 2), (5, 0)]


def test_rank_by_count_matches_brute_force(spark):
    counts = [(i, (i * 7) % 5) for i in range(40)]
    df = spark.createDataFrame(counts, "page long, cnt long").repartition(3)
    got = dict(_pairs(rank_by_count(df), "page", "league_rank"))
    assert got == {p: sum(1 for _, c2 in counts if c2 < c) for p, c in counts}


def test_edges_keep_duplicates_and_positions(graph):
    rows = sorted((r["offset"], r["pos"], r["src"], r["dst"]) for r in g.edges(graph).collect())
    assert rows[:3] == [(0, 0, 1, 2), (0, 1, 1, 3), (0, 2, 1, 3)]
    assert len(rows) == 8


def test_grammar(spark):
    # made-up adjacency lines covering each rule
    lines = [
        "  12:34  ",  # no space after the colon, surrounding blanks
        "7:\t8  9\r",  # tab and CR separate targets
        "",  # blank: skipped, not quarantined
        " \t ",  # blank after trimming
        "x123: 1",  # bad source
        "5: 6 12x",  # bad target
        "5 6",  # no colon
        "9: 99999999999999999999",  # does not fit 64 bits
        "10 : 11",  # white space before the colon
        "8:",  # no targets
    ]
    rows = [("f", i, line) for i, line in enumerate(lines)]
    parsed, invalid = parse_adjacency(spark.createDataFrame(rows, "file string, offset long, line string"))
    assert sorted((r["offset"], r["src"], list(r["dsts"])) for r in parsed.collect()) == [
        (0, 12, [34]),
        (1, 7, [8, 9]),
        (8, 10, [11]),
        (9, 8, []),
    ]
    assert sorted(r["offset"] for r in invalid.collect()) == [4, 5, 6, 7]


def test_page_rank_solves_its_equation(graph):
    ranks = {r["page"]: r["rank"] for r in g.page_rank(graph).collect()}
    links = {1: [2, 3, 3], 2: [3, 9], 3: [2], 4: [4], 6: [2]}
    for_all = sum(ranks[p] for p in (5, 9)) / 7
    assert sorted(ranks) == [1, 2, 3, 4, 5, 6, 9]
    assert sum(ranks.values()) == pytest.approx(1)
    for page, rank in ranks.items():
        got = sum(ranks[p] * to.count(page) / len(to) for p, to in links.items())
        assert rank == pytest.approx(0.15 / 7 + 0.85 * (got + for_all), rel=1e-3)


def test_page_rank_of_pages_that_link_in_pairs(spark):
    pairs = spark.createDataFrame([(1, [2]), (2, [1]), (3, [1])], "src long, dsts array<long>")
    ranks = {r["page"]: r["rank"] for r in g.page_rank(pairs).collect()}
    # r3 = 0.05, r1 = 0.05 + 0.85 (r2 + r3), r2 = 0.05 + 0.85 r1
    one = (0.05 + 0.85 * 0.1) / (1 - 0.85**2)
    assert ranks == pytest.approx({1: one, 2: 0.05 + 0.85 * one, 3: 0.05}, rel=1e-3)


def test_page_rank_settles_in_few_steps_with_hubs_in_a_ring(spark, monkeypatch):
    n, writes = 200, []
    links = {p: [(p + 1) % 3] if p < 3 else [p % 3, p * 31 % n] for p in range(n)}
    write = g.materialize

    def counted(df, label):
        writes.append(label)
        assert writes.count("weights") <= 10
        return write(df, label)

    monkeypatch.setattr(g, "materialize", counted)
    ranks = {r["page"]: r["rank"] for r in g.page_rank(spark.createDataFrame([*links.items()], "src long, dsts array<long>")).collect()}
    equations = np.eye(n)
    for page, to in links.items():
        for other in to:
            equations[other, page] -= 0.85 / len(to)
    weights = np.linalg.solve(equations, np.ones(n))
    assert [ranks[p] for p in range(n)] == pytest.approx(weights / weights.sum(), rel=1e-3)


def test_link_distances(spark, graph):
    starts = spark.createDataFrame([(1,), (4,), (77,)], "page long")
    assert dict(_pairs(g.link_distances(graph, starts).fillna(-1), "page", "clicks")) == {
        1: 0, 2: 1, 3: 1, 4: 0, 5: -1, 6: -1, 9: 2,
    }


def test_an_empty_graph_has_no_ranks_and_no_distances(graph):
    none = graph.where("src < 0")
    assert g.page_rank(none).count() == 0
    assert g.link_distances(none, graph.selectExpr("src AS page")).count() == 0


def test_bucketed_links_do_not_move_in_a_join(spark):
    from tallyloom.session import bucketed

    links = spark.range(100).selectExpr("id % 7 AS src", "id AS dst")
    weights = spark.range(7).selectExpr("id AS src", "1D AS weight")
    with bucketed(links, "src") as stored:
        sent = stored.join(weights.hint("merge"), "src")
        assert sent.count() == 100
        plan = sent._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
