"""Plan assertions: no Python in batch plans, two-phase top-k, pushdown into the scan."""

from __future__ import annotations

from tallyloom.operators.cells import CellStore
from tallyloom.plans import corpus, links, titles
from tallyloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_partial_aggregation(spark, small_dir):
    plan = _plan(corpus.count_filtered_words(read_table(spark, small_dir, "corpus_lines")))
    assert "Python" not in plan
    assert "partial_count" in plan


def test_top_words_is_two_phase_top_k(spark, small_dir):
    counts = corpus.count_filtered_words(read_table(spark, small_dir, "corpus_lines"))
    from tallyloom.operators.ranking import top_n

    plan = _plan(top_n(counts, "word", 10, rank=None))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = titles.document_top_titles(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan or "ReadSchema: struct<text:string>" in plan


def test_league_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(links.league_members(spark, small_dir, 3))
    assert "PushedFilters: [IsNotNull(league_id), EqualTo(league_id,3)]" in plan


def test_cell_get_pushes_key_filter_below_resolution(spark):
    store = CellStore(spark)
    store.create_table("t", ["f"])
    plan = _plan(store.current("t", columns=["f:q"], keys=["k1"]))
    assert "PartitionFilters: [isnotnull(family" in plan
    assert "In(row_key, [k1])" in plan or "EqualTo(row_key,k1)" in plan


def test_per_group_top_is_cut_before_the_exchange(spark, small_dir):
    plan = _plan(corpus.top_words_per_document(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_spread_leaves_well_split_inputs_alone(spark):
    from tallyloom.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, 1, cores * 4)
    assert spread(many) is many
    one = spark.range(0, 1000, 1, 1)
    assert spread(one).rdd.getNumPartitions() == cores


def test_counts_by_document_stay_in_small_parts(spark, small_dir):
    splits = read_table(spark, small_dir, "corpus_lines").rdd.getNumPartitions()
    counts = corpus.word_count_per_document(spark, small_dir)
    assert _plan(counts).count("Exchange hashpartitioning") == 2  # blocks of lines, then their sums
    assert counts.rdd.getNumPartitions() >= 8 * splits


def test_top_words_by_document_read_small_parts(spark, small_dir):
    top = _plan(corpus.top_words_per_document(spark, small_dir))
    assert top.count("REPARTITION_BY_NUM") == 2 and "WindowGroupLimit" in top
