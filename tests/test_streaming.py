"""Streaming counts over files landing in two micro-batches, checked against worked answers."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from tallyloom.session import new_work_dir
from tallyloom.streaming.jobs import StreamRun, run_count_table, run_counts, run_daily_top, run_lines

STOP = ["the", "and", "a", "she", " "]

# Two small files; the first has a blank line, the second a line of delimiters only.
FILE_1 = ['"The cow," she said.', "", "well-known cow 42"]
FILE_2 = ["123", "Cow and moon"]


def _land(spark, landing, index, name, lines):
    at = dt.datetime(2026, 1, 5, 12, index)
    rows = [(name, i, line, at) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")
    df.coalesce(1).write.parquet(f"{landing}/arrival-{index:04d}")


@pytest.fixture
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "item string")


def _run(spark, label):
    return new_work_dir(spark, f"{label}-landing"), StreamRun(
        checkpoint=new_work_dir(spark, f"{label}-ckpt"), out_dir=new_work_dir(spark, label), max_files_per_trigger=1
    )


def test_counts_per_batch_top_and_report(spark, stop):
    landing, run = _run(spark, "counts")
    _land(spark, landing, 0, "one.txt", FILE_1)
    _land(spark, landing, 1, "two.txt", FILE_2)
    pub = run_counts(spark, f"{landing}/*", run, stop, n=2)
    log = pub.update_log(spark).collect()
    by_batch = {}
    for r in log:
        by_batch.setdefault(r["batch_id"], {})[r["word"]] = r["cnt"]
    assert sorted(by_batch.values(), key=len, reverse=True) == [
        {"": 1, "cow": 2, "said": 1, "well-known": 1},
        {"cow": 3, "moon": 1},
    ]
    top = [(r["word"], r["cnt"]) for r in pub.final_top(spark).orderBy("rank").collect()]
    assert top == [("cow", 3), ("well-known", 1)]
    assert pub.final_report(spark).first()["report"] == "top-words = [ (cow , 3) , (well-known , 1) ]"


def test_restart_counts_each_line_once(spark, stop):
    landing, run = _run(spark, "restart")
    _land(spark, landing, 0, "one.txt", FILE_1)
    run_counts(spark, f"{landing}/*", run, stop)
    _land(spark, landing, 1, "two.txt", FILE_2)
    pub = run_counts(spark, f"{landing}/*", run, stop)
    got = {r["word"]: r["cnt"] for r in pub.current_counts(spark).collect()}
    assert got == {"": 1, "cow": 3, "said": 1, "well-known": 1, "moon": 1}


def test_changelog_emits_every_step(spark, stop):
    landing, run = _run(spark, "changelog")
    _land(spark, landing, 0, "one.txt", FILE_1)
    _land(spark, landing, 1, "two.txt", FILE_2)
    rows = run_count_table(spark, f"{landing}/*", run, stop, steps=True).steps(spark).collect()
    assert sorted(r["cnt"] for r in rows if r["word"] == "cow") == [1, 2, 3]
    assert len(rows) == 7


def test_lines_are_trimmed_and_blank_ones_dropped(spark):
    landing, run = _run(spark, "lines")
    _land(spark, landing, 0, "one.txt", [" a \t", "\x0c", "　"])
    got = sorted(tuple(r) for r in run_lines(spark, f"{landing}/*", run).rows(spark, "file_name string, line_no int, line string").collect())
    assert got == [("one.txt", 0, "a"), ("one.txt", 2, "　")]


def test_replayed_batch_leaves_the_sinks_unchanged(spark):
    from tallyloom.streaming.sinks import BatchAppender, CountPublisher

    out = new_work_dir(spark, "replay")
    pub = CountPublisher(out, n=2)
    first = spark.createDataFrame([("cow", 2), ("moon", 1)], "word string, cnt bigint")
    second = spark.createDataFrame([("cow", 3), ("sun", 4)], "word string, cnt bigint")
    pub(first, 0)
    pub(second, 1)
    before = sorted(tuple(r) for r in pub.update_log(spark).collect())
    top_before = [tuple(r) for r in pub.final_top(spark).orderBy("rank").collect()]
    again = CountPublisher(out, n=2)  # a restarted process replays batch 1
    again(second, 1)
    assert sorted(tuple(r) for r in again.update_log(spark).collect()) == before
    assert [tuple(r) for r in again.final_top(spark).orderBy("rank").collect()] == top_before == [
        ("sun", 4, 1),
        ("cow", 3, 2),
    ]
    appender = BatchAppender(new_work_dir(spark, "replay-rows"))
    appender(first, 5)
    appender(first, 5)
    assert appender.rows(spark, "word string, cnt bigint").count() == 2


def test_changelog_resumes_without_repeating_steps(spark, stop):
    landing, run = _run(spark, "changelog-restart")
    _land(spark, landing, 0, "one.txt", FILE_1)
    run_count_table(spark, f"{landing}/*", run, stop, steps=True)
    _land(spark, landing, 1, "two.txt", FILE_2)
    rows = run_count_table(spark, f"{landing}/*", run, stop, steps=True).steps(spark).collect()
    steps = collections.Counter((r["word"], r["cnt"]) for r in rows)
    assert steps == collections.Counter(
        [("", 1), ("cow", 1), ("cow", 2), ("cow", 3), ("said", 1), ("well-known", 1), ("moon", 1)]
    )


def test_snapshots_give_the_same_counts(spark):
    from tallyloom.streaming.sinks import CountPublisher

    batches = [
        [("cow", 1), ("moon", 2)],
        [("cow", 4)],
        [("sun", 1), ("moon", 3)],
        [("cow", 5), ("star", 2)],
        [("sun", 7)],
    ]
    plain = CountPublisher(new_work_dir(spark, "plain"), n=2, snapshot_every=0)
    snapped = CountPublisher(new_work_dir(spark, "snapped"), n=2, snapshot_every=2)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "word string, cnt bigint")
        plain(df, i)
        snapped(df, i)
    expected = {"cow": 5, "moon": 3, "sun": 7, "star": 2}
    assert {r["word"]: r["cnt"] for r in plain.current_counts(spark).collect()} == expected
    assert {r["word"]: r["cnt"] for r in snapped.current_counts(spark).collect()} == expected
    assert snapped._counts_as_of(spark, 1).count() == 2


def test_count_table_has_one_row_per_word_after_every_batch(spark):
    from tallyloom.streaming.count_table import CountTable

    out = new_work_dir(spark, "table")
    table = CountTable(out, steps=True)
    totals = {}
    for number, words in enumerate([["cow", "moon", "cow"], ["sun"], ["cow"] * 250_000 + ["moon"]]):
        batch = spark.createDataFrame([(w,) for w in words], "word string")
        table(batch, number)
        totals.update(collections.Counter(totals) + collections.Counter(words))
        for handler in (table, CountTable(out, steps=True)):  # the second one is a restarted process
            handler(batch, number)
            assert sorted(tuple(r) for r in handler.totals(spark).collect()) == sorted(totals.items())
            assert len([at for at in handler.table.places(spark).values() if at == number]) <= len(set(words))
    steps = collections.Counter(tuple(r) for r in table.steps(spark).collect())
    assert steps == collections.Counter((w, i) for w, n in totals.items() for i in range(1, n + 1))


def test_another_query_on_a_used_folder_is_refused(spark, stop):
    landing, run = _run(spark, "used")
    _land(spark, landing, 0, "one.txt", FILE_1)
    run_counts(spark, f"{landing}/*", run, stop)
    before = sorted(tuple(r) for r in run_counts(spark, f"{landing}/*", run, stop).current_counts(spark).collect())
    other = StreamRun(checkpoint=new_work_dir(spark, "other"), out_dir=run.out_dir)
    with pytest.raises(Exception, match="another streaming query"):
        run_counts(spark, f"{landing}/*", other, stop)
    assert sorted(tuple(r) for r in run_counts(spark, f"{landing}/*", run, stop).current_counts(spark).collect()) == before


def test_triggers_are_limited_by_bytes(spark, stop):
    landing, run = _run(spark, "bytes")
    run = StreamRun(run.checkpoint, run.out_dir, max_bytes_per_trigger=1)
    _land(spark, landing, 0, "one.txt", FILE_1)
    _land(spark, landing, 1, "two.txt", FILE_2)
    log = run_counts(spark, f"{landing}/*", run, stop).update_log(spark)
    assert log.select("batch_id").distinct().count() == 2


def test_daily_top_over_text_files_that_arrive_in_two_runs(spark, stop, tmp_path):
    run = StreamRun(checkpoint=str(tmp_path / "ckpt"), out_dir=str(tmp_path / "out"), max_files_per_trigger=1)

    def land(name, day, text):
        folder = tmp_path / "landing" / f"day={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, newline="")

    def top():
        rows = run_daily_top(spark, f"{tmp_path}/landing/*", run, stop, n=2).top(spark).collect()
        return sorted((str(r["day"]), r["rank"], r["word"], r["cnt"]) for r in rows)

    land("one.txt", "2026-01-05", "Cow moon\rcow\r\n\nsun")
    land("two.txt", "2026-01-06", "moon")
    assert top() == [("2026-01-05", 1, "cow", 2), ("2026-01-05", 2, "sun", 1), ("2026-01-06", 1, "moon", 1)]
    land("three.txt", "2026-01-05", "moon the moon")
    assert top() == [("2026-01-05", 1, "moon", 3), ("2026-01-05", 2, "cow", 2), ("2026-01-06", 1, "moon", 1)]
