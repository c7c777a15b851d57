"""Cell tables: load, scan, get, overwrite, a sparse row, rejected puts, drop and re-create."""

from __future__ import annotations

import pytest

from tallyloom.operators.cells import CellStore

PLANTS = [
    ("p1", "fern", "shade", "north bed", "12"),
    ("p2", "sage", "sun", "herb wall", "7"),
    ("p3", "iris", "damp", "pond edge", "31"),
]


def _cells(spark, rows, version=1):
    out = []
    for key, species, needs, place, height in rows:
        out += [
            (key, "kind", "species", species, version),
            (key, "kind", "needs", needs, version),
            (key, "site", "place", place, version),
            (key, "site", "height", height, version),
        ]
    return spark.createDataFrame(out, "row_key string, family string, qualifier string, value string, version long")


@pytest.fixture
def store(spark):
    s = CellStore(spark)
    s.create_table("plants", ["kind", "site"])
    rejected = s.put("plants", _cells(spark, PLANTS))
    assert rejected.count() == 0
    return s


def test_scan_one_column_in_key_order(store):
    rows = store.scan("plants", ["kind:species"]).orderBy("row_key").collect()
    assert [(r["row_key"], r["value"]) for r in rows] == [("p1", "fern"), ("p2", "sage"), ("p3", "iris")]


def test_full_scan(store):
    assert store.current("plants").count() == 12


def test_get(spark):
    s = CellStore(spark)
    s.create_table("books", ["kind", "site"])
    cells = spark.createDataFrame(
        [
            ("b7", "kind", "title", "Tide tables", 1),
            ("b7", "kind", "shelf", "K3", 1),
            ("b7", "site", "branch", "harbour", 1),
            ("b7", "site", "copies", "4", 1),
        ],
        "row_key string, family string, qualifier string, value string, version long",
    )
    s.put("books", cells)
    got = s.get("books", ["b7", "none"], {"title": "kind:title", "shelf": "kind:shelf"}).collect()
    assert [(r["row_key"], r["title"], r["shelf"]) for r in got] == [("b7", "Tide tables", "K3")]


def test_newest_version_wins_and_ties_go_to_greatest_value(spark, store):
    later = spark.createDataFrame(
        [("p2", "site", "height", "60", 2), ("p3", "site", "height", "10", 5), ("p3", "site", "height", "9", 5)],
        "row_key string, family string, qualifier string, value string, version long",
    )
    store.put("plants", later)
    cur = {(r["row_key"], r["qualifier"]): r["value"] for r in store.current("plants").collect()}
    assert cur[("p2", "height")] == "60"
    assert cur[("p3", "height")] == "9"  # code-point order: '9' > '10'
    assert len(cur) == 12


def test_sparse_row(spark, store):
    store.put(
        "plants",
        spark.createDataFrame(
            [("p10", "kind", "needs", "wind", 3)],
            "row_key string, family string, qualifier string, value string, version long",
        ),
    )
    keys = [r["row_key"] for r in store.current("plants").select("row_key").distinct().orderBy("row_key").collect()]
    assert keys == ["p1", "p10", "p2", "p3"]
    assert "p10" not in {r["row_key"] for r in store.scan("plants", ["kind:species"]).collect()}
    got = store.get("plants", ["p10"], {"species": "kind:species", "needs": "kind:needs"}).collect()
    assert [(r["species"], r["needs"]) for r in got] == [(None, "wind")]


def test_undeclared_family_writes_nothing(spark, store):
    bad = spark.createDataFrame(
        [(7, "p1", "misc", "x", "y", 9), (8, "p1", "kind", "species", None, 9), (9, "p1", "kind", "species", "z", None)],
        "put_id long, row_key string, family string, qualifier string, value string, version long",
    )
    rejected = sorted((r["put_id"], r["reason"]) for r in store.put("plants", bad).collect())
    assert rejected == [(7, "undeclared family"), (8, "no value"), (9, "no version")]
    assert store.current("plants").count() == 12
    assert store.puts("plants").count() == 12


def test_list_drop_and_recreate(spark, store):
    store.create_table("other", ["f"])
    assert [r["name"] for r in store.list_tables().collect()] == ["other", "plants"]
    spark.range(1).createOrReplaceTempView("not_a_cell_table")
    store.drop_table("plants")
    assert store.table_names() == ["other"]
    with pytest.raises(Exception):
        store.current("plants").count()
    store.create_table("plants", ["kind", "site"])
    assert store.current("plants").count() == 0


def test_compaction_keeps_the_newest_versions_and_changes_no_read(spark):
    store = CellStore(spark)
    store.create_table("visits", ["seen"])
    puts = [("a", v, f"v{v}") for v in (5, 1, 4, 2)] + [("a", 4, "v4x"), ("b", 7, "only")]
    cells = spark.createDataFrame(puts, "row_key string, version long, value string")
    store.put("visits", cells.selectExpr("*", "'seen' AS family", "'last' AS qualifier"))
    before = sorted(store.current("visits").collect())
    for _ in range(2):
        store.compact("visits", versions=2)
        left = store.puts("visits").select("row_key", "version", "value").collect()
        assert sorted(map(tuple, left)) == [("a", 4, "v4x"), ("a", 5, "v5"), ("b", 7, "only")]
        assert sorted(store.current("visits").collect()) == before
        assert store.table_names() == ["visits"]


def test_a_failed_compaction_keeps_the_table(spark, monkeypatch):
    store = CellStore(spark)
    store.create_table("visits", ["seen"])
    cell = spark.createDataFrame([("a", 1, "x", "seen", "last")], "row_key string, version long, value string, family string, qualifier string")
    store.put("visits", cell)
    rename = store._rename

    def broken(name, new):
        if new == "visits" and "__next_" in name:
            raise OSError("made up for the test")
        rename(name, new)

    monkeypatch.setattr(store, "_rename", broken)
    with pytest.raises(OSError):
        store.compact("visits")
    assert store.current("visits").count() == 1


def test_deletes_hide_older_puts_whenever_they_arrive(spark):
    store = CellStore(spark)
    store.create_table("plants", ["kind", "site"])
    put_schema = "row_key string, family string, qualifier string, value string, version long"
    mark_schema = "row_key string, family string, qualifier string, version long"

    def put(*cells):
        store.put("plants", spark.createDataFrame(cells, put_schema))

    def delete(*marks):
        store.delete("plants", spark.createDataFrame(marks, mark_schema))

    def seen():
        return {(r.row_key, f"{r.family}:{r.qualifier}"): (r.value, r.version) for r in store.current("plants").collect()}

    put(("a", "kind", "x", "old", 1), ("a", "kind", "y", "old", 1), ("a", "site", "z", "old", 5), ("b", "kind", "x", "b", 2), ("c", "site", "z", "c", 3))
    delete(("a", "kind", "x", 1), ("b", "kind", None, 2), ("c", None, None, 9), ("a", "other", None, 99), (None, None, None, 99), ("a", None, None, None))
    expected = {("a", "kind:y"): ("old", 1), ("a", "site:z"): ("old", 5)}
    assert seen() == expected
    assert store.get("plants", ["a", "b"], {"x": "kind:x", "y": "kind:y"}).collect() == [("a", None, "old")]
    assert store.scan("plants", ["kind:x"]).count() == 0
    for _ in range(2):
        store.compact("plants", versions=1)
        assert seen() == expected
        assert store.puts("plants").count() == 2
    put(("a", "kind", "x", "late but older", 1), ("a", "kind", "x", "new", 2), ("c", "kind", "q", "late but older", 8))
    assert seen() == expected | {("a", "kind:x"): ("new", 2)}
    delete(("a", "kind", "x", 1))  # given twice
    assert seen() == expected | {("a", "kind:x"): ("new", 2)}


def test_all_tables_are_loaded_from_one_scan(spark, small_dir, monkeypatch):
    from tallyloom.plans import cells

    scans = []
    read = cells.read_table
    monkeypatch.setattr(cells, "read_table", lambda spark, data_dir, name, **options: scans.append(name) or read(spark, data_dir, name, **options))
    loads = []
    put = CellStore.put
    monkeypatch.setattr(CellStore, "put", lambda store, name, rows: loads.append(rows) or put(store, name, rows))
    cells.load_store(spark, small_dir)
    assert scans.count("cell_puts") == 1 and len(loads) == 3
    for rows in loads:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "cell_puts.parquet" not in plan and "PartitionFilters: [isnotnull(table_name" in plan


def test_a_compaction_cut_short_is_finished_on_opening(spark):
    store = CellStore(spark)
    for name in ("visits", "visits__next_0123abcd", "stays", "done", "done__old_0123abcd"):
        store.create_table(name, ["seen"])
        store.put(name, spark.createDataFrame([(name, 1, name, "seen", "last")], "row_key string, version long, value string, family string, qualifier string"))
    store._rename("visits", "visits__old_0123abcd")
    store._rename("stays", "stays__old_89abcdef")  # its new table is missing
    assert store.table_names() == ["done"]
    again = CellStore(spark, store.database)
    assert again.table_names() == ["done", "stays", "visits"]
    assert [again.current(n).first()["value"] for n in again.table_names()] == ["done", "stays", "visits__next_0123abcd"]


def test_a_side_of_long_texts_is_not_small(spark):
    from tallyloom.operators.joins import is_small

    rows = spark.range(10).selectExpr("repeat('x', 1000) AS text", "id")
    assert is_small(rows) and not is_small(rows, limit=9) and not is_small(rows, most_bytes=9000)
    assert is_small(rows.limit(0))
