"""Wide-column jobs: load puts into cell tables, then list, get, scan, view and drop.

Every job creates its tables in a fresh store (a catalog database whose files live
below the shared scratch folder), so runs never see each other's cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.cells import CellStore, column_name, resolve_current, to_cells
from tallyloom.operators.joins import small_side_join
from tallyloom.operators.positions import number_rows
from tallyloom.operators.timeline import in_force
from tallyloom.session import materialize, new_work_dir
from tallyloom.sources.sinks import write_quarantine
from tallyloom.sources.tables import read_table

CUSTOMER_COLUMNS = {
    "c_name": ("profile", "name"),
    "c_nationkey": ("profile", "nation"),
    "c_mktsegment": ("account", "segment"),
}
CUSTOMER_KEYS = ("1", "2", "3", "5", "8", "13", "21", "34", "55", "89", "999999999")
STAFF_KEYS = ("user#0000000", "user#0000001", "user#0000002", "nobody")


def classify_puts(puts: DataFrame, declared: DataFrame) -> DataFrame:
    """Every put with its rejection reason (null when valid).

    ``unknown table`` when the table has no declared family, else ``undeclared family``
    when the family is not declared for it (exact compare), else ``no value``.
    """
    tables = declared.select("table_name").distinct().withColumn("__table_known", F.lit(True))
    families = declared.select("table_name", "family").distinct().withColumn("__family_known", F.lit(True))
    joined = small_side_join(puts, tables, "table_name", "left")
    joined = small_side_join(joined, families, ["table_name", "family"], "left")
    reason = (
        F.when(F.col("__table_known").isNull(), F.lit("unknown table"))
        .when(F.col("__family_known").isNull(), F.lit("undeclared family"))
        .when(F.col("value").isNull(), F.lit("no value"))
    )
    return joined.withColumn("reason", reason).drop("__table_known", "__family_known")


def declared_families(cell_tables: DataFrame) -> dict[str, list[str]]:
    """``{table: [families]}`` from the declaration table (catalog metadata, brought to the driver)."""
    out: dict[str, list[str]] = {}
    for r in cell_tables.select("table_name", "family").distinct().collect():
        out.setdefault(r["table_name"], []).append(r["family"])
    return {k: sorted(v) for k, v in out.items()}


def load_store(
    spark: SparkSession, data_dir: str, only: Sequence[str] | None = None
) -> tuple[CellStore, dict[str, list[str]]]:
    """Create every declared table (or those in ``only``) and put all its valid puts.

    :func:`cells_put_validation` lists the puts that are left out.
    """
    declared = declared_families(read_table(spark, data_dir, "cell_tables"))
    store = CellStore(spark)
    names = [name for name in sorted(declared) if only is None or name in only]
    puts = read_table(spark, data_dir, "cell_puts", spread_rows=True).where(F.col("table_name").isin(names))
    if len(names) > 1:  # dealt out by table in one pass, so that each load reads its own part alone
        puts = materialize(puts, "puts-by-table", by=("table_name",))
    for name in names:
        store.create_table(name, declared[name])
        store.put(name, puts.where(F.col("table_name") == name))
    return store, declared


def deleted_and_read(store: CellStore, marks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Delete what ``marks`` (table_name, row_key, family, qualifier, version) cover, compact, and scan what is left."""
    for name in names:
        store.delete(name, marks.where(F.col("table_name") == name))
        store.compact(name, versions=1)
    return full_scan(store, names)


def cells_put_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid puts with their reason; written to a quarantine table, never to a cell table."""
    classified = classify_puts(read_table(spark, data_dir, "cell_puts", spread_rows=True), read_table(spark, data_dir, "cell_tables"))
    rejected = classified.where(F.col("reason").isNotNull()).select("put_id", "reason")
    path = new_work_dir(spark, "rejected-puts")
    write_quarantine(rejected, path)
    return spark.read.parquet(path)


def full_scan(store: CellStore, names: Sequence[str]) -> DataFrame:
    """Every current cell of the named tables."""
    parts = [store.current(n).select(F.lit(n).alias("table_name"), "*") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cells_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current cell of every table after all puts."""
    store, declared = load_store(spark, data_dir)
    return full_scan(store, sorted(declared)).select(
        "table_name", "row_key", "family", "qualifier", "value", "version"
    )


def cells_load_and_scan(
    spark: SparkSession, data_dir: str, table: str = "heroes", family: str = "personal", qualifier: str = "hero"
) -> DataFrame:
    """One column of one table in row-key order: ``seq, row_key, value`` (seq from 1)."""
    store, _ = load_store(spark, data_dir, only=[table])
    scanned = store.scan(table, [f"{family}:{qualifier}"]).select("row_key", "value")
    numbered, _ = number_rows(scanned, ["row_key"], position="seq")
    return numbered.select((F.col("seq") + 1).alias("seq"), "row_key", "value")


def cells_load_and_get(
    spark: SparkSession,
    data_dir: str,
    table: str = "staff",
    keys: Sequence[str] = STAFF_KEYS,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Create, list, load, then get named cells of chosen row keys: ``row_key, name, city``."""
    store, _ = load_store(spark, data_dir, only=[table])
    if table not in store.table_names():
        raise RuntimeError(f"table {table} was not created")
    return store.get(table, list(keys), columns or {"name": "personal:name", "city": "personal:city"})


def cells_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The created tables with their sorted families: ``name, families``."""
    declared = declared_families(read_table(spark, data_dir, "cell_tables"))
    store = CellStore(spark)
    for name, fams in sorted(declared.items()):
        store.create_table(name, fams)
    return store.list_tables()


def cells_drop_table(spark: SparkSession, data_dir: str, table: str = "profiles") -> DataFrame:
    """Drop one loaded table; the others keep all their current cells: ``name, cells``."""
    store, declared = load_store(spark, data_dir)
    store.drop_table(table)
    remaining = store.table_names()
    counts = [store.current(n).agg(F.count(F.lit(1)).alias("cells")).select(F.lit(n).alias("name"), "cells") for n in remaining]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cells_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (table, row key) with its current cells as a map."""
    store, declared = load_store(spark, data_dir)
    parts = [store.row_view(n).select(F.lit(n).alias("table_name"), "row_key", "cells") for n in sorted(declared)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cells_compaction(spark: SparkSession, data_dir: str, versions: int = 3) -> DataFrame:
    """The cells left after every table was cut to the newest ``versions`` of each cell, with their age."""
    store, declared = load_store(spark, data_dir)
    for name in sorted(declared):
        store.compact(name, versions)
    parts = [store.versions(n).select(F.lit(n).alias("table_name"), "*") for n in sorted(declared)]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "row_key", "family", "qualifier", "version", "value", "age"
    )


def cells_joint_history(
    spark: SparkSession, data_dir: str, table: str = "staff", columns: dict[str, str] | None = None
) -> DataFrame:
    """Which values two cells of a row held together, and when: ``row_key, from_version, to_version, ...``.

    A value holds until the cell's next version, the newest without end. Every version of either
    cell starts a period, so periods that overlap are found in one pass along the versions of a row,
    without pairing them. A row written very often is handled one day of versions at a time.
    """
    columns = columns or {"city": "personal:city", "designation": "professional:designation"}
    store, _ = load_store(spark, data_dir, only=[table])
    wanted = store.puts(table).where(column_name().isin(list(columns.values())))
    picks = [F.max(F.when(column_name() == cell, F.col("value"))).alias(out) for out, cell in columns.items()]
    changes = wanted.groupBy("row_key", "version").agg(*picks)
    periods = in_force(changes, ["row_key"], "version", list(columns), F.floor(F.col("version") / 86_400_000), until="to_version")
    known = periods.where(" AND ".join(f"{out} IS NOT NULL" for out in columns))
    return known.select("row_key", F.col("version").alias("from_version"), "to_version", *columns)


def customer_cells(customer: DataFrame) -> DataFrame:
    return to_cells(customer, "c_custkey", CUSTOMER_COLUMNS, version=0)


def records_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records as cells in families profile and account, put into a new table."""
    store = CellStore(spark)
    store.create_table("customers", ["profile", "account"])
    store.put("customers", customer_cells(read_table(spark, data_dir, "customer", spread_rows=True)))
    return store.current("customers").select("row_key", "family", "qualifier", "value", "version")


def customer_cells_get(spark: SparkSession, data_dir: str, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """Named cells of chosen customers: ``row_key, name, nation, segment``."""
    store = CellStore(spark)
    store.create_table("customers", ["profile", "account"])
    store.put("customers", customer_cells(read_table(spark, data_dir, "customer", spread_rows=True)))
    picks = {"name": "profile:name", "nation": "profile:nation", "segment": "account:segment"}
    return store.get("customers", list(keys), picks)


def event_cells_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event type and properties per user, as cells overwritten by event id."""
    events = read_table(spark, data_dir, "events", spread_rows=True).where(F.col("user_id").isNotNull())
    cells = to_cells(
        events,
        "user_id",
        {"event_type": ("activity", "event_type"), "props": ("activity", "props")},
        version=F.col("event_id"),
    )
    return resolve_current(cells, ("row_key", "qualifier")).select("row_key", "qualifier", "value", "version")


# --- the same results in DuckDB SQL (tables registered as views) ---------------

VALID_PUTS = """
SELECT p.* FROM cell_puts p JOIN (SELECT DISTINCT table_name, family FROM cell_tables) d
  ON p.table_name = d.table_name AND p.family = d.family
WHERE p.value IS NOT NULL
"""

_CURRENT = f"""
SELECT table_name, row_key, family, qualifier,
       max_by(value, (version, value)) AS value, max(version) AS version
FROM ({VALID_PUTS}) GROUP BY table_name, row_key, family, qualifier
"""

CELLS_PUT_VALIDATION_SQL = """
SELECT put_id,
       CASE WHEN table_name NOT IN (SELECT table_name FROM cell_tables) THEN 'unknown table'
            WHEN (table_name, family) NOT IN (SELECT (table_name, family) FROM cell_tables) THEN 'undeclared family'
            ELSE 'no value' END AS reason
FROM cell_puts
WHERE table_name NOT IN (SELECT table_name FROM cell_tables)
   OR (table_name, family) NOT IN (SELECT (table_name, family) FROM cell_tables)
   OR value IS NULL
"""

CELLS_FULL_SCAN_SQL = _CURRENT

CELLS_LOAD_AND_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key)::BIGINT AS seq, row_key, value
FROM ({_CURRENT}) WHERE table_name = 'heroes' AND family = 'personal' AND qualifier = 'hero'
"""

CELLS_LOAD_AND_GET_SQL = f"""
SELECT row_key,
       max(CASE WHEN family = 'personal' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'personal' AND qualifier = 'city' THEN value END) AS city
FROM ({_CURRENT})
WHERE table_name = 'staff' AND row_key IN ('user#0000000', 'user#0000001', 'user#0000002', 'nobody')
GROUP BY row_key
"""

CELLS_LIST_TABLES_SQL = """
SELECT table_name AS name, list_sort(list(DISTINCT family)) AS families FROM cell_tables GROUP BY table_name
"""

CELLS_DROP_TABLE_SQL = f"""
SELECT t.name, count(c.row_key)::BIGINT AS cells
FROM (SELECT DISTINCT table_name AS name FROM cell_tables WHERE table_name <> 'profiles') t
LEFT JOIN ({_CURRENT}) c ON c.table_name = t.name GROUP BY t.name
"""

CELLS_ROW_VIEW_SQL = f"""
SELECT table_name, row_key, map_from_entries(list((family || ':' || qualifier, value))) AS cells
FROM ({_CURRENT}) GROUP BY table_name, row_key
"""

_CUSTOMER_CELLS = """
SELECT c_custkey::VARCHAR AS row_key, 'profile' AS family, 'name' AS qualifier, c_name AS value, 0::BIGINT AS version
FROM customer WHERE c_name IS NOT NULL AND c_custkey IS NOT NULL
UNION ALL SELECT c_custkey::VARCHAR, 'profile', 'nation', c_nationkey::VARCHAR, 0 FROM customer
WHERE c_nationkey IS NOT NULL AND c_custkey IS NOT NULL
UNION ALL SELECT c_custkey::VARCHAR, 'account', 'segment', c_mktsegment, 0 FROM customer
WHERE c_mktsegment IS NOT NULL AND c_custkey IS NOT NULL
"""

RECORDS_TO_CELLS_SQL = _CUSTOMER_CELLS

CUSTOMER_CELLS_GET_SQL = f"""
SELECT row_key,
       max(CASE WHEN family = 'profile' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'profile' AND qualifier = 'nation' THEN value END) AS nation,
       max(CASE WHEN family = 'account' AND qualifier = 'segment' THEN value END) AS segment
FROM ({_CUSTOMER_CELLS})
WHERE row_key IN ('1', '2', '3', '5', '8', '13', '21', '34', '55', '89', '999999999')
GROUP BY row_key
"""

EVENT_CELLS_CURRENT_SQL = """
WITH c AS (
  SELECT user_id::VARCHAR AS row_key, 'event_type' AS qualifier, event_type AS value, event_id AS version
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  UNION ALL
  SELECT user_id::VARCHAR, 'props', props, event_id FROM events WHERE user_id IS NOT NULL AND props IS NOT NULL)
SELECT row_key, qualifier, max_by(value, (version, value)) AS value, max(version) AS version
FROM c GROUP BY row_key, qualifier
"""

CELLS_COMPACTION_SQL = f"""
WITH v AS (SELECT table_name, row_key, family, qualifier, version, max(value) AS value FROM ({VALID_PUTS}) GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC))::INT AS age
FROM v QUALIFY age <= 3
"""

CELLS_JOINT_HISTORY_SQL = f"""
WITH v AS (SELECT row_key, qualifier, version, max(value) AS value FROM ({VALID_PUTS})
           WHERE table_name = 'staff' AND (family, qualifier) IN (('personal', 'city'), ('professional', 'designation')) GROUP BY ALL),
p AS (SELECT *, lead(version) OVER (PARTITION BY row_key, qualifier ORDER BY version) AS until FROM v)
SELECT c.row_key, greatest(c.version, d.version) AS from_version, least(c.until, d.until) AS to_version,
       c.value AS city, d.value AS designation
FROM p c JOIN p d ON c.row_key = d.row_key AND c.qualifier = 'city' AND d.qualifier = 'designation'
 AND (d.until IS NULL OR c.version < d.until) AND (c.until IS NULL OR d.version < c.until)
"""
