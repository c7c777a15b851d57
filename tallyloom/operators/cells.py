"""Wide-column cell tables on the Spark catalog.

A cell table holds one row per put: ``row_key, qualifier, value, version, put_id`` and
the partition column ``family``. Families are fixed when the table is created (kept in
the table properties); qualifiers appear with the puts. Puts only ever append; the
current value of a cell ``(row_key, family, qualifier)`` is resolved on read as the put
with the greatest version, and among equal versions the greatest value (code-point
order). A delete is a row without a value beside the puts: it hides what it covers up to its own
version, whenever it arrives. Reads that name columns prune partitions by family; reads by row key push the
key filter into the Parquet scan below the resolution.

This is an analytical layout for bulk loads and scans, not a row store: it assumes one
writer per table and gives no per-row atomicity.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import small_side_join
from tallyloom.session import new_work_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
FAMILIES_PROPERTY = "cells.families"
DELETES_PROPERTY = "cells.deletes"
#: Tables of a compaction that is under way or was cut short.
_SWAPPED = re.compile(r"^(.+)__(next|old)_[0-9a-f]{8}$")


def to_cells(
    records: DataFrame,
    key: str,
    columns: dict[str, tuple[str, str]],
    version: Column | int = 0,
) -> DataFrame:
    """Turn records into cells: ``row_key, family, qualifier, value, version``.

    ``columns`` maps a record column to its ``(family, qualifier)``. Values are cast to
    text; a null field gives no cell. One generator, no shuffle.
    """
    ver = version if isinstance(version, Column) else F.lit(version)
    items = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(c).cast("string").alias("value"))
            for c, (fam, qual) in columns.items()
        ]
    )
    cells = records.select(
        F.col(key).cast("string").alias("row_key"), ver.cast("bigint").alias("version"), F.inline(items)
    )
    return cells.where(F.col("value").isNotNull() & F.col("row_key").isNotNull()).select(
        "row_key", "family", "qualifier", "value", "version"
    )


def resolve_current(cells: DataFrame, key: Sequence[str] = ("row_key", "family", "qualifier")) -> DataFrame:
    """The current cell per ``key``: greatest version, then greatest value.

    ``max`` over the struct ``(version, value)`` is combined inside each task before the
    exchange, so a row key written many times moves as one row per task.
    """
    newest = F.max(F.struct("version", "value")).alias("__newest")
    return cells.groupBy(*key).agg(newest).select(
        *key, F.col("__newest.value").alias("value"), F.col("__newest.version").alias("version")
    )


def column_name(family: Column | str = "family", qualifier: Column | str = "qualifier") -> Column:
    fam = F.col(family) if isinstance(family, str) else family
    qual = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return F.concat(fam, F.lit(":"), qual)


class CellStore:
    """Cell tables in one catalog database whose files live below the shared scratch folder."""

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None):
        self.spark = spark
        self.database = database or f"cells_{uuid.uuid4().hex[:12]}"
        if not _NAME.match(self.database):
            raise ValueError(f"bad database name {self.database!r}")
        where = location or new_work_dir(spark, self.database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{where}'")
        self._finish_compactions()

    def _qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.database}`.`{name}`"

    # --- definition -----------------------------------------------------------------

    def create_table(self, name: str, families: Iterable[str]) -> None:
        fams = sorted(set(families))
        if not fams:
            raise ValueError("a cell table needs at least one family")
        props = json.dumps(fams).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} (row_key STRING, qualifier STRING, value STRING, "
            f"version BIGINT, put_id BIGINT, family STRING) USING parquet PARTITIONED BY (family) "
            f"TBLPROPERTIES ('{FAMILIES_PROPERTY}' = '{props}')"
        )

    def families(self, name: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)} ('{FAMILIES_PROPERTY}')").collect()
        return json.loads(rows[0]["value"])

    def _stored_tables(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.database)
        return sorted(t.name for t in tables if not t.isTemporary and t.tableType != "VIEW")

    def table_names(self) -> list[str]:
        return [name for name in self._stored_tables() if not _SWAPPED.match(name)]

    def _finish_compactions(self) -> None:
        """Give a table its name back if a compaction was cut short between its two renames."""
        stored = self._stored_tables()
        for old in stored:
            found = _SWAPPED.match(old)
            if found and found[2] == "old" and found[1] not in stored:
                fresh = old.replace("__old_", "__next_")
                self._rename(fresh if fresh in stored else old, found[1])

    def list_tables(self) -> DataFrame:
        """``name, families`` of every cell table in the store (temporary views excluded)."""
        rows = [(n, self.families(n)) for n in self.table_names()]
        return self.spark.createDataFrame(rows, "name string, families array<string>")

    def drop_table(self, name: str) -> None:
        """Remove the table from the catalog; Spark deletes the managed files with it."""
        self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    # --- writes ---------------------------------------------------------------------

    def put(self, name: str, cells: DataFrame) -> DataFrame:
        """Append the valid cells; return the rejected ones (``put_id, reason``), written nowhere.

        ``cells`` has ``row_key, family, qualifier, value, version`` and optionally
        ``put_id``. A cell is rejected when its family is not declared for the table, or
        it has no value or no version; nothing of a rejected cell is written.
        """
        declared = self.families(name)
        if "put_id" not in cells.columns:
            cells = cells.withColumn("put_id", F.lit(None).cast("bigint"))
        reason = (
            F.when(~F.col("family").isin(declared), F.lit("undeclared family"))
            .when(F.col("value").isNull(), F.lit("no value"))
            .when(F.col("version").isNull(), F.lit("no version"))
        )
        checked = cells.withColumn("__reason", reason)
        valid = checked.where(F.col("__reason").isNull()).select(
            F.col("row_key").cast("string"),
            F.col("qualifier").cast("string"),
            F.col("value").cast("string"),
            F.col("version").cast("bigint"),
            F.col("put_id").cast("bigint"),
            F.col("family").cast("string"),
        )
        # Rows sorted by key inside each file give row groups narrow key ranges, so the
        # Parquet statistics skip most of them on a lookup by row key.
        valid.sortWithinPartitions("family", "row_key", "qualifier").write.insertInto(self._qualified(name))
        return checked.where(F.col("__reason").isNotNull()).select("put_id", F.col("__reason").alias("reason"))

    def delete(self, name: str, marks: DataFrame) -> None:
        """Hide older puts: ``marks`` has ``row_key, family, qualifier, version``.

        Without a ``qualifier`` a mark covers the whole family in its row, without a ``family`` the whole row.
        It hides every put that it covers and whose version is not greater, also one that
        arrives later. Marks without a row key or version, or of an undeclared family, do nothing.
        """
        families = F.array(*map(F.lit, self.families(name)))
        whole_row = F.col("family").isNull()
        covered = F.when(whole_row, families).otherwise(F.array_intersect(F.array("family"), families))
        rows = marks.where("row_key IS NOT NULL AND version IS NOT NULL").select(
            F.col("row_key").cast("string"),
            F.when(~whole_row, F.col("qualifier").cast("string")).alias("qualifier"),
            F.lit(None).cast("string").alias("value"),
            F.col("version").cast("bigint"),
            F.lit(None).cast("bigint").alias("put_id"),
            F.explode(covered).alias("family"),
        )
        self._note_deletes(name)
        rows.sortWithinPartitions("family", "row_key", "qualifier").write.insertInto(self._qualified(name))

    def _note_deletes(self, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._qualified(name)} SET TBLPROPERTIES ('{DELETES_PROPERTY}' = 'true')")

    def _has_deletes(self, name: str) -> bool:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)} ('{DELETES_PROPERTY}')").collect()
        return rows[0]["value"] == "true"

    def _marks(self, name: str) -> DataFrame:
        """The newest delete per row, family and qualifier (null: the whole family)."""
        marks = self.spark.table(self._qualified(name)).where("value IS NULL")
        return marks.groupBy("row_key", "family", "qualifier").agg(F.max("version").alias("version"))

    def compact(self, name: str, versions: int = 3) -> None:
        """Replace the stored puts by the newest ``versions`` distinct versions of every cell in sight.

        Hidden puts go; the newest delete of each cell and family stays, for puts that arrive later.
        Of puts that share a version the greatest value stays, as on reads. The kept rows are
        written to a table of their own, which then takes over the name; if that fails, the
        table gets its old puts back.
        """
        if versions < 1:
            raise ValueError("versions must be at least 1")
        mark = uuid.uuid4().hex[:8]
        fresh, replaced = f"{name}__next_{mark}", f"{name}__old_{mark}"
        self.create_table(fresh, self.families(name))
        columns = self.puts(name).columns
        kept = self.versions(name).where(F.col("age") <= versions).select(*columns)
        if self._has_deletes(name):
            self._note_deletes(fresh)
            kept = kept.unionByName(self._marks(name), allowMissingColumns=True).select(*columns)
        try:
            kept.sortWithinPartitions("family", "row_key", "qualifier").write.insertInto(self._qualified(fresh))
        except BaseException:
            self.drop_table(fresh)
            raise
        self._rename(name, replaced)
        try:
            self._rename(fresh, name)
        except BaseException:
            self._rename(replaced, name)
            raise
        self.drop_table(replaced)

    def _rename(self, name: str, new: str) -> None:
        """Rename a table; its partitions are looked up anew, since their files move with it."""
        self.spark.sql(f"ALTER TABLE {self._qualified(name)} RENAME TO {self._qualified(new)}")
        self.spark.catalog.refreshTable(f"{self.database}.{new}")

    # --- reads ----------------------------------------------------------------------

    def puts(self, name: str) -> DataFrame:
        """Stored puts that no delete hides."""
        stored = self.spark.table(self._qualified(name))
        if not self._has_deletes(name):
            return stored
        marks, columns = self._marks(name), stored.columns
        cells = marks.where("qualifier IS NOT NULL").withColumnRenamed("version", "__cell")
        families = marks.where("qualifier IS NULL").select("row_key", "family", F.col("version").alias("__family"))
        joined = stored.where("value IS NOT NULL").join(cells, ["row_key", "family", "qualifier"], "left").join(families, ["row_key", "family"], "left")
        # greatest() skips nulls, and without any mark the comparison is null.
        return joined.where(F.coalesce(F.col("version") > F.greatest("__cell", "__family"), F.lit(True))).select(*columns)

    def versions(self, name: str) -> DataFrame:
        """Every stored version of every cell with its ``age``: 1 for the newest, then 2, and so on."""
        cell = ["row_key", "family", "qualifier"]
        best = F.max(F.struct("value", "put_id")).alias("__best")
        by_version = self.puts(name).groupBy(*cell, "version").agg(best).select(*cell, "version", "__best.*")
        newest_first = Window.partitionBy(*cell).orderBy(F.col("version").desc())
        return by_version.withColumn("age", F.row_number().over(newest_first).cast("int"))

    def current(
        self, name: str, columns: Sequence[str] | None = None, keys: Sequence[str] | DataFrame | None = None
    ) -> DataFrame:
        """Current cells ``row_key, family, qualifier, value, version``, optionally only some
        columns (``family:qualifier``) and some row keys (a list, or a DataFrame of ``row_key``)."""
        t = self.puts(name)
        if columns is not None:
            fams = sorted({c.split(":", 1)[0] for c in columns})
            t = t.where(F.col("family").isin(fams) & column_name().isin(list(columns)))
        if keys is not None:
            if isinstance(keys, DataFrame):
                t = small_side_join(t, keys.select("row_key").distinct(), "row_key", "left_semi")
            else:
                t = t.where(F.col("row_key").isin(list(keys)))
        return resolve_current(t)

    def get(self, name: str, keys: Sequence[str] | DataFrame, columns: dict[str, str]) -> DataFrame:
        """One row per requested key that has any current cell: ``row_key`` plus one column per
        requested cell (``{output column: 'family:qualifier'}``), null when the cell is missing."""
        cur = self.current(name, keys=keys)
        picks = [F.max(F.when(column_name() == cell, F.col("value"))).alias(out) for out, cell in columns.items()]
        return cur.groupBy("row_key").agg(*picks)

    def scan(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Current cells of the named columns; rows with none of them do not appear."""
        return self.current(name, columns=columns)

    def row_view(self, name: str) -> DataFrame:
        """``row_key, cells``: every current cell of a row as a map ``family:qualifier -> value``.

        A row's map holds one entry per column the row has, so its size is bounded by the
        table's width, not by how often the row was written.
        """
        cur = self.current(name)
        entries = F.collect_list(F.struct(column_name().alias("k"), F.col("value").alias("v")))
        return cur.groupBy("row_key").agg(F.map_from_entries(entries).alias("cells"))
