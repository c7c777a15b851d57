"""A table of a stream's results so far, cut into parts of which a micro-batch rewrites only some.

Parts are days or hash buckets. A batch writes the new rows of the parts it changes below its
own id, and a small list says which batch holds the newest rows of each part. So the cost of a
batch depends on what it touches and not on the length of the stream, and a replayed batch finds
the same rows to start from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.streaming.sinks import _file, newest_batch, write_batch


class PartTable:
    """``schema`` without the column ``part``, a text of letters, digits and hyphens."""

    PLACES = "part string, written_by bigint"

    def __init__(self, path: str, schema: str):
        self.rows_path, self.places_path, self.schema = f"{path}/rows", f"{path}/places", schema
        self._replaced: list[tuple[int, str]] = []
        self._written: set[int] = set()

    def places(self, spark: SparkSession, before: int | None = None) -> dict[str, int]:
        """The batch that wrote the newest rows of each part; one entry per part."""
        return {r["part"]: r["written_by"] for r in newest_batch(spark, self.places_path, self.PLACES, before).collect()}

    def _folder(self, part: str, batch_id: int) -> str:
        return f"{self.rows_path}/batch_id={batch_id}/part={part}"

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """Newest rows of the given parts, or of all, as batches older than ``before`` left them."""
        places = self.places(spark, before)
        wanted = places if parts is None else sorted(set(parts) & places.keys())
        schema = f"{self.schema}, part string"
        if not wanted:
            return spark.createDataFrame([], schema)
        found = spark.read.schema(schema).option("basePath", self.rows_path).parquet(*[self._folder(p, places[p]) for p in wanted])
        return found.drop("batch_id")

    def replace(self, rows: DataFrame, parts: Iterable[str], batch_id: int) -> None:
        """Put ``rows`` (with their ``part``) in the place of everything that ``parts`` held."""
        spark = rows.sparkSession
        write_batch(rows.repartition("part"), self.rows_path, batch_id, by=("part",))
        folder, fs = _file(spark, f"{self.rows_path}/batch_id={batch_id}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        old = self.places(spark, batch_id)
        kept = {part: at for part, at in old.items() if part not in set(parts)}
        new = kept | {name.removeprefix("part="): batch_id for name in names if name.startswith("part=")}
        write_batch(spark.createDataFrame(sorted(new.items()), self.PLACES).coalesce(1), self.places_path, batch_id)
        self._forget(spark, batch_id)
        self._written.add(batch_id)
        self._replaced += [(batch_id, self._folder(p, at)) for p, at in old.items() if new.get(p) != at and at in self._written]

    def _forget(self, spark: SparkSession, batch_id: int) -> None:
        """Remove rows that this object wrote and that were replaced in an earlier batch: no replay reads them."""
        for _, path in [x for x in self._replaced if x[0] < batch_id]:
            folder, fs = _file(spark, path)
            fs.delete(folder, True)
        self._replaced = [x for x in self._replaced if x[0] >= batch_id]


def day_part(day: str = "day"):
    """The part of a date."""
    return F.date_format(day, "yyyy-MM-dd")
