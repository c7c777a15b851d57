"""Idempotent micro-batch sinks.

Each micro-batch writes into its own ``batch_id=N`` folder exactly once: a replayed
batch (same input after a failure) finds the finished folder and leaves it as it is, so
a replay leaves the published tables unchanged. Reads resolve the newest row per key.

Batch ids start again at 0 with a new checkpoint, so a folder belongs to the streaming
query that first wrote to it, and any other query is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ranking import top_n, top_n_per_group


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _file(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, folder: str) -> bool:
    """True when a write into ``folder`` finished (Spark's ``_SUCCESS`` marker is there)."""
    marker, fs = _file(spark, f"{folder}/_SUCCESS")
    return bool(fs.exists(marker))


def claim_folder(spark: SparkSession, folder: str, query_id: str | None = None) -> None:
    """Note the running streaming query in ``folder``, or fail if another one wrote there.

    The id is kept in the query's checkpoint, so a restarted query is still the same one.
    """
    query_id = query_id or spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        return
    owner, fs = _file(spark, f"{folder}/_query/{query_id}")
    if not fs.exists(owner):
        if fs.exists(owner.getParent()):
            raise ValueError(f"{folder} holds the output of another streaming query; choose a new folder")
        fs.create(owner, False).close()


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own folder, once; ``by`` columns become folders below it.

    Spark replays a micro-batch with the same input after a failure, so a batch whose
    earlier write finished is skipped; only an unfinished attempt is replaced.
    """
    target = _batch_path(path, batch_id)
    if _committed(df.sparkSession, target):
        return
    df.write.mode("overwrite").partitionBy(*by).parquet(target)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All published batches with their ``batch_id``; an empty table before the first one."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id int")
        raise


def newest_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest published batch, or the newest one older than batch ``before``; empty if there is none."""
    folder, fs = _file(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)
    for number in numbers:
        if (before is None or number < before) and _committed(spark, _batch_path(path, number)):
            return spark.read.schema(schema).parquet(_batch_path(path, number))
    return spark.createDataFrame([], schema)


def report_text(top: list[tuple[str, int]]) -> str:
    """``top-words = [ (a , 3) , (b , 2) ]`` for (word, count) pairs in rank order."""
    return "top-words = [ " + " , ".join(f"({w} , {c})" for w, c in top) + " ]"


def latest_per_key(log: DataFrame, key: str, value: str) -> DataFrame:
    """The value of each key in its newest batch."""
    newest = F.max(F.struct("batch_id", value)).alias("__n")
    return log.groupBy(key).agg(newest).select(key, F.col(f"__n.{value}").alias(value))


class CountPublisher:
    """``foreachBatch`` handler for running counts (``word, cnt`` updates of one batch).

    Per batch it (1) appends the updates to an upsert log keyed by word, (2) merges them
    into the previous top n (a word outside the old top n that was not updated cannot
    enter it, because counts only grow), and (3) publishes it with its report text, which stands
    beside the first word. Both steps write under the batch id, so a replayed batch rewrites the same folders.

    The batch's updates are persisted for the two uses; the top n (at most ``n`` rows)
    is the only thing brought to the driver, and it is kept there between batches (and
    read back from the published tops after a restart).
    """

    UPDATE_SCHEMA = "word string, cnt bigint"
    TOP_SCHEMA = "word string, cnt bigint, rank int, report string"

    def __init__(self, out_dir: str, n: int = 10, snapshot_every: int = 50):
        self.out_dir = out_dir
        self.updates_path = f"{out_dir}/updates"
        self.top_path = f"{out_dir}/top"
        self.snapshot_path = f"{out_dir}/snapshots"
        self.n = n
        self.snapshot_every = snapshot_every
        self.query = None
        self._last: tuple[int, list[tuple[str, int]]] | None = None

    def _previous_top(self, spark: SparkSession, batch_id: int) -> list[tuple[str, int]]:
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        tops = read_batches(spark, self.top_path, self.TOP_SCHEMA).where(F.col("batch_id") < batch_id)
        last = tops.agg(F.max("batch_id")).first()[0]
        if last is None:
            return []
        rows = tops.where(F.col("batch_id") == last).orderBy("rank").collect()
        return [(r["word"], r["cnt"]) for r in rows]

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        claim_folder(spark, self.out_dir)
        fresh = updates.select("word", "cnt").persist()
        try:
            write_batch(fresh, self.updates_path, batch_id)
            previous = spark.createDataFrame(self._previous_top(spark, batch_id), self.UPDATE_SCHEMA)
            candidates = previous.join(fresh.select("word"), "word", "left_anti").unionByName(fresh)
            top = [(r["word"], r["cnt"]) for r in top_n(candidates, "word", self.n, ties="desc", rank=None).collect()]
        finally:
            fresh.unpersist()
        ranked = [(w, c, i + 1, None if i else report_text(top)) for i, (w, c) in enumerate(top)]
        write_batch(spark.createDataFrame(ranked, self.TOP_SCHEMA).coalesce(1), self.top_path, batch_id)
        self._last = (batch_id, top)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.write_snapshot(spark, batch_id)

    def write_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Current counts as of ``batch_id``, so later reads skip the log before it."""
        write_batch(self._counts_as_of(spark, batch_id), self.snapshot_path, batch_id)

    # --- published results ----------------------------------------------------------

    def update_log(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.updates_path, self.UPDATE_SCHEMA).select("batch_id", "word", "cnt")

    def _counts_as_of(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Latest count per word up to ``batch_id`` (all batches when None).

        Starts from the newest snapshot at or before that batch and adds only the log
        written after it, so the read does not grow with the length of the stream.
        """
        snaps = read_batches(spark, self.snapshot_path, self.UPDATE_SCHEMA)
        if batch_id is not None:
            snaps = snaps.where(F.col("batch_id") <= batch_id)
        base = snaps.agg(F.max("batch_id")).first()[0]
        log = self.update_log(spark)
        if batch_id is not None:
            log = log.where(F.col("batch_id") <= batch_id)
        if base is not None:
            log = log.where(F.col("batch_id") > base).unionByName(
                snaps.where(F.col("batch_id") == base).select("batch_id", "word", "cnt")
            )
        return latest_per_key(log, "word", "cnt")

    def current_counts(self, spark: SparkSession) -> DataFrame:
        return self._counts_as_of(spark)

    def top_history(self, spark: SparkSession) -> DataFrame:
        """The top n published at every trigger: ``batch_id, rank, word, cnt``."""
        tops = read_batches(spark, self.top_path, self.TOP_SCHEMA)
        return tops.select(F.col("batch_id").cast("bigint").alias("batch_id"), "rank", "word", "cnt")

    def final_top(self, spark: SparkSession) -> DataFrame:
        tops = read_batches(spark, self.top_path, self.TOP_SCHEMA)
        last = tops.agg(F.max("batch_id")).first()[0]
        return tops.where(F.col("batch_id") == last).select("word", "cnt", "rank")

    def final_report(self, spark: SparkSession) -> DataFrame:
        reports = read_batches(spark, self.top_path, self.TOP_SCHEMA).where("report IS NOT NULL")
        last = reports.agg(F.max("batch_id")).first()[0]
        return reports.where(F.col("batch_id") == last).select("report")


class BatchAppender:
    """``foreachBatch`` handler that publishes each batch's rows under its batch id."""

    def __init__(self, path: str):
        self.path = path
        self.query = None

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        claim_folder(rows.sparkSession, self.path)
        write_batch(rows, self.path, batch_id)

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        return read_batches(spark, self.path, schema).drop("batch_id")


class DailyTop:
    """``foreachBatch`` handler for running counts per day (``day, word, cnt`` updates of one batch).

    Each batch publishes the n greatest counts of every day so far. They come from the previous
    ones and the updates alone: counts only grow, so no other word can enter.
    """

    SCHEMA = "day date, rank int, word string, cnt bigint"

    def __init__(self, out_dir: str, n: int = 10):
        self.path, self.n, self.query = f"{out_dir}/daily-top", n, None

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        claim_folder(spark, self.path)
        before = newest_batch(spark, self.path, self.SCHEMA, batch_id).select("day", "word", "cnt")
        newest = before.unionByName(updates).groupBy("day", "word").agg(F.max("cnt").alias("cnt"))
        top = top_n_per_group(newest, ["day"], "word", self.n, ties="desc")
        write_batch(top.select("day", "rank", "word", "cnt"), self.path, batch_id)

    def top(self, spark: SparkSession) -> DataFrame:
        """``day, rank, word, cnt`` after the newest batch."""
        return newest_batch(spark, self.path, self.SCHEMA)
