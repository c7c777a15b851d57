"""Session helpers: where jobs put their scratch output, and lineage cuts.

Jobs that write (quarantine tables, text exports, cell tables, stream checkpoints and
sinks) put their output below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
temporary folder of its own; on a cluster the setting is required, because a folder on
one machine is not visible to the executors of another.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor "
                "can reach before running jobs that write"
            )
        configured = tempfile.mkdtemp(prefix="tallyloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A path below the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage", by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``df`` once into a Parquet table below the shared scratch folder and read it back.

    Used where a result feeds several actions or branches (a size check and a join, a
    text export and the returned rows, row tags that must agree between two uses): the
    rows are computed exactly once, survive the loss of any executor, and the lineage
    behind them is cut. The text columns in ``by`` become folders, so a filter on them reads only its part.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if by else spark.read.parquet(path)


@contextmanager
def bucketed(df: DataFrame, by: str, label: str = "buckets") -> Iterator[DataFrame]:
    """``df`` written once in hash buckets of ``by``, for repeated joins on it that move only the other side.

    The catalog names the table as long as the context lasts; the files stay in the shared scratch folder.
    """
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
    writer.option("path", new_work_dir(spark, label)).saveAsTable(name, format="parquet")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE `{name}`")


def local_session(app: str = "tallyloom", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for (AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
