"""Session helpers: a tuned SparkSession and shared folders for job output.

Jobs that materialise data (streaming checkpoints, keyed tables, lineage
cuts) write below the folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary
folder, so a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every flowlens job expects. UTC keeps epoch arithmetic and
#: calendar days stable; AQE re-plans joins and coalesces partitions at run
#: time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "flowlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a SparkSession with the flowlens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every calendar rule here is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir``).  When
    it is unset, a local-mode session gets a fresh temporary folder; any other
    master must name a shared folder, so this raises instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
        "that every executor can reach"
    )


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder path for intermediate tables, removed when the session's JVM ends.

    Only the path made here is registered for removal, never its parent.
    """
    path = fresh_folder(spark, label)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return path


def stored(df, label: str):
    """Write ``df`` once as Parquet to a scratch folder and continue from the copy.

    A lost executor re-reads the copy instead of recomputing the lineage, and
    the planner knows the copy's size, so it broadcasts it only when it is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables last until the block ends.

    For work in many steps: inside the block, each query's shuffle files are
    removed as soon as it has ended, so the disk holds one step at a time.
    """
    tidy = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(tidy, None)
    folder = spark._jvm.org.apache.hadoop.fs.Path(scratch_folder(spark, "passing"))

    def kept(df: DataFrame, label: str) -> DataFrame:
        path = f"{folder.toString()}/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spark.conf.set(tidy, "true")
    try:
        yield kept
    finally:
        if before is None:
            spark.conf.unset(tidy)
        else:
            spark.conf.set(tidy, before)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the copy.

    Used before an operator that reads its input more than once (a window
    branch and a summary branch), when the input is costly to recompute
    (JSON decoding, a shuffle): it is computed once, and a lost executor
    re-reads the copy instead of recomputing the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
