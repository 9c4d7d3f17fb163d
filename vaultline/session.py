"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# handling, and a shuffle width that the caller sizes to the cluster.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Looking up the caller's line for every column operation takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "vaultline", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create or reuse a session with the warehouse's settings.

    ``driver_memory`` matters only for a local session, where the driver
    is also the only executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the settings that can change on a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # A few years of day folders are listed at once; by default, more than 32 folders take a job of their own.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def daily_batches(spark: SparkSession, compiled: bool) -> AbstractContextManager[None]:
    """Settings for a walk through many daily batches, which starts thousands of jobs.

    Tasks are dealt out by the size of what they read; by default, every core gets one, however small a table is.
    Where batches are small, a job takes milliseconds and compiling code for it takes most of the time, so it should
    not be ``compiled``.
    """
    reads = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "64k",
             "spark.sql.files.maxPartitionBytes": "32m"}
    return settings(spark, reads if compiled else reads | {
        "spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN"})


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a private folder of its own; a cluster must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="vaultline-")
        spark.sparkContext.setCheckpointDir(d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/vaultline/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts the lineage, so later steps neither recompute ``df`` nor depend
    on an executor that held it.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` once as the catalog table ``name``, with its rows in ``buckets`` by ``key``.

    Tables with equal buckets join on ``key`` without moving rows.  Deal the
    rows out by ``repartition(buckets, key)`` first, unless they come from such a join.
    """
    spark = df.sparkSession
    df.write.bucketBy(buckets, key).sortBy(key).option("path", run_dir(spark, name)).saveAsTable(name)
    return spark.table(name)
