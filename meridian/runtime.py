"""Session helpers: a tuned session for local runs and shared scratch folders.

Intermediate tables and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "meridian", driver_memory: str | None = None
) -> SparkSession:
    """A session with adaptive execution on, for local runs and tests.

    Joins are broadcast only on sizes measured at run time: the planner's static
    estimate comes from compressed file sizes and is no bound on a side's memory
    size, so static broadcasting is off and adaptive execution converts a join
    once a finished shuffle shows that one side is small.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")  # tables of a few partitions are written without a sort
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "16MB")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local sessions."""
    root = checkpoint_root(spark)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="meridian-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/meridian/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executor that computed it.
    Writing the checkpoint files runs a second job over the data; persisting it
    first lets that job read the computed partitions instead of recomputing
    them.  The cached copy is dropped once the files are written.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return out


def output_root(spark: SparkSession, name: str) -> str:
    """A stable folder for the published output of job ``name`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/meridian-output/{name}"
