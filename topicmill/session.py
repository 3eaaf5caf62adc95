"""Spark session helpers: defaults, scratch locations and guarded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows of a dimension-like table that is broadcast to every
# executor.  Above it, joins fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000

# Streaming de-duplication keeps one key per post ever seen; RocksDB holds
# that state off the JVM heap.  A provider named by the cluster is kept.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "topicmill", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time zone (all timestamps are UTC), adaptive query execution
    with skew-join handling, Arrow batches for the NumPy kernels, the RocksDB
    state store for streams (unless the cluster names one) and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if not spark.sparkContext.getConf().contains(STATE_STORE_KEY):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh private folder
    under the system temporary directory; a cluster session must name a
    shared folder, since executors may be lost and must find checkpoints.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="topicmill-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint folder for working tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, "topicmill", f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, purpose: str = "lineage") -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and continue from it.

    Iterative jobs reuse the result many times; reading a written table means
    a lost executor costs a re-read, not a replay of the whole feature
    pipeline.  Parquet is written and read column-wise, which is much cheaper
    than serialized RDD checkpoints; the re-read table is cached for the
    passes that follow.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    saved = df.sparkSession.read.parquet(path).persist()
    saved.count()
    return saved


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it is small.

    The count is one cheap job on a dimension table.  A side above ``limit``
    is returned unhinted, so the optimizer plans a shuffle join instead.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df
