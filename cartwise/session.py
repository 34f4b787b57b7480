"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew splitting (one product takes about a tenth of all purchase rows),
# Arrow transfer for the vectorised kNN kernels, and streaming state on disk,
# as the feed keeps sums for every customer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "cartwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master=None`` leaves the master to the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="cartwise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cartwise/{job}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    Used where a costly intermediate is read several times or feeds a count:
    the plan runs once, and a lost executor rereads the files instead of
    recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cartwise/stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
