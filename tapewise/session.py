"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC for date arithmetic, AQE for runtime
#: re-planning (partition coalescing toward 128 MB partitions, skew-join
#: splitting, size-checked broadcast conversion), dynamic partition
#: overwrite for month reruns, and a RocksDB state store so stream state
#: lives on local disk with changelog checkpoints instead of executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tapewise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local-mode session without that setting
    gets a fresh temporary folder, which is then registered as its
    checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        # A folder named only in the session settings must also be the
        # context's checkpoint folder, which DataFrame.checkpoint() uses.
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="tapewise-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used, under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
