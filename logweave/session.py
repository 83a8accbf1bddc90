"""Session helpers: a configured SparkSession and a shared working folder.

Jobs that write intermediate or output tables (sinks, streaming checkpoints,
lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
each run takes a fresh, uniquely named subfolder so that concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logweave") -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    A local session without one gets a new folder of its own.  On a cluster
    this raises instead: executors on other hosts can't see a local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Only for tests and local runs: a cluster sets its own shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder name for one run of ``job`` under the shared root.

    Nothing is created here: Spark creates folders as it writes outputs and
    checkpoints, on whatever file system the root names.
    """
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
