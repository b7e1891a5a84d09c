"""Session setup and shared work folders.

Jobs that write intermediate or published data need a folder every executor
can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``
(set by whoever runs the cluster); it is read from the session. Only a local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "feedreel", driver_memory: str = "8g", **conf) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC.

    In local mode the driver JVM runs every task, so its heap (``driver_memory``,
    effective when this call starts the JVM) bounds how many page batches can
    be decoded at once; Spark's 1 GB default is too small for 8 parallel scans
    of nested page tables.
    """
    b = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", driver_memory)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created only for local sessions.

    On a cluster without ``spark.checkpoint.dir`` this raises instead of falling
    back to a machine-local folder that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedreel-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
