"""Session helpers: a tuned builder and the shared storage folder.

Jobs that write tables or stream checkpoints need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read that setting
and keep our tables under it.  Only a local session with no setting gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.sellerlake.warehouse"


def build_session(master: str = "local[*]", app_name: str = "sellerlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the session time zone is UTC so date arithmetic never shifts.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a fresh temporary
    folder is created and registered; a cluster session without the setting
    is an error, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables and checkpoints")
    folder = tempfile.mkdtemp(prefix="sellerlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where the warehouse tables live: ``spark.sellerlake.warehouse`` or a
    folder under the checkpoint root."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/warehouse"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the warehouse for one run of a job."""
    return f"{warehouse_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
