"""Session helpers: a local session for tools and tests, and the shared folder.

On a cluster the session comes from the platform; the library only reads
``spark.checkpoint.dir`` from it. That folder must be shared by all executors
(HDFS, object storage): loops cut their lineage there and jobs that write
snapshots or stream state put them under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "stammwerk",
    cores: int = 8,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int = 8,
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Raises when it is unset: writing loop checkpoints or snapshots to a
    machine-local folder would lose them with the executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, purpose: str, key: str | None = None) -> str:
    """A folder under the shared folder for one purpose.

    With ``key`` the folder is stable, so a rerun finds what an earlier run of
    the same job left (for resuming); without it the folder is new.
    """
    leaf = key if key is not None else uuid.uuid4().hex
    return f"{shared_dir(spark)}/stammwerk/{purpose}/{leaf}"
