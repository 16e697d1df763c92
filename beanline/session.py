"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "beanline") -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and small runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write, taken from ``spark.checkpoint.dir``.

    Materialized intermediates, streaming checkpoints and published tables live
    below it. When the setting is missing on a local session a private folder is
    created for it; a cluster session without the setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beanline-"))
    return sc.getCheckpointDir()


def stable_path(spark: SparkSession, label: str) -> str:
    """A path for output that later applications find again and replace.

    It lies directly below the configured ``spark.checkpoint.dir``. A local session without the
    setting has only its private folder, which ends with it.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or shared_dir(spark)).rstrip('/')}/{label}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
