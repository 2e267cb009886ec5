"""Session helpers: where jobs may write, and a local session for small runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write their stored tables, stream checkpoints and lineage cuts below
    it. On a cluster the setting must name shared storage. Only a local
    master, where the driver's disk is the whole cluster, gets a fresh folder
    when the setting is missing.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # The setting may have been given at run time only; DataFrame
            # checkpoints need it on the context as well.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder on shared storage before running this job"
        )
    folder = tempfile.mkdtemp(prefix="reviewlens-")
    # The setting itself cannot change in a running session; the context's
    # checkpoint folder can, and it is read back above.
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small inputs (tests, trial runs)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reviewlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
