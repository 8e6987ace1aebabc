"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (history generations, panel exports, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables survive the loss of
any executor and cut long lineages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Session settings the jobs are designed for.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting a side only when it is measured to
# be small) and splits skewed join partitions.  Union output partitioning is
# turned off so that a union feeding a join is shuffled at the join; only a
# shuffled input can have its hot partitions split, and the snapshot's joins
# take unions of matched and unmatched rows as input.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``SCALE_SETTINGS`` to a session (call once on a cluster session)."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "watchtrail") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return configure_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (one machine) gets a fresh
    temporary folder as its checkpoint folder; on a cluster it is an error,
    since a machine-local folder is not shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="watchtrail-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/watchtrail/{name}-{uuid.uuid4().hex[:12]}"
