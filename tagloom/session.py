"""Session construction and the shared work folder.

Jobs that write (stores, staging folders, checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so data written there survives the loss of any
one of them. It is set only when the session has none, and then only for
local sessions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove reliable-checkpoint files once nothing refers to them, so long
    # streaming runs do not accumulate one copy per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "tagloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    max_partition_bytes: int | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so one shuffle partition fits in
    executor memory at the target scale; AQE coalesces small ones at run time
    and splits skewed join partitions. ``max_partition_bytes`` sets how much
    of a Parquet file one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        settings["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when it has none."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir names a per-application subfolder; its parent is
        # the folder the cluster configured.
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one for local sessions only."""
    root = checkpoint_root(spark)
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for checkpoints and job output"
        )
    local_dir = tempfile.mkdtemp(prefix="tagloom-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir() or local_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tagloom/{label}-{uuid.uuid4().hex[:12]}"
