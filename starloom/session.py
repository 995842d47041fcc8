"""Session settings and the shared scratch folder.

Intermediate results that must survive the loss of an executor are written
under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins at runtime and splits
# skewed shuffle partitions; runtime bloom filters let a small delta prune the
# large stored table it is joined with (stored order keys for new payments)
# before the shuffle; the session time zone keeps calendar arithmetic on
# zone-free timestamps predictable.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: jobs that materialise intermediate
    results need a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) before running warehouse jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint folder for one job's files."""
    return f"{checkpoint_root(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured checkpoint folder with the SparkContext.

    ``DataFrame.checkpoint()`` needs it; a session built with
    ``spark.checkpoint.dir`` already has it.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
