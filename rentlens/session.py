"""Session settings and shared scratch locations.

Jobs never invent machine-local temporary folders: anything they must write
(lineage cuts, staged batches, stream checkpoints) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins from runtime sizes (broadcast only below the measured threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context first (it holds the resolved folder), then
    from ``spark.checkpoint.dir``. Raises when neither is set, because a
    machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rentlens/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession, keep: tuple[str, ...] = ()) -> None:
    """Set the recommended runtime settings, except the keys in ``keep``."""
    for key, value in RECOMMENDED_CONF.items():
        if key not in keep:
            spark.conf.set(key, value)
