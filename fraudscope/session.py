"""Session construction and the shared work folder.

Jobs that persist intermediate tables (snapshots, published features, stream sinks and
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``. That folder
is expected to be shared storage visible to every executor; the library never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with skew-join
#: splitting and runtime broadcast conversion, and Arrow for the few pandas boundaries.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when an aggregate on the join key follows it (the
    # extra shuffle is cheaper than one task holding a hot card or customer).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Scan splits and the size AQE aims for when it coalesces or splits shuffle partitions.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fraudscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session carrying ``RECOMMENDED_CONF``.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds roughly
    128-256 MB at the target scale; AQE coalesces small partitions at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or already set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder, when one is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run below the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/fraudscope/{label}-{uuid.uuid4().hex[:12]}"
