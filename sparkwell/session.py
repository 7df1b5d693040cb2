"""Session construction and the shared work folder used for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion), a fixed UTC session zone so
# that zone-less timestamps never shift, and Arrow for the few pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sparkwell",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` or, failing that, the SparkContext's checkpoint
    directory. Jobs never fall back to a machine-local folder: on a cluster such a
    folder is invisible to the other executors and lost with its node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir when building the "
            "session (or call SparkContext.setCheckpointDir) before running jobs that "
            "write intermediate tables."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/sparkwell/{name}-{uuid.uuid4().hex[:12]}"
