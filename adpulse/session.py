"""Session and scratch-space helpers.

Jobs that cut lineage or keep streaming state write under the shared folder
named by ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
Only a local-mode session without one gets a private folder of its own.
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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediate tables once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "adpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged tables and streaming state.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint directory. A
    local-mode session with neither gets a fresh private folder; a cluster
    session without a shared folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="adpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_scratch: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    _scratch.add(path)
    return path


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process got from ``scratch_path``; any other path is an error."""
    if path not in _scratch:
        raise ValueError(f"not a scratch folder of this run: {path}")
    _scratch.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df):
    """Checkpoint a reused intermediate table into the checkpoint folder and read it back.

    Cuts the lineage, so several branches of a plan (and recomputations after
    an executor loss) read one written copy instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
