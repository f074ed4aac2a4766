"""Where jobs put intermediate and scratch output.

Everything a job writes for itself (staging copies, checkpoints, streaming
state, snapshot versions of a query run) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``, never a machine-local temporary
folder, so that it survives the loss of an executor.  Only when that setting is
absent in a local session does :func:`ensure_checkpoint_dir` pick a fresh local
folder; on a cluster it raises.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a fresh local one only when none is set."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="microlake-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/microlake/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark itself reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
