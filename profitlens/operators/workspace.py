"""Materialisation into the cluster's shared checkpoint folder.

Long plans (a sorted, keyed fact feeding dozens of reports) are cut by writing
an intermediate result as Parquet under ``spark.checkpoint.dir`` and reading it
back. Unlike a local checkpoint, the files survive the loss of an executor,
and unlike an RDD checkpoint they keep column pruning and filter pushdown.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Work folders made by this process, so they can be released at the end of a run.
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session must name a shared folder, since executors on other
    machines cannot see this machine's temporary files.
    """
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="profitlens-ckpt-")
        spark.conf.set(_CONF_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "profitlens", f"{label}-{uuid.uuid4().hex[:12]}")
    _made.append(path)
    return path


def release_work_dirs(spark: SparkSession, paths: list[str] | None = None) -> int:
    """Delete work folders this process made with ``new_work_dir`` (all, or those in ``paths``).

    Returns how many were deleted.

    Stored intermediates (keyed dimensions, the detail table, streaming
    state) are otherwise kept until the checkpoint folder is cleaned. Only
    folders made by this process are touched; DataFrames read from them are
    unusable afterwards.
    """
    released = 0
    chosen = [p for p in _made if paths is None or p in paths]
    for path in chosen:
        _made.remove(path)
        if "://" in path and not path.startswith("file:"):
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            released += bool(fs.delete(hadoop_path, True))
        else:
            local = path[len("file:"):] if path.startswith("file:") else path
            if os.path.isdir(local):
                shutil.rmtree(local)
                released += 1
    return released


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh work folder and return it read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
