"""Questions about stored files, asked of the filesystem that holds them.

Paths may name any store that Spark reads, so they go through Hadoop's
filesystem interface, never through this machine's own file functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _filesystem(spark, path)
    return bool(filesystem.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _filesystem(spark, path)
    return bool(filesystem.exists(hadoop_path) and filesystem.getFileStatus(hadoop_path).isDirectory())


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder`` that a Spark write has completed; none if it doesn't exist."""
    if not exists(spark, folder):
        return []
    filesystem, hadoop_path = _filesystem(spark, folder)
    names = [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]
    return [name for name in names if exists(spark, f"{folder}/{name}/_SUCCESS")]


def listing(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and time of change of each file at or under ``path``; differs once a feed has changed."""
    filesystem, hadoop_path = _filesystem(spark, path)
    files, found = filesystem.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; fails if it exists."""
    filesystem, final = _filesystem(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{final.getParent()}/.{final.getName()}-{uuid.uuid4().hex}")
    out = filesystem.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if filesystem.exists(final) or not filesystem.rename(draft, final):
        filesystem.delete(draft, False)
        raise FileExistsError(path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; none if it doesn't exist."""
    if not exists(spark, folder):
        return []
    filesystem, hadoop_path = _filesystem(spark, folder)
    return sorted(status.getPath().getName() for status in filesystem.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, with those above it, unless it exists."""
    filesystem, hadoop_path = _filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)
