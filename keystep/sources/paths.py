"""Filesystem helpers on the cluster's Hadoop filesystem.

Outputs of an extraction run must be new folders; an existing path is refused
before any work starts. Scratch data of a run (staged batches, intermediate key
sets) goes under the session's ``spark.checkpoint.dir``, the folder the cluster
shares for reliable checkpoints, in a fresh sub-folder per run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (HDFS, object store or local)."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists; it is left untouched."""
    if path_exists(spark, path):
        raise FileExistsError(f"the output path {path} already exists; give a new one")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents)."""
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def commit_folders(spark: SparkSession, moves: Sequence[tuple[str, str]], concurrency: int) -> None:
    """Move each folder of this run to its new place and mark it with ``_SUCCESS``, ``concurrency`` at a time.

    ``moves`` holds (staged, path) on one filesystem. Without a staged folder, ``path`` is made empty.
    """
    if not moves:
        return
    _, fs = _path(spark, moves[0][1])
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # found once, as there may be very many folders

    def commit(move: tuple[str, str]) -> None:
        source, target = map(path_class, move)
        if not (fs.rename(source, target) if fs.exists(source) else fs.mkdirs(target)):
            raise OSError(f"the batch folder {move[1]} could not be made")
        fs.create(path_class(target, "_SUCCESS"), False).close()

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        list(pool.map(commit, moves))


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder this library created earlier in the same run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a local session may go without setting one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="keystep-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder for this run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
