"""Storage helpers shared by the writers: scratch locations and Hadoop file-system probes.

Jobs that write tables need a location every executor can reach. The cluster names a shared folder in
``spark.checkpoint.dir``; scratch directories are created under it. A local session without that setting
gets a folder here; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    When a local session names none, a fresh local folder is made once per context and registered as its
    checkpoint directory. On a cluster executors could not reach such a folder, so that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="starload-")
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
        root = _LOCAL_ROOTS[key]
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing directory under the shared root, unique to this call."""
    return f"{shared_root(spark)}/starload/{name}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A catalog identifier unique to this call, for databases that must not clash between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one entry."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return False
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    return len(fs.listStatus(hpath)) > 0


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as Spark reports it in file metadata."""
    fs, hpath = _jvm_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def delete_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a directory that the calling job created itself in this run (a failed staging copy)."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_dir(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory; ``target`` must not exist yet. Rows are not copied."""
    fs, source = _jvm_path(spark, path)
    _, destination = _jvm_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")
