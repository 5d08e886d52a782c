"""Session-level settings shared by the jobs: scratch locations and size limits."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Largest number of keys a join side may hold before it is broadcast. Above it the join shuffles and
# adaptive execution splits skewed partitions instead.
BROADCAST_KEY_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the directory the session already carries (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="cinesift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder, for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/cinesift/{name}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` together with its ``Path`` object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small text file, used for run manifests."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Writes never replace a folder: each one goes to a new attempt folder, and a folder counts once
# Spark has written its _SUCCESS marker. Names sort by creation time.
ATTEMPT_PREFIX = "attempt="


def new_attempt(folder: str) -> str:
    """A new attempt folder below ``folder`` for one write."""
    return f"{folder.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders below ``folder`` whose write finished, oldest first."""
    root = folder.rstrip("/")
    names = [d for d in list_dirs(spark, root) if d.startswith(ATTEMPT_PREFIX)]
    return [f"{root}/{d}" for d in names if path_exists(spark, f"{root}/{d}/_SUCCESS")]


def first_committed(spark: SparkSession, folder: str) -> str | None:
    """The attempt that committed first: once one exists, later attempts do not change the answer."""
    done = committed_attempts(spark, folder)
    return done[0] if done else None


def newest_committed(spark: SparkSession, folder: str) -> str | None:
    """The attempt that committed last: a later save replaces an earlier one without deleting it."""
    done = committed_attempts(spark, folder)
    return done[-1] if done else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob ``pattern``, found with one listing call; empty when none."""
    fs, jpath = hadoop_fs(spark, pattern)
    found = fs.globStatus(jpath)
    return [] if found is None else sorted(str(f.getPath().toString()) for f in found)
