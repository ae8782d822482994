"""Session helpers: the shared work folder, scoped settings and run folders."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints, staging and sink output.

    The cluster names a shared folder in ``spark.checkpoint.dir``; every
    executor can reach it and it survives the loss of any one of them.  Only
    when the session has none (a laptop, a test) is a fresh local folder set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamkit-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder that holds a streaming job's progress and results.

    With ``spark.streamkit.jobs.dir`` set it is the folder ``name`` in there, the
    same for every run: a job that is started again continues where it stopped
    and repeats nothing.  Otherwise every run starts afresh in a new folder.
    """
    jobs = spark.conf.get("spark.streamkit.jobs.dir", None)
    return f"{jobs.rstrip('/')}/{name}" if jobs else run_dir(spark, name)


def listed(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, on whatever store it is; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(folder)] if store.exists(folder) else []


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever store it is."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isFile()


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set SQL settings for the body only, restoring the previous values.

    Keys use ``__`` for dots, e.g. ``spark__sql__shuffle__partitions="4"``.
    A streaming query copies the session settings when it starts, so a query
    started inside the body keeps them for its whole life.
    """
    keys = {k.replace("__", "."): str(v) for k, v in settings.items()}
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
