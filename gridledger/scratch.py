"""Scratch files on the cluster's shared storage.

All scratch files live in one uniquely named folder that the application creates under
``spark.checkpoint.dir``. Only that folder is deleted when the application exits.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_application_folders: dict[tuple[str, str], str] = {}
_temporary_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    In local mode, fall back to the ``SparkFiles`` root directory if no checkpoint directory is
    configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return SparkFiles.getRootDirectory()


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a folder name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path for scratch files."""
    shared_root = shared_folder(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_root)
    if cache_key not in _application_folders:
        folder = f"{shared_root}/{unique_name('gridledger')}"
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[cache_key] = file_system.makeQualified(path).toString()
    folder = f"{_application_folders[cache_key]}/{unique_name(prefix)}"
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_files(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch files created in this block on exit, for jobs that run indefinitely."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            file_system, path = _get_filesystem_and_path(spark, folder)
            file_system.delete(path, True)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back in ``read_session`` or its own session.

    Unlike a cache, the files survive executor loss. They also give Spark accurate size
    statistics, so a later join broadcasts the result only if it really is small.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(folder)


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, as required by the catalog."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
