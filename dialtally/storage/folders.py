"""Helpers for the cluster's shared folder and file operations that Spark's writers don't provide.

All operations use the Hadoop FileSystem API, so paths can point to any storage that Spark can
write to.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialtally-"))
    return sc.getCheckpointDir()


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return table.checkpoint()


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``path`` must not already exist."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def generate_unique_name() -> str:
    """Generate a file or folder name that is unique across runs."""
    return uuid.uuid4().hex


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{generate_unique_name()}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete it if the block raises."""
    folder = f"{parent}/{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    except Exception:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def materialize_temp_table(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a temporary shared folder that is deleted on context exit."""
    folder = new_work_folder(table.sparkSession, "scratch")
    fs, hadoop_path = _get_fs_and_path(table.sparkSession, folder)
    try:
        yield write_table(table, folder)
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """Return the fully qualified path as Spark's readers report it, optionally URI-encoded."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (qualified_path.toUri() if encoded else qualified_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/_{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
