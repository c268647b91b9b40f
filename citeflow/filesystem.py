"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store).

Use these for directories and small files such as schemas. Data always goes through Spark's readers and writers.
"""

import functools
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size: int


@functools.cache
def _get_hadoop_path_class(context: SparkContext):
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")


@functools.cache
def _get_hadoop_conf(context: SparkContext):
    return context._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark.sparkContext)(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark.sparkContext)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI with its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory, glob or missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List entries sorted by name, skipping those Spark treats as hidden. A missing directory is treated as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return [
        FileEntry(name, f"{folder}/{name}", sizes[name])
        for name in sorted(sizes)
        if not name.startswith(("_", "."))
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(_get_hadoop_path_class(spark.sparkContext)(source), target_path):
        raise OSError(f"could not move {source} to {target}")


def supports_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` supports ``concat_files``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_files(spark: SparkSession, first: str, others: Sequence[str]) -> None:
    """Append the blocks of ``others`` to ``first`` using native concat, which moves no data on HDFS."""
    fs, target_path = _get_fs_and_path(spark, first)
    path_class = _get_hadoop_path_class(spark.sparkContext)
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(others))
    for index, path in enumerate(others):
        source_paths[index] = path_class(path)
    fs.concat(target_path, source_paths)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory under ``parent`` that readers ignore, and delete it recursively on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


def create_app_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/citeflow-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
