"""Hadoop FileSystem helpers for local disk, HDFS and object stores."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the names directly under a folder, or a file's own name. The list is empty if ``path`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders directly under ``parent`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    ]


def move_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a folder within the same file system. The destination must not exist."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {path} to {new_path}")
