"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if the folder is missing."""
    escaped_folder = "".join(
        f"\\{char}" if char in "*?[]{}" else char for char in folder
    )
    file_system, glob = _get_fs_and_path(spark, f"{escaped_folder}/{prefix}*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob) or ()
    )


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a DataFrame's input files without opening them."""
    digest = hashlib.sha256()
    for uri in sorted(df.inputFiles()):
        file_system, hadoop_path = _get_fs_and_path(df.sparkSession, unquote(uri))
        status = file_system.getFileStatus(hadoop_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:32]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path).close()
