"""Hadoop FileSystem helpers for paths, folder listings and small text files."""

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary folder that this application created and no longer reads."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary folder that this application created for deletion on exit."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def create_temp_copy(spark: SparkSession, source_path: str, target_path: str) -> str:
    """Copy a file or folder to an unused path that is deleted when the application exits."""
    file_system, source = _get_fs_and_path(spark, source_path)
    if file_system.getUri().getScheme() == "file":
        # The local file system's checksum layer cannot open file names containing a colon.
        file_system = file_system.getRawFileSystem()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        file_system,
        source,
        *_get_fs_and_path(spark, target_path),
        False,
        file_system.getConf(),
    )
    delete_on_exit(spark, target_path)
    return target_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
