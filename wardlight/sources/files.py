"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system the session can access."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def find_empty_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map zero-byte files that match a glob, or are in a matching directory, to modification times in milliseconds.

    Spark's readers silently skip these files.
    """
    file_system, path = _resolve_hadoop_path(spark, pattern)
    files = [
        file
        for match in file_system.globStatus(path) or ()
        for file in file_system.listStatus(match.getPath())
    ]
    return {
        file.getPath().toString(): file.getModificationTime()
        for file in files
        if file.getLen() == 0
        and file.isFile()
        and not file.getPath().getName().startswith(("_", "."))
    }


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file at exactly `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
