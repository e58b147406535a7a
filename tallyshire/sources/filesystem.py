"""Helpers for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that fully overwrites and adds ``_SUCCESS``, regardless of session config."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a dataset directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with scheme and host, so that it resolves the same on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return ``"<mtime> <path>"`` for the first data file at or under ``path``, or None."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        child = status.getPath()
        if not child.getName().startswith(("_", ".")):
            if status.isFile():
                return f"{status.getModificationTime()} {child.toString()}"
            if fingerprint := first_data_file(spark, child.toString()):
                return fingerprint
    return None


def is_unchanged(spark: SparkSession, fingerprint: str) -> bool:
    """Return whether a file still exists and matches its fingerprint from `first_data_file`."""
    path = fingerprint.partition(" ")[2]
    return exists(spark, path) and first_data_file(spark, path) == fingerprint


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to a new path, which may be on another file system."""
    if exists(spark, target):
        raise FileExistsError(target)
    copy = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
