"""Expressions that parse file paths to identify each row's source file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshire.functions import ColumnOrName


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the last segment of the path."""
    return F.substring_index(path, "/", -1)


def file_stem(path: ColumnOrName = "file_path") -> Column:
    """Return the part of the file name before its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def has_extension(*extensions: str) -> Column:
    """Return whether ``file_path`` has one of the extensions, given without the leading dot."""
    return F.regexp_extract("file_path", r"\.([^.]*)\z", 1).isin(*extensions)


def parent_directory(path: ColumnOrName = "file_path") -> Column:
    """Return the parent directory, including the trailing slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))
