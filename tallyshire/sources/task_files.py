"""File system access from executor tasks via PyArrow, for local, HDFS, S3, GCS and Azure paths."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from `qualified_path` to a PyArrow file system and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", uri, re.DOTALL
    ).groups()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}:{authority or '//'}{quote(path)}")
