"""List and read raw downloaded files, at any depth, in a landing directory.

Spark's file sources list files on a single node, skip empty files and ignore names that start
with ``_`` or ``.``. Failed downloads are empty and offices may use any directory name, so this
module lists and reads the files directly on the executors.
"""

import io
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshire.runtime import materialise, register_pickle_by_value
from tallyshire.sources.filesystem import exists, qualified_path
from tallyshire.sources.task_files import resolve_filesystem

register_pickle_by_value(__name__)

# Text files are read in blocks of this size to bound memory usage per task.
BLOCK_BYTES = 4 * 2**20
# Maximum directories listed per task; the rest are redistributed in the next round.
FOLDERS_PER_TASK = 1000
_BYTES_PER_TASK = 64 * 2**20
_BYTES_TO_OPEN = 2**14
_LISTING_SCHEMA = "file_path string, size bigint"

# Takes an open file and the request row's other values, and yields result rows without the path.
Reader = Callable[..., Iterable[tuple]]


class Landing:
    """The files under a landing directory, listed once and identified by relative path."""

    def __init__(
        self, spark: SparkSession, directory: str, block_bytes: int = BLOCK_BYTES
    ):
        if not exists(spark, directory):
            raise FileNotFoundError(directory)
        self.spark, self.block_bytes = spark, block_bytes
        self.root = qualified_path(spark, directory)
        self.listing = self._list()
        file_count, total_bytes, self.largest = self.listing.selectExpr(
            "count(*)", "zeroifnull(sum(size))", "zeroifnull(max(size))"
        ).first()
        cost_bytes = total_bytes + file_count * _BYTES_TO_OPEN
        min_tasks = min(
            spark.sparkContext.defaultParallelism, cost_bytes // block_bytes + 1
        )
        self._tasks = max(cost_bytes // _BYTES_PER_TASK, min_tasks)

    def files(self, file_filter: Column) -> DataFrame:
        """Return ``file_path`` and binary ``body`` for matching files, including empty ones."""
        paths_df = self.listing.where(file_filter).select("file_path")
        return self.read(paths_df, lambda file: [(file.read(),)], "body binary")

    def blocks(self, file_filter: Column) -> DataFrame:
        """Return ``file_path``, ``start`` and ``end`` for each block of the matching files."""
        offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(self.block_bytes))
        blocks_df = (
            self.listing.where(file_filter)
            .where("size > 0")
            .withColumn("start", F.explode(offsets))
        )
        end = F.least(F.col("start") + self.block_bytes, "size")
        return blocks_df.select("file_path", "start", end.alias("end"))

    def lines(self, file_filter: Column) -> DataFrame:
        """Return ``file_path`` and ``line`` for each non-blank line of the matching files."""
        blocks_df = self.read(
            self.blocks(file_filter),
            lambda *args: [(read_block_lines(*args)[1],)],
            "body binary",
        )
        line = F.explode(F.split(F.col("body").cast("string"), "\n")).alias("line")
        return blocks_df.select("file_path", line).where(F.col("line").rlike(r"\S"))

    def read(
        self, requests_df: DataFrame, reader: Reader, columns_ddl: str
    ) -> DataFrame:
        """Open each request's ``file_path`` on an executor and apply a `Reader` to it."""
        schema = StructType.fromDDL(f"file_path string, {columns_ddl}")
        repartitioned_df = requests_df.repartition(self._tasks, *requests_df.columns)
        return repartitioned_df.mapInArrow(
            partial(_read, self.root, reader, to_arrow_schema(schema)), schema
        )

    def _list(self) -> DataFrame:
        dirs_df = self.spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
        files_df = dirs_df.limit(0).withColumn("size", F.lit(0).cast("bigint"))
        while True:
            entries_df = materialise(
                dirs_df.mapInArrow(partial(_list_folders, self.root), _LISTING_SCHEMA)
            )
            files_df = files_df.union(entries_df.where("size IS NOT NULL"))
            pending_df = entries_df.where("size IS NULL").select("file_path")
            if not (pending_count := pending_df.count()):
                return files_df
            min_tasks = min(pending_count, self.spark.sparkContext.defaultParallelism)
            dirs_df = pending_df.repartition(
                max(2 * pending_count // FOLDERS_PER_TASK, min_tasks), "file_path"
            )


def read_block_lines(file: BinaryIO, start: int, end: int) -> tuple[int, bytes]:
    """Read the complete lines that start in a byte range, returning their offset and bytes."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline(end - start + 1)
    offset = file.tell()
    data = file.read(end - offset)
    return offset, data if data[-1:] in (b"", b"\n") else data + file.readline()


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files under the given directories, emitting unvisited directories with a null size."""
    fs, base_path = resolve_filesystem(root)
    base_path = base_path.rstrip("/") + "/"
    schema = pa.schema({"file_path": pa.string(), "size": pa.int64()})
    pending_dirs = deque(path for batch in batches for path in batch[0].to_pylist())
    files = []
    for _ in range(FOLDERS_PER_TASK):
        if not pending_dirs:
            break
        for entry in fs.get_file_info(FileSelector(base_path + pending_dirs.popleft())):
            if entry.type == FileType.Directory:
                pending_dirs.append(entry.path.removeprefix(base_path))
            elif entry.is_file:
                files.append(
                    {
                        "file_path": entry.path.removeprefix(base_path),
                        "size": entry.size,
                    }
                )
    yield pa.RecordBatch.from_pylist(
        files + [{"file_path": path} for path in pending_dirs], schema
    )


def _read(
    root: str, reader: Reader, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(root)
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, *reader_args in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            with io.BufferedReader(
                fs.open_input_file(f"{base_path}/{path}"), 2**16
            ) as file:
                for row in reader(file, *reader_args):
                    rows.append((path, *row))
                    buffered_bytes += len(path) + sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
