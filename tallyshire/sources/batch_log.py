"""Idempotent appends to plain Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyshire.sources.filesystem import (
    list_child_names,
    is_complete,
    create_overwrite_writer,
)


class BatchLog:
    """A table stored as sequentially numbered directories, one per batch.

    Each write touches only its own directory, which readers ignore until it is committed. An
    interrupted job therefore loses no data, and a retried batch overwrites its previous attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        names = list_child_names(self.spark, self.path)
        batch_count = max(
            (int(name) + 1 for name in names if name.isdigit()), default=0
        )
        if batch_count and not is_complete(self.spark, self._folder(batch_count - 1)):
            return batch_count - 1
        return batch_count

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = range(self.next_batch()) if batch_ids is None else batch_ids
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the next batch, or overwrite the latest one."""
        expected_id = self.next_batch()
        if batch_id not in (expected_id - 1, expected_id):
            raise ValueError(f"{self.path} expects batch {expected_id}, not {batch_id}")
        create_overwrite_writer(df.selectExpr(*self.schema.names)).parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        # Zero-pad the ID so that paths sort in batch order.
        return f"{self.path}/{batch_id:012d}"
