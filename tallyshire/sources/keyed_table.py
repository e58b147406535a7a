"""Upserts on plain Parquet, for the incremental and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshire.runtime import materialise
from tallyshire.sources.batch_log import BatchLog

SNAPSHOT_EVERY = 16


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a `BatchLog` of changed rows.

    Upsert cost scales with the number of changed rows rather than the table size. Every sixteenth
    version is a full snapshot, so a read never merges more than sixteen directories. Cleanup of
    older directories is left to the retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._log = BatchLog(spark, path, schema)
        self.columns = self._log.schema.names
        self.keys = list(keys)
        self.values = [name for name in self.columns if name not in self.keys]

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed upserts."""
        return self._log.next_batch()

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, using only versions earlier than ``before`` if given.

        If ``matching`` is given, only the keys it contains are merged and returned.
        """
        end_version = self.next_version() if before is None else before
        versions = range(
            max(end_version - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, end_version
        )
        rows = self._log.read(versions).selectExpr("*", "_metadata.file_path AS _file")
        if versions and matching is not None:
            rows = rows.join(
                matching.selectExpr(*self.keys).distinct(), self.keys, "left_semi"
            )
        if len(versions) > 1:
            latest = F.max_by(F.struct(*self.values), "_file").alias("latest")
            rows = (
                rows.groupBy(*self.keys).agg(latest).selectExpr(*self.keys, "latest.*")
            )
        return rows.selectExpr(*self.columns)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update ``rows``, which must be unique by key.

        Streaming jobs pass their batch ID as ``version``, which makes replays idempotent.
        """
        version = self.next_version() if version is None else version
        if version and version % SNAPSHOT_EVERY == 0:
            rows = materialise(rows.selectExpr(*self.columns))
            rows = rows.unionByName(
                self.read(before=version).join(rows, self.keys, "left_anti")
            )
        self._log.write(rows, version)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add ``increments_df`` to the stored totals for each key, exactly once per version."""
        increments_df = materialise(increments_df)
        combined_df = self.read(matching=increments_df, before=version).unionByName(
            increments_df
        )
        sums = [F.sum(name).alias(name) for name in self.values]
        self.upsert(combined_df.groupBy(*self.keys).agg(*sums), version)
