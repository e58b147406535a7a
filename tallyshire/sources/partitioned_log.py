"""An append-only table with partition pruning, so that streams read only the data they need."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.sources.filesystem import list_child_names, create_overwrite_writer

MERGE_EVERY = 8


class PartitionedLog:
    """A log of numbered batches, each partitioned by a date or integer column.

    Compaction is tiered: every eight batches are merged into a run, every eight runs into a larger
    run, and so on. Write amplification and the number of directories per read therefore grow
    logarithmically with the number of batches. Rewriting the latest batch overwrites it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = partition_col

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, run any compaction that is due and return the batch's stored rows."""
        self._store(df, batch_id + 1, 1)
        end_batch, run_size = batch_id + 1, 1
        while end_batch % (run_size * MERGE_EVERY) == 0:
            run_paths = [
                self._folder(end_batch - idx * run_size, run_size)
                for idx in range(MERGE_EVERY)
            ]
            run_size *= MERGE_EVERY
            self._store(self._read(run_paths), end_batch, run_size)
        return self._read([self._folder(end_batch, 1)])

    def before(self, batch_id: int) -> DataFrame:
        """Read all earlier batches, pruned to the partitions that this batch wrote to."""
        affected_partitions = set(
            list_child_names(self.spark, self._folder(batch_id + 1, 1))
        )
        return self._read(list(self._runs_before(batch_id)), affected_partitions)

    def _runs_before(self, end_batch: int) -> Iterator[str]:
        run_size = 1
        while end_batch:
            while end_batch % (run_size * MERGE_EVERY) == 0:
                run_size *= MERGE_EVERY
            yield self._folder(end_batch, run_size)
            end_batch -= run_size

    def _store(self, df: DataFrame, end_batch: int, run_size: int) -> None:
        df = df.withColumn("part", F.col(self.column)).hint("rebalance", "part")
        create_overwrite_writer(df).partitionBy("part").parquet(
            self._folder(end_batch, run_size)
        )

    def _read(
        self, run_paths: list[str], partitions: Collection[str] | None = None
    ) -> DataFrame:
        partition_paths = [
            f"{run_path}/{name}"
            for run_path in run_paths
            for name in list_child_names(self.spark, run_path)
            if name.startswith("part=") and (partitions is None or name in partitions)
        ]
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def _folder(self, end_batch: int, run_size: int) -> str:
        return f"{self.path}/{end_batch - run_size:012d}-{end_batch - 1:012d}"
