"""Write job output: Parquet tables, JSON layers, quarantined rows and reports."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyshire.functions import quoted
from tallyshire.runtime import new_run_folder
from tallyshire.sources.filesystem import create_overwrite_writer, write_text
from tallyshire.sources.tables import table_path

log = logging.getLogger(__name__)


class Output:
    """An output directory with a fixed path for each result, so that reruns overwrite it.

    ``directory`` defaults to a new run directory in the cluster's shared storage. Tables follow
    the input table naming, so one job's output directory can be the next job's data directory.
    """

    def __init__(self, spark: SparkSession, directory: str | None = None):
        self.spark = spark
        self.folder = (
            new_run_folder(spark) if directory is None else str(directory).rstrip("/")
        )

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return "/".join((self.folder, *parts))

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet table ``name`` and return the stored rows."""
        path = table_path(self.folder, name)
        create_overwrite_writer(df).partitionBy(*partition_by).parquet(path)
        log.info("stored %s", path)
        return self._read_back(df, path, "parquet")

    def publish_json(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the JSON Lines dataset ``name``, keeping null fields, and return its rows."""
        path = self.path(name)
        writer = create_overwrite_writer(df).partitionBy(*partition_by)
        writer.json(path, ignoreNullFields=False)
        log.info("published %s", path)
        return self._read_back(df, path, "json")

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write rejected rows to the Parquet dataset ``quarantine/<name>``."""
        create_overwrite_writer(rejected_df).parquet(self.path("quarantine", name))

    def report(self, name: str, **metrics) -> None:
        """Log metrics and write them to ``reports/<name>.json``."""
        payload = json.dumps(metrics, ensure_ascii=False)
        log.info("%s: %s", name, payload)
        write_text(self.spark, self.path("reports", f"{name}.json"), payload + "\n")

    def _read_back(
        self, source_df: DataFrame, path: str, file_format: str
    ) -> DataFrame:
        # Restore the original column order, since Spark puts partition columns last.
        stored_df = self.spark.read.load(path, file_format, source_df.schema)
        return stored_df.selectExpr(*map(quoted, source_df.columns))
