"""Streaming job for licence workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tallyshire.plans.ingest.directory import build_zip_directory
from tallyshire.plans.licences.registry import build_registry
from tallyshire.plans.licences.shops import count_shops
from tallyshire.runtime import repartition_small_scan
from tallyshire.sources.documents import first_table_only, read_cells
from tallyshire.sources.keyed_table import KeyedTable
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table, stream_table
from tallyshire.sources.xlsx import sheet_tables
from tallyshire.streaming.runner import (
    process_available_batches,
    get_current_generation,
)

_COUNTS_SCHEMA = "county string, year int, med bigint, rec bigint"
_FIRST_SHEET_EXTRACTORS = {"xlsx": first_table_only(sheet_tables)}


def stream_shop_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count shops per county and year as workbooks arrive.

    Each workbook has its own header, so each micro-batch is counted independently and added to
    the stored counts. PDFs are skipped because one may depend on the header of another that has
    not arrived yet. Unreadable files are quarantined per batch.
    """
    out = get_current_generation(
        Output(spark, output), "shop_counts", data_dir, "licence_files"
    )
    zip_directory = build_zip_directory(read_table(spark, data_dir, "zip_pages"), out)
    table = KeyedTable(
        spark, out.path("shop_counts"), _COUNTS_SCHEMA, ["county", "year"]
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        quarantine_path = f"workbooks/batch={batch_id}"
        cells_df = read_cells(
            repartition_small_scan(files_df),
            out,
            _FIRST_SHEET_EXTRACTORS,
            quarantine_path,
        )
        table.add(count_shops(build_registry(cells_df), zip_directory), batch_id)

    process_available_batches(
        stream_table(spark, data_dir, "licence_files"),
        out,
        "shop_counts",
        process_batch,
    )
    return table.read()
