"""Ingest the shop licence lists from workbooks and PDFs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.paths import file_stem, has_extension
from tallyshire.plans.ingest.directory import build_zip_directory
from tallyshire.plans.licences.registry import build_registry, with_source_and_year
from tallyshire.plans.licences.shops import count_shops
from tallyshire.runtime import repartition_small_scan, run_concurrently
from tallyshire.sources.documents import (
    EXTRACTORS,
    Extractor,
    decode_documents,
    first_table_only,
    read_cells,
)
from tallyshire.sources.landing import Landing
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table
from tallyshire.sources.web_pages import read_pages


def document_tables_scan(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    pdf_extractor: Extractor = EXTRACTORS["pdf"],
) -> DataFrame:
    """Read all PDF pages and workbook sheets in a directory into one DataFrame of cell rows.

    Unreadable files, including empty ones, are quarantined.
    """
    files = Landing(spark, landing_dir).files(has_extension(*EXTRACTORS))
    return read_cells(
        files, Output(spark, output), {**EXTRACTORS, "pdf": pdf_extractor}
    )


def _read_first_tables(
    landing: Landing,
    out: Output,
    extractors: Mapping[str, Extractor],
    quarantine_name: str,
) -> DataFrame:
    first_table_extractors = {
        ext: first_table_only(extractor) for ext, extractor in extractors.items()
    }
    return read_cells(
        landing.files(has_extension(*first_table_extractors)),
        out,
        first_table_extractors,
        quarantine_name,
    )


def _extract_cells(
    landing: Landing, out: Output, extension: str, extractor: Extractor
) -> DataFrame:
    cells = _read_first_tables(landing, out, {extension: extractor}, extension)
    return cells.select("file_path", file_stem().alias("file_stem"), "row_idx", "cells")


def xlsx_grid_scan(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Read the first sheet of every workbook in a directory as rows of text cells.

    Unreadable files are quarantined.
    """
    return _extract_cells(
        Landing(spark, landing_dir), Output(spark, output), "xlsx", EXTRACTORS["xlsx"]
    )


def pdf_grid_scan(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    extractor: Extractor = EXTRACTORS["pdf"],
) -> DataFrame:
    """Read the first table of every PDF in a directory as rows of text cells.

    ``extractor`` parses a file's bytes into tables; if it raises, the file is quarantined.
    """
    return _extract_cells(
        Landing(spark, landing_dir), Output(spark, output), "pdf", extractor
    )


def shops_from_documents(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    pdf_extractor: Extractor = EXTRACTORS["pdf"],
) -> DataFrame:
    """Count shops per county and year directly from raw licence lists and ZIP directory pages.

    Unreadable files are quarantined, and licences with no matching county are reported.
    """
    landing = Landing(spark, landing_dir)
    out = Output(spark, output)
    extractors = {**EXTRACTORS, "pdf": pdf_extractor}
    registry, zip_codes = run_concurrently(
        spark,
        lambda: build_registry(
            _read_first_tables(landing, out, extractors, "documents")
        ),
        lambda: build_zip_directory(read_pages(landing), out),
    )
    return count_shops(registry, zip_codes, out)


def licence_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each licence file with its source, year, row count and failure reason, if any.

    ``grid_rows`` counts the rows of all pages and sheets, including titles and headers.
    Unreadable files must be downloaded again.
    """
    files = read_table(spark, data_dir, "licence_files")
    file_stats = (
        decode_documents(repartition_small_scan(files))
        .groupBy("file_path")
        .agg(
            F.count("row_idx").alias("grid_rows"),
            F.max("reason").alias("unreadable_because"),
        )
    )
    file_metadata = with_source_and_year(files.select("file_path"))
    return file_metadata.join(file_stats, "file_path", "left").fillna({"grid_rows": 0})
