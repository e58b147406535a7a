"""Parse the ZIP code directory from fetched web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.validation import filter_invalid_rows, filter_valid_rows
from tallyshire.runtime import materialise
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table
from tallyshire.sources.web_pages import extract_first_table_cells

HEADER_ROW_COUNT = 3


def build_zip_directory(pages: DataFrame, out: Output) -> DataFrame:
    """Extract ZIP, city and county from each table row, quarantining rows without a numeric ZIP."""
    rows = materialise(
        extract_first_table_cells(pages).filter(F.col("row_idx") >= HEADER_ROW_COUNT)
    )
    checks = {"bad_zip": F.get("cells", 0).rlike(r"\A[0-9]{1,15}\z")}
    out.quarantine("directory_rows", filter_invalid_rows(rows, checks))
    return filter_valid_rows(rows, checks).selectExpr(
        "try_cast(get(cells, 0) AS bigint) AS zip",
        "nullif(get(cells, 1), '') AS city",
        "nullif(get(cells, 2), '') AS county",
    )


def html_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first table of each fetched page as rows of text cells, including headers."""
    return extract_first_table_cells(read_table(spark, data_dir, "zip_pages"))


def zip_county_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ZIP-to-county mapping from the fetched pages. Rows are not deduplicated."""
    pages = read_table(spark, data_dir, "zip_pages")
    return build_zip_directory(pages, Output(spark, output)).drop("city")
