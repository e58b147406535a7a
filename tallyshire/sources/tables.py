"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory.

All columns are nullable and rows may be duplicated, unless a comment says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

_AREA_SCHEMA = (
    "stateabbrv string, areatyname string, areaname string, area bigint, periodyear int"
)

SCHEMAS = {
    # One published figure per county and month; "med" is medical and "rec" is retail.
    "monthly_sales": """
        county string, year int, month int, med_sales double, rec_sales double,
        med_blank_code string, rec_blank_code string, published_at timestamp""",
    "monthly_tax": """
        county string, year int, month int, med_tax_rev double, rec_tax_rev double,
        med_blank_code string, rec_blank_code string,
        med_remainderofstate_counties string, rec_remainderofstate_counties string,
        published_at timestamp""",
    "population_by_age": """
        county string, tract bigint, year int, age int,
        male_population bigint, female_population bigint, total_population bigint""",
    "area_income": f"{_AREA_SCHEMA}, incdesc string, income bigint, incrank int, population bigint",
    "area_unemployment": f"""
        {_AREA_SCHEMA}, published_at timestamp, periodtype int, pertypdesc string, period int,
        adjusted int, prelim int, benchmark int,
        laborforce bigint, emp bigint, unemp bigint, unemprate double""",
    # Rows extracted from the shop lists, unique by file, table and row.
    "licence_cells": "file_path string, table_idx int, row_idx bigint, cells array<string>",
    "zip_codes": "zip bigint, city string, county string",
    # Boundary polygons, unique by code. A null in both arrays separates two rings.
    "county_shapes": """
        code string, name string, state string, lons array<double>, lats array<double>""",
    # Raw downloads stored as rows, unique by their first column.
    "csv_files": "file_path string, body string",
    "licence_files": "file_path string, body binary",
    "zip_pages": "page_id bigint, url string, html string",
}


def table_path(directory: str, name: str) -> str:
    """Return the path of the named table within a directory."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: str | int = 64 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of up to about ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source expects a directory, but accepts a single file if matched by a glob.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
