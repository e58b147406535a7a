"""Load CSV files from the landing directory into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshire.operators.merge import union_by_name
from tallyshire.operators.validation import (
    Checks,
    filter_invalid_rows,
    filter_valid_rows,
)
from tallyshire.plans.revenue.feeds import SALES, clean_feed, date_checks
from tallyshire.runtime import run_concurrently, materialise
from tallyshire.sources.csv_files import apply_schema, read_records
from tallyshire.sources.landing import Landing
from tallyshire.sources.output import Output
from tallyshire.sources.tables import SCHEMAS


def read_typed_records(landing: Landing, table: str) -> DataFrame:
    """Read all ``<table>.csv`` files with the table's schema, materialised to avoid reparsing."""
    records = read_records(landing, f"{table}.csv")
    return materialise(apply_schema(records, StructType.fromDDL(SCHEMAS[table])))


def load_csv_table(landing: Landing, table: str, out: Output) -> DataFrame:
    """Write an input table from its CSV files, quarantining records with invalid numbers."""
    records = read_typed_records(landing, table)
    valid_rows = filter_valid_rows(records, _numeric_checks()).drop(
        "file_path", "fields", "valid_numbers"
    )
    stored, _ = run_concurrently(
        out.spark,
        lambda: out.store(table, valid_rows),
        lambda: _quarantine(
            filter_invalid_rows(records, _numeric_checks()), f"{table}_csv", out
        ),
    )
    return stored


def _numeric_checks() -> Checks:
    return {"bad_number": F.col("valid_numbers")}


def _quarantine(invalid_rows: DataFrame, name: str, out: Output) -> None:
    out.quarantine(name, invalid_rows.select("file_path", "fields", "reason"))


def sales_csv_ingest(
    spark: SparkSession, landing_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the sales CSV files and return every record with its ``status``.

    Records with status ``ok`` overwrite the ``ingested_sales`` table. Those with ``bad_number``,
    ``bad_month`` or ``oversized_amount`` overwrite the quarantine, with file path and raw fields.
    """
    out = Output(spark, output)
    records = read_typed_records(Landing(spark, landing_dir), SALES.table)
    valid_rows = clean_feed(
        filter_valid_rows(records, _numeric_checks()), SALES, "file_path"
    )
    invalid_rows = filter_invalid_rows(
        records, _numeric_checks() | date_checks() | SALES.in_range()
    )
    stored, _ = run_concurrently(
        spark,
        lambda: out.store("ingested_sales", valid_rows),
        lambda: _quarantine(invalid_rows, "ingested_sales", out),
    )
    status_dfs = [
        stored.withColumn("status", F.lit("ok")),
        invalid_rows.selectExpr("file_path", "county", "reason AS status"),
    ]
    return union_by_name(status_dfs).select(
        "file_path", "county", "month_start", *SALES.amounts, "status"
    )
