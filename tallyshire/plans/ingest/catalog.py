"""Catalogue the CSV files in a landing directory as named tables, without predefined schemas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshire.functions import quoted
from tallyshire.functions.paths import file_name
from tallyshire.operators.bounded import collect_bounded
from tallyshire.runtime import materialise
from tallyshire.sources.csv_files import to_text_table, parse_field, read_records
from tallyshire.sources.landing import Landing

MAX_CATALOG_COLUMNS = 1_000_000


def dataset_name() -> Column:
    """Derive the dataset name from the file name: any ``sales.csv`` maps to ``sales_df``."""
    return F.regexp_replace(file_name(), r"\.csv\z", "_df")


def profile_records(records: DataFrame) -> DataFrame:
    """Profile each dataset column: file count, dataset row count, non-null count, total length."""
    cells = records.select(
        dataset_name().alias("dataset"),
        "header",
        "fields",
        "is_header",
        F.posexplode_outer("header").alias("at", "column_name"),
    ).filter("array_position(header, column_name) = at + 1")
    value = F.when(~F.col("is_header"), parse_field("get(fields, at)"))
    column_stats = cells.groupBy("dataset", "column_name").agg(
        F.count_if("is_header").alias("files"),
        # Every record has exactly one first column, so these counts sum to the dataset's row count.
        F.expr("count_if(at = 0 AND NOT is_header) AS row_count"),
        F.count(value).alias("filled"),
        F.zeroifnull(F.sum(F.length(value))).alias("total_chars"),
    )
    return column_stats.withColumn(
        "row_count", F.sum("row_count").over(Window.partitionBy("dataset"))
    )


def load_catalog_tables(landing: Landing, profile: DataFrame) -> dict[str, DataFrame]:
    """Return a lazy DataFrame of string columns per profiled dataset, reading only its files."""
    column_names = profile.select("dataset", "column_name")
    columns_by_dataset: dict[str, list[str]] = {}
    for dataset, column in sorted(
        collect_bounded(column_names, MAX_CATALOG_COLUMNS, "CSV columns")
    ):
        columns_by_dataset.setdefault(dataset, []).append(column)
    return {
        dataset: to_text_table(
            read_records(landing, dataset.removesuffix("_df") + ".csv"), header
        )
        for dataset, header in columns_by_dataset.items()
    }


def csv_catalog_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register each CSV dataset as a temporary view ``<stem>_df`` and return the column profile."""
    landing = Landing(spark, landing_dir)
    profile = materialise(profile_records(read_records(landing)))
    for name, table in load_catalog_tables(landing, profile).items():
        table.createOrReplaceTempView(quoted(name))
    return profile
