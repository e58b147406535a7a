"""Labour force and unemployment by area, annual and monthly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshire.functions.dates import is_valid_month, month_index, month_start
from tallyshire.functions.numbers import is_finite
from tallyshire.functions.text import county_name
from tallyshire.operators.validation import (
    Checks,
    filter_invalid_rows,
    filter_valid_rows,
)
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table

# Values of the source's periodtype column.
ANNUAL, MONTHLY = 1, 3
LABOUR_COLUMNS = ("laborforce", "emp", "unemp", "unemprate")

_FINAL_COUNTY_FILTER = "areatyname = 'County' AND prelim = 0 AND areaname IS NOT NULL"


def get_annual_county_labour(labour: DataFrame, *extra_columns: str) -> DataFrame:
    """Return final annual county rows. Adjusted series and revisions can cause duplicate keys."""
    return (
        labour.filter(
            f"periodtype = {ANNUAL} AND periodyear IS NOT NULL AND {_FINAL_COUNTY_FILTER}"
        )
        .withColumn("county", county_name("areaname"))
        .selectExpr("county", "periodyear AS year", *LABOUR_COLUMNS, *extra_columns)
    )


def get_monthly_labour(labour: DataFrame) -> DataFrame:
    """Return monthly rows with a valid month for all areas, adding a ``month_start`` date."""
    return filter_valid_rows(
        labour.filter(F.col("periodtype") == MONTHLY), _date_checks()
    ).select(
        "stateabbrv",
        "areatyname",
        "areaname",
        "area",
        month_start("periodyear", "period").alias("month_start"),
        "adjusted",
        "prelim",
        *LABOUR_COLUMNS,
    )


def compute_rolling_rate_stats(
    monthly_labour: DataFrame, months: int = 12
) -> DataFrame:
    """Compute the rolling mean and standard deviation of each county's unemployment rate.

    Uses final, unadjusted rates over a trailing window of ``months`` calendar months.
    """
    rates = (
        monthly_labour.filter(f"adjusted = 0 AND {_FINAL_COUNTY_FILTER}")
        .filter(is_finite("unemprate"))
        .groupBy(county_name("areaname").alias("county"), "month_start")
        .agg(F.avg("unemprate").alias("rate"))
    )
    # Aggregating to one row per county and month bounds the size of each window partition.
    trailing_window = (
        Window.partitionBy("county")
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - months, Window.currentRow)
    )
    return rates.select(
        "*",
        F.count("rate").over(trailing_window).alias("months"),
        F.avg("rate").over(trailing_window).alias("mean_rate"),
        F.stddev_samp("rate").over(trailing_window).alias("stddev_rate"),
    )


def _date_checks() -> Checks:
    return {"bad_month": is_valid_month("periodyear", "period")}


def county_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final annual labour statistics per county, including revised and adjusted rows."""
    return get_annual_county_labour(read_table(spark, data_dir, "area_unemployment"))


def monthly_unemployment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the monthly labour series for all areas, keyed by date like the revenue feeds.

    Monthly rows without a valid month are quarantined.
    """
    labour = read_table(spark, data_dir, "area_unemployment")
    invalid_rows = filter_invalid_rows(
        labour.filter(F.col("periodtype") == MONTHLY), _date_checks()
    )
    Output(spark, output).quarantine("area_unemployment", invalid_rows)
    return get_monthly_labour(labour)


def employment_stability(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return rolling unemployment statistics per county as a proxy for spending stability."""
    monthly_labour = get_monthly_labour(
        read_table(spark, data_dir, "area_unemployment")
    )
    return compute_rolling_rate_stats(monthly_labour, months)
