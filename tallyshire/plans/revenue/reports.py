"""Reports that use only the sales feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshire.functions.numbers import is_finite, divide_if_positive
from tallyshire.operators.validation import filter_valid_rows
from tallyshire.plans.revenue.feeds import SALES, date_checks, county_and_date_checks
from tallyshire.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 99)


def annualise(sales: DataFrame) -> DataFrame:
    """Compute revenue per county and year, scaled to twelve months, and year-over-year growth."""
    valid_df = filter_valid_rows(sales, county_and_date_checks() | SALES.in_range())
    # Safe to broadcast: at most one row per four-digit year.
    coverage = F.broadcast(
        valid_df.groupBy("year").agg(F.max("month").alias("last_month"))
    )
    prior_year_window = (
        Window.partitionBy("county").orderBy("year").rangeBetween(-1, -1)
    )
    prior_year_rev = F.max("full_year_rev").over(prior_year_window)
    return (
        valid_df.groupBy("county", "year")
        .agg(F.sum(SALES.total()).alias("revenue"))
        .join(coverage, "year")
        .select("county", "year", "revenue", "last_month")
        .withColumn("full_year_rev", F.col("revenue") * 12.0 / F.col("last_month"))
        .withColumn("growth", divide_if_positive("full_year_rev", prior_year_rev) - 1)
    )


def annualised_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the revenue of partially reported years to twelve months to make years comparable.

    Coverage runs to the latest month reported by any county, so data up to August scales by 12/8.
    """
    return annualise(read_table(spark, data_dir, SALES.table))


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of monthly county sales per year and market.

    Each ``amount`` is a published value with a relative rank error of at most 1/10,000. Mergeable
    sketches avoid sorting a year's rows or moving them to a single task.
    """
    amounts = (
        filter_valid_rows(read_table(spark, data_dir, SALES.table), date_checks())
        .selectExpr("year", "med_sales AS med", "rec_sales AS rec")
        .unpivot("year", ["med", "rec"], "market", "amount")
        .filter(is_finite("amount"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        amounts.groupBy("year", "market")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("amount", probabilities, accuracy=10_000).alias(
                "amount"
            ),
        )
        .select(
            "year",
            "market",
            "value_count",
            F.inline(F.arrays_zip("percentile", "amount")),
        )
        .select("year", "market", "percentile", "value_count", "amount")
    )
