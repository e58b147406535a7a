"""Join and aggregate sales and tax by month and by year."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.merge import union_by_name
from tallyshire.operators.skew import join_many_to_many
from tallyshire.operators.validation import filter_invalid_rows, filter_valid_rows
from tallyshire.plans.revenue.feeds import (
    SALES,
    TAX,
    clean_feed,
    county_and_date_checks,
)
from tallyshire.runtime import run_concurrently
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the monthly sales and tax tables."""
    return read_table(spark, data_dir, SALES.table), read_table(
        spark, data_dir, TAX.table
    )


def aggregate_monthly(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Compute each feed's row count and dollar totals for every county-month in either feed."""
    checks = county_and_date_checks()
    keys = ["county", "year", "month"]
    combined = union_by_name(
        filter_valid_rows(df, checks | feed.in_range()).select(
            *keys, *feed.whole_dollars()
        )
        for df, feed in ((sales, SALES), (tax, TAX))
    )
    return combined.groupBy(*keys).agg(
        F.expr("count(med_sales) AS sales_rows"),
        F.expr("count(med_tax_rev) AS tax_rows"),
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in SALES.amounts + TAX.amounts
        ),
    )


def aggregate_annual(monthly: DataFrame) -> DataFrame:
    """Roll up `aggregate_monthly` output to the annual totals of a left join of sales and tax.

    That join repeats each sales row once per tax row in the same month, and vice versa.
    Weighting each sum by the other feed's row count gives the same totals without the fan-out.
    """
    return (
        monthly.filter("sales_rows > 0")
        .groupBy("county", "year")
        .agg(
            *(
                F.expr(f"sum({name} * greatest(tax_rows, 1)) AS {name}")
                for name in SALES.amounts
            ),
            *(F.expr(f"sum({name} * sales_rows) AS {name}") for name in TAX.amounts),
        )
    )


def compute_annual_revenue(sales: DataFrame, tax: DataFrame) -> DataFrame:
    """Compute medical and retail sales and tax for each county-year that has sales records."""
    return aggregate_annual(aggregate_monthly(sales, tax))


def build_quarantine_steps(
    sales: DataFrame, tax: DataFrame, out: Output
) -> list[Callable[[], None]]:
    """Return one step per feed to quarantine rows with no county or an invalid month or amount."""
    checks = county_and_date_checks()
    return [
        partial(
            out.quarantine,
            feed.table,
            filter_invalid_rows(df, checks | feed.in_range()),
        )
        for df, feed in ((sales, SALES), (tax, TAX))
    ]


def annual_sales_tax(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return medical and retail sales and tax per county and year.

    Tax is included only for months with sales, and duplicate rows within a month fan out;
    `sales_tax_reconciliation` reports both cases. Rows with a null county, an invalid month or an
    amount outside the bigint range are quarantined.
    """
    sales, tax = read_feeds(spark, data_dir)
    run_concurrently(spark, *build_quarantine_steps(sales, tax, Output(spark, output)))
    return compute_annual_revenue(sales, tax)


def monthly_sales_with_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to tax on county and month, giving the row detail of `annual_sales_tax`.

    The tax columns are null for months with no tax record.
    """
    sales, tax = (df.filter("county IS NOT NULL") for df in read_feeds(spark, data_dir))
    cleaned_feeds = clean_feed(sales, SALES), clean_feed(tax, TAX)
    return join_many_to_many(
        *cleaned_feeds, ["county", "month_start"], keep_unmatched=True
    )


def sales_tax_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched and duplicated months per county-year, and the tax the left join drops."""
    return (
        aggregate_monthly(*read_feeds(spark, data_dir))
        .groupBy("county", "year")
        .agg(
            F.expr("count_if(sales_rows > 0 AND tax_rows > 0) AS both_months"),
            F.expr("count_if(tax_rows = 0) AS sales_only_months"),
            F.expr("count_if(sales_rows = 0) AS tax_only_months"),
            F.expr("count_if(sales_rows > 1 OR tax_rows > 1) AS repeated_months"),
            F.expr("sum(if(sales_rows = 0, med_tax_rev + rec_tax_rev, 0)) AS lost_tax"),
        )
    )
