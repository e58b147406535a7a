"""Validate and clean the monthly sales and tax feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.dates import is_valid_month, month_start
from tallyshire.functions.numbers import exceeds_bigint_range, whole
from tallyshire.operators.encoding import fit_one_hot
from tallyshire.operators.validation import (
    Checks,
    filter_invalid_rows,
    filter_valid_rows,
)
from tallyshire.runtime import run_concurrently
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table


@dataclass(frozen=True)
class Feed:
    """A monthly table with one amount column each for the medical and retail markets."""

    table: str
    amounts: tuple[str, str]

    def in_range(self) -> Checks:
        """Return the check that neither amount exceeds the bigint range."""
        medical, retail = self.amounts
        return {
            "oversized_amount": ~(
                exceeds_bigint_range(medical) | exceeds_bigint_range(retail)
            )
        }

    def whole_dollars(self) -> list[Column]:
        """Truncate both amounts to whole dollars before any aggregation, so 10.9 + 10.9 is 20."""
        return [whole(amount).alias(amount) for amount in self.amounts]

    def total(self) -> Column:
        """Return the sum of the medical and retail amounts, each truncated to whole dollars."""
        medical, retail = self.amounts
        return whole(medical) + whole(retail)


SALES = Feed("monthly_sales", ("med_sales", "rec_sales"))
TAX = Feed("monthly_tax", ("med_tax_rev", "rec_tax_rev"))
# Reason codes for blank amounts: NS for no shops, WH for withheld, PN for pending.
BLANK_CODE_COLUMNS = ("med_blank_code", "rec_blank_code")


def date_checks() -> Checks:
    """Return the check that a row has a valid month."""
    return {"bad_month": is_valid_month()}


def county_and_date_checks() -> Checks:
    """Return the checks that a row has a non-null county and a valid month."""
    return {"no_county": F.col("county").isNotNull(), **date_checks()}


def clean_feed(df: DataFrame, feed: Feed, *extra_cols: Column | str) -> DataFrame:
    """Select county, month_start, whole-dollar amounts and ``extra_cols`` from the valid rows."""
    return filter_valid_rows(df, date_checks() | feed.in_range()).select(
        "county", month_start().alias("month_start"), *feed.whole_dollars(), *extra_cols
    )


def monthly_sales_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly sales in whole dollars, with the blank codes one-hot encoded.

    ``med_flags`` and ``rec_flags`` hold one indicator per blank code. The codes depend on the
    data, so their names are reported as ``sales_indicators``. Duplicates and restatements are
    kept. Rows with an invalid month or an amount outside the bigint range are quarantined.
    """
    sales = read_table(spark, data_dir, SALES.table)
    out = Output(spark, output)
    checks = date_checks() | SALES.in_range()
    (med_encoder, rec_encoder), _ = run_concurrently(
        spark,
        lambda: fit_one_hot(filter_valid_rows(sales, checks), BLANK_CODE_COLUMNS),
        lambda: out.quarantine(SALES.table, filter_invalid_rows(sales, checks)),
    )
    out.report(
        "sales_indicators", med_flags=med_encoder.names, rec_flags=rec_encoder.names
    )
    flags = med_encoder.flags().alias("med_flags"), rec_encoder.flags().alias(
        "rec_flags"
    )
    return clean_feed(sales, SALES, *flags)


def monthly_tax_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly tax in whole dollars, dropping the blank codes and pooled county lists.

    Duplicates and restatements are kept. Rows with an invalid month or an amount outside the
    bigint range are quarantined.
    """
    tax = read_table(spark, data_dir, TAX.table)
    Output(spark, output).quarantine(
        TAX.table, filter_invalid_rows(tax, date_checks() | TAX.in_range())
    )
    return clean_feed(tax, TAX)


def monthly_tax_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly tax with a 0/1 column per observed blank code, such as ``med_blank_code_NS``.

    The ``tax_indicators`` report maps each column to its code.
    """
    tax = read_table(spark, data_dir, TAX.table)
    med_encoder, rec_encoder = fit_one_hot(
        filter_valid_rows(tax, date_checks() | TAX.in_range()), BLANK_CODE_COLUMNS
    )
    Output(spark, output).report(
        "tax_indicators", **med_encoder.columns, **rec_encoder.columns
    )
    return clean_feed(tax, TAX, *med_encoder.indicators(), *rec_encoder.indicators())
