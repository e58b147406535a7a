"""Market features derived from the panel, and the modelling set used for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyshire.functions.numbers import row_sum, integer_divide_or_zero
from tallyshire.plans.licences.shops import SOURCES
from tallyshire.plans.panel.assembly import (
    CONSUMER_COLUMNS,
    KEYS,
    read_panel_slice,
    get_or_build_panel,
)
from tallyshire.plans.revenue.feeds import SALES
from tallyshire.sources.output import Output

MODELING_TABLE = "modeling_set"
FEATURES = (
    "global_total_pop",
    "median_household_income",
    "per_capita_personal_income",
    "unemprate",
    "total_expected_consumers",
    "med",
    "rec",
)
LABEL = "total_rev"


def add_market_features(panel: DataFrame) -> DataFrame:
    """Add total revenue and sales per shop, and replace per-bin consumers with their total."""
    revenue = row_sum(SALES.amounts)
    features = {
        "total_expected_consumers": row_sum(CONSUMER_COLUMNS),
        "total_rev": revenue,
        "rec_sales_per_shop": integer_divide_or_zero("rec_sales", "rec"),
        "med_sales_per_shop": integer_divide_or_zero("med_sales", "med"),
        "total_sales_per_shop": integer_divide_or_zero(revenue, row_sum(SOURCES)),
    }
    return panel.withColumns(features).drop(*CONSUMER_COLUMNS)


def select_model_columns(features: DataFrame) -> DataFrame:
    """Select the key, feature and label columns."""
    return features.selectExpr(*KEYS, *FEATURES, LABEL)


def select_labelled_rows(features: DataFrame) -> DataFrame:
    """Select the key, feature and label columns for county-years with positive revenue."""
    return select_model_columns(features).filter(f"{LABEL} > 0")


def store_modeling_set(panel: DataFrame, out: Output) -> DataFrame:
    """Build the modelling set from a panel, overwrite the stored table and return its rows."""
    return out.store(MODELING_TABLE, select_labelled_rows(add_market_features(panel)))


def read_model_columns(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the panel's key, feature and label columns, optionally filtered to ``years``."""
    measures = (*FEATURES, *CONSUMER_COLUMNS, *SALES.amounts)
    return select_model_columns(
        add_market_features(read_panel_slice(spark, data_dir, measures, years))
    )


def market_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored panel with total consumers, total revenue and whole-dollar sales per shop.

    Revenue is sales excluding tax. Sales per shop are 0 where there are no shops.
    """
    return add_market_features(
        get_or_build_panel(spark, data_dir, Output(spark, output))
    )


def modeling_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the keys, seven features and label of county-years with positive revenue."""
    out = Output(spark, output)
    return store_modeling_set(get_or_build_panel(spark, data_dir, out), out)
