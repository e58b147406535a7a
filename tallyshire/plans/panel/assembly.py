"""Build, store and load the county-year panel."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import finite_or_null
from tallyshire.operators.merge import outer_merge, salted
from tallyshire.plans.economy.income import INCOME_COLUMNS, county_income
from tallyshire.plans.economy.labour import LABOUR_COLUMNS, county_unemployment
from tallyshire.plans.licences.shops import SOURCES, read_shop_counts
from tallyshire.plans.population.profile import (
    AGE_BINS,
    POPULATION_COLUMNS,
    profile_population,
)
from tallyshire.plans.revenue.annual import compute_annual_revenue, read_feeds
from tallyshire.plans.revenue.feeds import SALES, TAX
from tallyshire.runtime import run_concurrently
from tallyshire.sources.filesystem import is_complete
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table, table_path

PANEL_TABLE = "panel"
KEYS = ("county", "year")
CONSUMER_COLUMNS = tuple(f"expected_consumers_{ages.suffix}" for ages in AGE_BINS)
MEASURES = (
    *(f"consumer_fraction_{ages.suffix}" for ages in AGE_BINS),
    *CONSUMER_COLUMNS,
    *(f"{name}_{ages.suffix}" for name in POPULATION_COLUMNS for ages in AGE_BINS),
    "global_total_pop",
    *INCOME_COLUMNS,
    *SALES.amounts,
    *TAX.amounts,
    *LABOUR_COLUMNS,
    *SOURCES,
)
# The latest year that every source covers in full: the default for maps, reports and tests.
FOCUS_YEAR = 2018


class PanelInputs(NamedTuple):
    """The five sources at county-year grain. Only income and labour can have duplicate keys."""

    population: DataFrame
    income: DataFrame
    revenue: DataFrame
    labour: DataFrame
    shop: DataFrame


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    years: Sequence[int] | None = None,
    report_to: Output | None = None,
) -> PanelInputs:
    """Prepare the five sources concurrently, optionally reporting licences without a county.

    Some of the results are materialised, which blocks predicate pushdown and column pruning from
    later steps, so the required ``measures`` and ``years`` are specified up front.
    """

    def prune(source_df: DataFrame) -> DataFrame:
        return _select_measures_and_years(source_df, measures, years)

    population = read_table(spark, data_dir, "population_by_age")
    by_sex = any(name.startswith(("female_", "male_")) for name in measures)
    return PanelInputs(
        *run_concurrently(
            spark,
            lambda: prune(profile_population(population, by_sex=by_sex, years=years)),
            lambda: salted(prune(county_income(spark, data_dir))),
            lambda: prune(compute_annual_revenue(*read_feeds(spark, data_dir))),
            lambda: salted(prune(county_unemployment(spark, data_dir))),
            lambda: prune(read_shop_counts(spark, data_dir, report_to)),
        )
    )


def join_inputs(inputs: PanelInputs) -> DataFrame:
    """Full outer join the sources on county and year, with null for missing or invalid values."""
    joined = outer_merge(KEYS, inputs)
    if "unemprate" in joined.columns:
        joined = joined.withColumn("unemprate", finite_or_null("unemprate"))
    measure_exprs = [
        f"bigint({name}) AS {name}" if name in CONSUMER_COLUMNS else name
        for name in MEASURES
        if name in joined.columns
    ]
    return joined.selectExpr(*KEYS, *measure_exprs)


def assemble_panel(inputs: PanelInputs) -> DataFrame:
    """Join the sources and fill null measures with 0."""
    joined = join_inputs(inputs)
    return joined.fillna(0, joined.columns[len(KEYS) :])


def get_or_build_panel(spark: SparkSession, data_dir: str, out: Output) -> DataFrame:
    """Read the stored panel from ``data_dir``, or build it and write it to ``out`` if absent."""
    stored = _read_stored_panel(spark, data_dir)
    return county_year_panel(spark, data_dir, out.folder) if stored is None else stored


def read_panel_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read the given measures and years from the stored panel, or build only those if absent."""
    stored = _read_stored_panel(spark, data_dir)
    if stored is None:
        return assemble_panel(read_inputs(spark, data_dir, measures, years))
    return _select_measures_and_years(stored, measures, years)


def _read_stored_panel(spark: SparkSession, data_dir: str) -> DataFrame | None:
    path = table_path(data_dir, PANEL_TABLE)
    if not is_complete(spark, path):
        return None
    return spark.read.parquet(path).selectExpr(*KEYS, *MEASURES)


def _select_measures_and_years(
    df: DataFrame, measures: Sequence[str], years: Sequence[int] | None
) -> DataFrame:
    df = df.drop(*(name for name in df.columns if name not in (*KEYS, *measures)))
    return df if years is None else df.filter(F.col("year").isin(*years))


def county_year_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    write: bool = True,
    return_panel: bool = True,
    partition_by: Sequence[str] = (),
) -> DataFrame | None:
    """Join population, income, sales, tax, labour and shop counts on county and year.

    The panel is always rebuilt from the source tables and overwrites the stored one if ``write``
    is set. County names must match exactly, duplicate keys fan out to one row per combination,
    and missing values are filled with 0. Use `county_name_reconcile`, `panel_key_audit` and
    `panel_missing_profile`, respectively, to see where these cases occur.
    """
    panel = assemble_panel(read_inputs(spark, data_dir))
    if write:
        panel = Output(spark, output).store(PANEL_TABLE, panel, partition_by)
    return panel if return_panel else None


def panel_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with nulls preserved, for analyses that must distinguish missing from 0."""
    return join_inputs(read_inputs(spark, data_dir))
