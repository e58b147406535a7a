"""Data quality audits for the panel: duplicate keys, zero-filled nulls and county mismatches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.matching import nearest_within_one_edit
from tallyshire.operators.merge import union_with_source
from tallyshire.plans.panel.assembly import (
    KEYS,
    MEASURES,
    PanelInputs,
    panel_with_gaps,
    read_inputs,
)
from tallyshire.runtime import materialise
from tallyshire.sources.tables import read_table

# The county name column of each table whose names must match the population feed's.
NAME_COLUMNS = {
    "monthly_sales": "county",
    "monthly_tax": "county",
    "county_shapes": "name",
}


def audit_keys(inputs: PanelInputs) -> DataFrame:
    """Count each key's rows per source and the panel rows they produce after join fan-out."""
    source_keys = {name: df.select(*KEYS) for name, df in inputs._asdict().items()}
    return (
        union_with_source(source_keys, "source")
        .groupBy(*KEYS)
        .agg(
            *(
                F.expr(f"count_if(source = '{name}') AS {name}_rows")
                for name in source_keys
            )
        )
        .selectExpr(
            "*",
            " + ".join(f"int({name}_rows > 0)" for name in source_keys) + " AS sources",
            " * ".join(f"greatest({name}_rows, 1)" for name in source_keys)
            + " AS panel_rows",
        )
    )


def profile_missing_values(panel: DataFrame) -> DataFrame:
    """Count nulls and zeros per year and measure. ``panel`` must not be zero-filled."""
    stack_args = ", ".join(f"'{name}', {name} = 0" for name in MEASURES)
    return (
        panel.selectExpr(
            "year", f"stack({len(MEASURES)}, {stack_args}) AS (measure, is_zero)"
        )
        .groupBy("year", "measure")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("is_zero")).alias("missing"),
            F.count_if("is_zero").alias("zeros"),
        )
    )


def reconcile_names(
    reference_df: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each source's unmatched spellings, with the closest reference name if there is one.

    Each input DataFrame must have a single column of names.
    """
    reference_names = materialise(reference_df.toDF("name").dropna().distinct())
    unmatched = (
        union_with_source(
            {source: df.toDF("spelling") for source, df in sources.items()}, "source"
        )
        .filter("spelling IS NOT NULL")
        .groupBy("source", "spelling")
        .agg(F.count("*").alias("row_count"))
        .join(reference_names, F.col("spelling") == F.col("name"), "left_anti")
    )
    return nearest_within_one_edit(
        unmatched,
        _normalise_name("spelling"),
        reference_names.select(
            _normalise_name("name").alias("text"), F.col("name").alias("suggestion")
        ),
    )


def _normalise_name(column: str) -> Column:
    return F.trim(F.replace(F.lower(column), F.lit("county")))


def panel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per county-year and the duplicate keys that cause join fan-out."""
    return audit_keys(read_inputs(spark, data_dir, measures=()))


def panel_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's true zeros and zero-filled missing values per year and measure."""
    return profile_missing_values(panel_with_gaps(spark, data_dir))


def county_name_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county spellings that would not match in panel or map joins, and suggest corrections.

    Reference names come from the population feed. Fuzzy matching ignores case, surrounding spaces
    and the word "county", and then allows an edit distance of one.
    """
    reference_df = read_table(spark, data_dir, "population_by_age").select("county")
    sources = {
        table: read_table(spark, data_dir, table).select(column)
        for table, column in NAME_COLUMNS.items()
    }
    return reconcile_names(reference_df, sources)
