"""Validation of the population feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.plans.population.profile import AGE_BINS, POPULATION_COLUMNS, AgeBin
from tallyshire.sources.tables import read_table


def audit_population(
    population: DataFrame, bins: Sequence[AgeBin] = AGE_BINS
) -> DataFrame:
    """Count data quality issues per county and year. Null keys form their own groups.

    Tract and age are nearly unique per row, so a distinct count would shuffle the whole feed.
    Instead, each block of 64 ages is first aggregated into a bigint bitmap.
    """
    min_age = bins[0].youngest
    max_age = bins[-1].oldest
    female, male, total = map(F.col, POPULATION_COLUMNS)
    is_incomplete = female.isNull() | male.isNull() | total.isNull()
    is_mismatched = ~is_incomplete & ~F.try_add(female, male).eqNullSafe(total)
    is_binned = F.col("age").between(min_age, max_age).eqNullSafe(True)
    block = F.shiftright("age", 6)
    age_bit = F.expr("shiftleft(1L, coalesce(age, 0) & 63)")

    block_stats = population.groupBy(
        "county", "year", "tract", block.alias("block")
    ).agg(
        F.count("*").alias("rows"),
        F.bit_or(age_bit).alias("ages"),
        F.bit_or(F.when(is_binned, age_bit)).alias("binned_ages"),
        F.count_if(~is_binned).alias("unbinned_rows"),
        F.zeroifnull(F.sum(F.when(~is_binned, total))).alias("unbinned_people"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        F.count_if(is_mismatched).alias("mismatched_rows"),
    )
    distinct_ages_expr = " + ".join(
        f"bit_count(coalesce(bit_or(binned_ages) FILTER (WHERE block = {block}), 0))"
        for block in range(min_age // 64, max_age // 64 + 1)
    )
    issue_columns = (
        "unbinned_rows",
        "unbinned_people",
        "incomplete_rows",
        "mismatched_rows",
    )
    return block_stats.groupBy("county", "year").agg(
        F.sum("rows").alias("row_count"),
        F.expr(f"bigint({distinct_ages_expr}) AS distinct_ages"),
        *(F.sum(name).alias(name) for name in issue_columns),
        F.sum(F.col("rows") - F.bit_count("ages")).alias("repeated_rows"),
    )


def population_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows outside the age bins, mismatched totals and duplicates per county and year."""
    return audit_population(read_table(spark, data_dir, "population_by_age"))
