"""Year-over-year licence changes: SCD Type 2 history and churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.series import find_consecutive_runs
from tallyshire.plans.licences.registry import licence_registry
from tallyshire.plans.licences.shops import count_licences_by_zip
from tallyshire.runtime import materialise
from tallyshire.sources.tables import read_table

TRACKED_FIELDS = ("licensee", "address", "zip")


def filter_numbered_licences(registry: DataFrame) -> DataFrame:
    """Return the entries that have a licence number."""
    return registry.filter(F.col("license_num") != "")


def build_scd2_history(registry: DataFrame) -> DataFrame:
    """Return one row per licence and run of consecutive years with unchanged tracked fields."""
    first_entry = F.min(F.struct("file_path", "row_idx", *TRACKED_FIELDS)).alias(
        "entry"
    )
    snapshots = (
        filter_numbered_licences(registry)
        .groupBy("license_num", "year")
        .agg(first_entry)
    )
    snapshots = snapshots.select("license_num", "year", "entry.*")
    versions = materialise(
        find_consecutive_runs(snapshots, ["license_num", *TRACKED_FIELDS], "year")
    )
    is_current = F.col("last_year") == versions.agg(F.max("last_year")).scalar()
    return versions.select(
        "license_num",
        "first_year",
        "last_year",
        *TRACKED_FIELDS,
        is_current.alias("is_current")
    )


def count_churn(registry: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Count opened, continued and closed licences per county, source and year.

    Each entry is emitted for both its own year and the next, so consecutive years can be compared
    in one aggregation instead of a self-join.
    """
    licence_keys = ["county", "source", "license_num"]
    county_licences = count_licences_by_zip(
        filter_numbered_licences(registry),
        zip_codes,
        by=["source", "year", "license_num"],
    )
    churn = materialise(
        county_licences.selectExpr(
            *licence_keys, "stack(2, year, true, year + 1, false) AS (year, is_own)"
        )
        .groupBy(*licence_keys, "year")
        .agg(
            F.expr("any(is_own) AS listed_now"),
            F.expr("any(NOT is_own) AS listed_before"),
        )
        .groupBy("county", "source", "year")
        .agg(
            F.expr("count_if(NOT listed_before) AS opened"),
            F.expr("count_if(listed_now AND listed_before) AS continued"),
            F.expr("count_if(NOT listed_now) AS closed"),
        )
    )
    # Safe to broadcast: at most one row per four-digit year.
    comparable_years = F.broadcast(
        churn.groupBy("year")
        .agg(
            F.expr(
                "sum(opened + continued) > 0 AND sum(continued + closed) > 0 AS has_both"
            )
        )
        .filter("has_both")
    )
    return churn.join(comparable_years, "year", "left_semi").select(*churn.columns)


def licence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each licence's owner and location, with validity years."""
    return build_scd2_history(licence_registry(spark, data_dir))


def licence_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year counts of opened, continued and closed licences per county.

    A year is reported only if both it and the previous year have numbered licences.
    """
    return count_churn(
        licence_registry(spark, data_dir), read_table(spark, data_dir, "zip_codes")
    )
