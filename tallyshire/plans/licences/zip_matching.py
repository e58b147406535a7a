"""Data quality checks for the ZIP lookup: match rates, reject reasons and county imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.text import normalize_text, leading_number, zip_number
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.plans.licences.registry import build_registry, licence_registry
from tallyshire.plans.licences.shops import build_zip_county_lookup, zip_join_key
from tallyshire.sources.tables import read_table


def with_zip_match_count(registry: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Add ``listings``, the count of matching directory rows with a county (null if ZIP unknown)."""
    match_counts = zip_codes.groupBy(F.col("zip").alias("zip_key")).agg(
        F.count("county").alias("listings")
    )
    keyed_df = registry.select("*", zip_join_key())
    return keyed_df.join(prepare_lookup(match_counts), "zip_key", "left").drop(
        "zip_key"
    )


def find_unmatched_licences(registry: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Return the licences with no matching county, each with a reject ``reason``."""
    reason = (
        F.when(F.col("zip").isNull() | F.col("zip").rlike(r"\A\s*\z"), "missing")
        .when(zip_number("zip").isNull(), "malformed")
        .when(F.col("listings") == 0, "no_county")
        .otherwise("unknown")
    )
    unmatched_df = with_zip_match_count(registry, zip_codes).filter(
        "coalesce(listings, 0) = 0"
    )
    return unmatched_df.withColumn("reason", reason).drop("listings")


def impute_missing_counties(rejects: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Impute unambiguous counties from the ZIP's leading digits, falling back to the city."""
    keyed_df = rejects.select(
        "file_path",
        "row_idx",
        leading_number("zip").alias("digits"),
        normalize_text("city").alias("city"),
    )
    for key_name, key_expr in (
        ("digits", F.col("zip")),
        ("city", normalize_text("city")),
    ):
        keyed_df = keyed_df.join(
            prepare_lookup(_build_unique_county_lookup(zip_codes, key_expr, key_name)),
            key_name,
            "left",
        )
    method = (
        F.when(F.col("county_by_digits").isNotNull(), "digits")
        .when(F.col("county_by_city").isNotNull(), "city")
        .otherwise("none")
    )
    county = F.coalesce("county_by_digits", "county_by_city")
    return keyed_df.select(
        "file_path", "row_idx", county.alias("county"), method.alias("method")
    )


def reconcile_row_counts(cells: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Reconcile each file's input row count with its extracted and matched licence counts."""
    input_counts = cells.groupBy("file_path").agg(
        F.count("*").alias("grid_rows"),
        F.count_if(F.col("table_idx") != 0).alias("other_table_rows"),
    )
    match_counts = (
        with_zip_match_count(build_registry(cells), zip_codes)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("licences"),
            F.count_if(F.col("listings") >= 1).alias("matched"),
            F.count_if(F.col("listings") >= 2).alias("multiplied"),
        )
    )
    loss_rate = F.try_divide(F.col("licences") - F.col("matched"), "licences")
    return (
        input_counts.join(match_counts, "file_path", "left")
        .fillna(0)
        .withColumn("loss_rate", loss_rate)
    )


def _build_unique_county_lookup(
    zip_codes: DataFrame, key_expr: Column, key_name: str
) -> DataFrame:
    """Build a key-to-county lookup, keeping only keys that map to exactly one county."""
    return (
        zip_codes.groupBy(key_expr.alias(key_name))
        .agg(F.min("county").alias("first"), F.max("county").alias("last"))
        .filter(F.col("first") == F.col("last"))
        .select(key_name, F.col("first").alias(f"county_by_{key_name}"))
    )


def licence_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each licence to every county for its ZIP, giving the detail behind `shops_by_year`.

    ``listings`` is the number of matching directory rows, and so how many times the shop counts.
    """
    registry = licence_registry(spark, data_dir)
    county_lookup = build_zip_county_lookup(read_table(spark, data_dir, "zip_codes"))
    return (
        registry.select("*", zip_join_key())
        .join(county_lookup, "zip_key")
        .drop("zip_key")
    )


def licence_zip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licences rejected by the ZIP lookup as missing, malformed, no_county or unknown."""
    zip_codes = read_table(spark, data_dir, "zip_codes")
    rejects = find_unmatched_licences(licence_registry(spark, data_dir), zip_codes)
    return rejects.select(
        "file_path", "row_idx", "source", "year", "licensee", "zip", "reason"
    )


def licence_zip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute counties for unmatched licences from leading ZIP digits, falling back to the city."""
    zip_codes = read_table(spark, data_dir, "zip_codes")
    return impute_missing_counties(
        find_unmatched_licences(licence_registry(spark, data_dir), zip_codes), zip_codes
    )


def licence_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per shop list, accounting for ignored, dropped, matched and unmatched rows."""
    cells = read_table(spark, data_dir, "licence_cells")
    return reconcile_row_counts(cells, read_table(spark, data_dir, "zip_codes"))
