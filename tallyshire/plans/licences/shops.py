"""Shop counts per county, from licences joined to the ZIP directory.

Both sides are pre-aggregated to counts per ZIP before the join, so skewed ZIPs and duplicate
directory rows do not cause a row explosion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.text import zip_number
from tallyshire.plans.licences.registry import licence_registry
from tallyshire.runtime import materialise
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table

SOURCES = ("med", "rec")


def zip_join_key() -> Column:
    """Return a licence's numeric ZIP join key, or 0 if the ZIP is missing or malformed."""
    return F.coalesce(zip_number("zip"), F.lit(0)).alias("zip_key")


def build_zip_county_lookup(zip_codes: DataFrame) -> DataFrame:
    """Return distinct ZIP and county pairs, with their directory row count as ``listings``."""
    return (
        zip_codes.filter("zip IS NOT NULL AND county IS NOT NULL")
        .groupBy(F.col("zip").alias("zip_key"), "county")
        .agg(F.expr("count(*) AS listings"))
    )


def count_licences_by_zip(
    registry: DataFrame, zip_codes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count matching ``pairs`` of licence and directory row per county, ZIP and ``by`` columns."""
    entry_counts = registry.groupBy(zip_join_key(), *by).agg(
        F.count("*").alias("entries")
    )
    matched_df = entry_counts.join(build_zip_county_lookup(zip_codes), "zip_key")
    return matched_df.selectExpr("county", *by, "entries * listings AS pairs")


def aggregate_shop_counts(
    registry: DataFrame,
    zip_codes: DataFrame,
    named_only: bool = True,
    once_per_county: bool = False,
) -> DataFrame:
    """Count shops by source, and total ``licences``, per county and year.

    Unmatched licences are grouped under a null county. By default, an entry counts as a shop only
    if it has a licensee, and is counted once per directory row for its ZIP.
    """
    count_col = "licensee" if named_only else "*"
    zip_counts = registry.groupBy(zip_join_key(), "year").agg(
        *(
            F.expr(f"count({count_col}) FILTER (WHERE source = '{s}') AS {s}")
            for s in SOURCES
        ),
        F.expr("count(*) AS licences"),
    )
    multiplier = "1" if once_per_county else "listings"
    return (
        zip_counts.join(build_zip_county_lookup(zip_codes), "zip_key", "left")
        .groupBy("county", "year")
        .agg(
            *(
                F.expr(f"sum({source} * {multiplier}) AS {source}")
                for source in SOURCES
            ),
            F.expr("sum(licences) AS licences"),
        )
    )


def select_matched_shop_counts(shop_counts: DataFrame) -> DataFrame:
    """Select medical and retail counts for matched counties from `aggregate_shop_counts` output."""
    return shop_counts.filter("county IS NOT NULL").drop("licences")


def count_shops(
    registry: DataFrame, zip_codes: DataFrame, out: Output | None = None
) -> DataFrame:
    """Count shops per county and year, reporting the unmatched licence count to ``out`` if given."""
    shop_counts = aggregate_shop_counts(registry, zip_codes)
    if out is not None:
        shop_counts = materialise(shop_counts)
        unmatched_total = shop_counts.filter("county IS NULL").agg(
            F.zeroifnull(F.sum("licences"))
        )
        out.report("licence_matching", without_county=unmatched_total.first()[0])
    return select_matched_shop_counts(shop_counts)


def read_shop_counts(
    spark: SparkSession, data_dir: str, out: Output | None = None
) -> DataFrame:
    """Read the licence and ZIP tables from ``data_dir`` and apply `count_shops`."""
    zip_codes = read_table(spark, data_dir, "zip_codes")
    return count_shops(licence_registry(spark, data_dir), zip_codes, out)


def shops_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count medical and retail shops per county and year.

    The 2015 lists have no licensee field, so that year's counts are 0; `shops_all_pages` includes
    those shops. The number of licences with no matching county is reported as ``licence_matching``.
    """
    return read_shop_counts(spark, data_dir, Output(spark, output))


def shops_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shops across all PDF pages and all entries, once per county that matches their ZIP."""
    registry = licence_registry(spark, data_dir, all_pages=True)
    zip_codes = read_table(spark, data_dir, "zip_codes")
    return select_matched_shop_counts(
        aggregate_shop_counts(
            registry, zip_codes, named_only=False, once_per_county=True
        )
    )
