"""Licence ownership: market concentration, distinct owner counts and large chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.text import normalize_text
from tallyshire.plans.licences.registry import licence_registry
from tallyshire.plans.licences.shops import SOURCES, count_licences_by_zip
from tallyshire.sources.tables import read_table

# A theta sketch of 2**14 entries is exact up to that many owners, with about 0.8% error beyond.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 1/4000 of the total entries.
MAX_TRACKED_OWNERS = 10_000


def with_normalised_owner(registry: DataFrame) -> DataFrame:
    """Keep entries with a licensee and add its trimmed, case-normalised name as ``owner``."""
    return registry.filter(F.trim("licensee") != "").withColumn(
        "owner", normalize_text("licensee")
    )


def measure_concentration(registry: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Compute the top owner, its share and the Herfindahl-Hirschman index per county and year."""
    shops_per_owner = (
        count_licences_by_zip(
            with_normalised_owner(registry), zip_codes, by=["year", "owner"]
        )
        .groupBy("county", "year", "owner")
        .agg(F.sum("pairs").alias("held"))
    )
    total_shops = F.sum("held")
    return shops_per_owner.groupBy("county", "year").agg(
        total_shops.alias("shops"),
        F.count("*").alias("owners"),
        F.min_by("owner", F.struct(-F.col("held"), "owner")).alias("top_owner"),
        (F.max("held") / total_shops).alias("top_share"),
        (F.sum(F.pow("held", 2)) / F.pow(total_shops, 2)).alias("hhi"),
    )


def estimate_owner_counts(registry: DataFrame) -> DataFrame:
    """Count entries and estimate distinct owners per year and source, with an "all" rollup."""
    sketches = (
        with_normalised_owner(registry)
        .filter(F.col("source").isin(*SOURCES))
        .groupBy("year", "source")
        .agg(
            F.count("*").alias("licences"),
            F.theta_sketch_agg("owner", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    approx_owner_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    return (
        sketches.withColumn("source", F.explode(F.array("source", F.lit("all"))))
        .groupBy("year", "source")
        .agg(F.sum("licences").alias("licences"), approx_owner_count.alias("owners"))
    )


def find_frequent_owners(registry: DataFrame, one_in: int = 200) -> DataFrame:
    """Find owners with at least ``1 / one_in`` of all entries, and possibly some slightly below.

    Each task emits one fixed-size sketch, so the owner rows are never shuffled. The threshold is
    75% of the target share, a margin wider than the sketch's error bound.
    """
    if not 1 <= one_in <= MAX_TRACKED_OWNERS // 10:
        raise ValueError(f"one_in must be between 1 and {MAX_TRACKED_OWNERS // 10}")
    return (
        with_normalised_owner(registry)
        .selectExpr(
            f"approx_top_k(owner, {2 * one_in}, {MAX_TRACKED_OWNERS}) AS leaders",
            "count(*) AS total_entries",
        )
        .selectExpr("inline(leaders) AS (owner, entries)", "total_entries")
        .filter(F.col("entries") >= 0.75 * F.col("total_entries") / one_in)
    )


def licensee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop ownership concentration metrics per county and year."""
    zip_codes = read_table(spark, data_dir, "zip_codes")
    return measure_concentration(licence_registry(spark, data_dir), zip_codes)


def approx_distinct_licensees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct shop owners per year and source."""
    return estimate_owner_counts(licence_registry(spark, data_dir))


def approx_frequent_licensees(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Return the most frequent owners (large chains) with their approximate entry counts."""
    return find_frequent_owners(licence_registry(spark, data_dir), one_in)
