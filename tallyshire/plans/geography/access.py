"""Retail access per county, measured in hops on the county adjacency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.graph import connected_components, find_nearest_sources
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.plans.geography.outlines import (
    DEFAULT_STATE,
    find_adjacent_shapes,
    read_state_shapes,
)
from tallyshire.plans.licences.shops import read_shop_counts
from tallyshire.plans.panel.assembly import FOCUS_YEAR
from tallyshire.plans.population.profile import estimate_market_sizes
from tallyshire.runtime import run_concurrently, materialise
from tallyshire.sources.tables import read_table


def with_retail_shops(
    shapes: DataFrame, shop_counts: DataFrame, year: int
) -> DataFrame:
    """Return each shape's code as ``node``, its name and its retail shop count, joined on name."""
    retail_counts = shop_counts.filter(F.col("year") == year).selectExpr(
        "county AS name", "rec"
    )
    counties = shapes.join(retail_counts, "name", "left")
    return counties.selectExpr("code AS node", "name", "coalesce(rec, 0) AS rec")


def read_county_graph(
    spark: SparkSession, data_dir: str, year: int, state: str
) -> tuple[DataFrame, DataFrame]:
    """Return a state's county nodes (see `with_retail_shops`) and their adjacency edges."""
    shapes = read_state_shapes(spark, data_dir, state)
    counties, edges = run_concurrently(
        spark,
        lambda: materialise(
            with_retail_shops(shapes, read_shop_counts(spark, data_dir), year)
        ),
        lambda: find_adjacent_shapes(shapes).selectExpr(
            "code AS node", "neighbour_code AS neighbour"
        ),
    )
    return counties, edges


def score_access(counties: DataFrame, edges: DataFrame) -> DataFrame:
    """Classify each county's retail access from its own and its neighbours' shop counts."""
    neighbour_stats = (
        edges.join(counties.selectExpr("node AS neighbour", "rec"), "neighbour")
        .groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if(F.col("rec") > 0).alias("retail_neighbours"),
            F.sum("rec").alias("neighbour_shops"),
        )
    )
    access_level = (
        F.when(F.col("rec") > 0, "local")
        .when(F.col("retail_neighbours") > 0, "adjacent")
        .otherwise("none")
    )
    scored = (
        counties.join(neighbour_stats, "node", "left")
        .fillna(0)
        .withColumn("access", access_level)
    )
    return scored.withColumnRenamed("node", "code")


def compute_hops_to_retail(counties: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest county with retail shops, and the hop count to it, for each county."""
    nearest_sources = find_nearest_sources(counties.filter("rec > 0"), edges)
    return counties.join(nearest_sources, "node", "left").selectExpr(
        "node AS code", "name", "hops", "source AS nearest_code"
    )


def cluster_unserved_counties(
    counties: DataFrame, edges: DataFrame, market_sizes: DataFrame
) -> DataFrame:
    """Assign each county without retail shops to a region (connected component) of such counties.

    Consumers per region are summed from ``market_sizes``, which must cover a single year.
    """
    unserved = counties.filter("rec = 0")
    unserved_edges = edges.join(unserved, "node", "left_semi").join(
        unserved.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    consumers = market_sizes.selectExpr("county AS name", "expected_consumers")
    members = materialise(
        connected_components(unserved, unserved_edges).join(consumers, "name", "left")
    )
    regions = members.groupBy("component").agg(
        F.min("node").alias("region_code"),
        F.count("*").alias("region_counties"),
        F.zeroifnull(F.sum("expected_consumers")).alias("region_consumers"),
    )
    return members.join(prepare_lookup(regions), "component").selectExpr(
        "node AS code", "name", "region_code", "region_counties", "region_consumers"
    )


def retail_access_score(
    spark: SparkSession,
    data_dir: str,
    year: int = FOCUS_YEAR,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Classify each county's access to retail shops as ``local``, ``adjacent`` or ``none``."""
    return score_access(*read_county_graph(spark, data_dir, year, state))


def retail_access_hops(
    spark: SparkSession,
    data_dir: str,
    year: int = FOCUS_YEAR,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Return the hop count from each county to the nearest retail shop, or null if unreachable."""
    return compute_hops_to_retail(*read_county_graph(spark, data_dir, year, state))


def unserved_regions(
    spark: SparkSession,
    data_dir: str,
    year: int = FOCUS_YEAR,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Group adjacent counties without retail shops into regions and estimate their market size."""
    population = read_table(spark, data_dir, "population_by_age").filter(
        F.col("year") == year
    )
    market_sizes = estimate_market_sizes(population, dense=False)
    return cluster_unserved_counties(
        *read_county_graph(spark, data_dir, year, state), market_sizes
    )
