"""Per capita revenue, trend projections and supportable shop counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import divide_if_positive
from tallyshire.operators.merge import union_by_name
from tallyshire.operators.ranking import with_descending_rank
from tallyshire.plans.licences.shops import read_shop_counts
from tallyshire.plans.panel.assembly import FOCUS_YEAR
from tallyshire.plans.population.profile import estimate_market_sizes
from tallyshire.plans.revenue.annual import compute_annual_revenue, read_feeds
from tallyshire.runtime import materialise
from tallyshire.sources.tables import read_table


def rank_per_capita(revenue: DataFrame, market_sizes: DataFrame) -> DataFrame:
    """Compute revenue per resident and per expected consumer, ranked by the former in each year."""
    population = market_sizes.select(
        "county", "year", "global_total_pop", "total_expected_consumers"
    )
    ratios = {
        "rev_per_resident": divide_if_positive("total_rev", "global_total_pop"),
        "rev_per_consumer": divide_if_positive("total_rev", "total_expected_consumers"),
    }
    per_capita = (
        revenue.selectExpr("county", "year", "med_sales + rec_sales AS total_rev")
        .join(population, ["county", "year"], "left")
        .fillna(0)
        .withColumns(ratios)
    )
    return with_descending_rank(per_capita, "rev_per_resident", within=["year"])


def project_trends(
    revenue: DataFrame,
    market_sizes: DataFrame,
    base_year: int,
    years_ahead: Sequence[int],
) -> DataFrame:
    """Project each county's population and revenue by linear regression, floored at 0."""
    series = {
        "population": market_sizes.selectExpr(
            "county", "year", "global_total_pop AS population"
        ),
        "revenue": revenue.selectExpr(
            "county", "year", "med_sales + rec_sales AS revenue"
        ),
    }
    year_offset = F.col("year").cast("double") - base_year
    trends = (
        union_by_name(df.filter(F.col(name) > 0) for name, df in series.items())
        .filter(F.col("year") <= base_year)
        .groupBy("county")
        .agg(
            *(
                F.regr_intercept(name, year_offset).alias(f"{name}_level")
                for name in series
            ),
            *(
                F.regr_slope(name, year_offset).alias(f"{name}_slope")
                for name in series
            ),
        )
    )
    horizon = F.col("ahead")
    forecasts = {
        name: F.col(f"{name}_level") + F.col(f"{name}_slope") * horizon
        for name in series
    }
    return trends.withColumn("ahead", F.explode(F.lit(list(years_ahead)))).select(
        "county",
        (horizon + base_year).alias("target_year"),
        *(
            F.when(value < 0, 0.0).otherwise(value).alias(name)
            for name, value in forecasts.items()
        ),
    )


def estimate_shop_gaps(
    market_sizes: DataFrame, shop_counts: DataFrame, year: int
) -> DataFrame:
    """Estimate supportable shops per county from the shops-per-consumer ratio of served counties."""
    in_year = F.col("year") == year
    counties = materialise(
        market_sizes.filter(in_year)
        .selectExpr("county", "total_expected_consumers AS consumers")
        .join(
            shop_counts.filter(in_year).selectExpr("county", "med + rec AS shops"),
            "county",
            "left",
        )
        .fillna(0)
    )
    served_df = counties.filter("consumers > 0 AND shops > 0")
    supportable = (
        F.col("consumers") * served_df.agg(F.sum("shops") / F.sum("consumers")).scalar()
    )
    return counties.withColumn("supportable_shops", supportable).selectExpr(
        "*", "supportable_shops - shops AS gap"
    )


def revenue_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollars per resident and per expected consumer, with each county's annual rank."""
    market_sizes = estimate_market_sizes(
        read_table(spark, data_dir, "population_by_age"), dense=False
    )
    return rank_per_capita(
        compute_annual_revenue(*read_feeds(spark, data_dir)), market_sizes
    )


def market_forecast(
    spark: SparkSession,
    data_dir: str,
    base_year: int = FOCUS_YEAR,
    years_ahead: Sequence[int] = (5, 10),
) -> DataFrame:
    """Forecast each county's population and revenue from their linear trends.

    Only positive values up to ``base_year`` are used, and a trend requires at least two of them.
    """
    market_sizes = estimate_market_sizes(
        read_table(spark, data_dir, "population_by_age"), dense=False
    )
    revenue = compute_annual_revenue(*read_feeds(spark, data_dir))
    return project_trends(revenue, market_sizes, base_year, years_ahead)


def supportable_shop_counts(
    spark: SparkSession, data_dir: str, year: int = FOCUS_YEAR
) -> DataFrame:
    """Estimate how many shops each county could support and the gap to its actual count."""
    market_sizes = estimate_market_sizes(
        read_table(spark, data_dir, "population_by_age"), years=[year]
    )
    return estimate_shop_gaps(market_sizes, read_shop_counts(spark, data_dir), year)
