"""A panel with one row per known county and year that fixes the issues found by the audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import is_finite
from tallyshire.functions.text import county_name
from tallyshire.operators.grid import complete_grid
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.operators.validation import filter_invalid_rows, filter_valid_rows
from tallyshire.plans.economy.income import INCOME_COLUMNS, filter_top_measures
from tallyshire.plans.economy.labour import LABOUR_COLUMNS, get_annual_county_labour
from tallyshire.plans.licences.shops import SOURCES, shops_all_pages
from tallyshire.plans.panel.assembly import KEYS
from tallyshire.plans.panel.audits import reconcile_names
from tallyshire.plans.population.profile import estimate_market_sizes
from tallyshire.plans.revenue.annual import read_feeds
from tallyshire.plans.revenue.feeds import SALES, TAX, Feed, county_and_date_checks
from tallyshire.runtime import run_concurrently, materialise
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table


def sum_latest_by_year(df: DataFrame, feed: Feed) -> DataFrame:
    """Sum a feed's amounts by county and year, using only the latest record for each month."""
    latest = F.max(F.struct("published_at", *feed.whole_dollars())).alias("latest")
    valid_df = filter_valid_rows(df, county_and_date_checks() | feed.in_range())
    monthly = valid_df.groupBy(*KEYS, "month").agg(latest)
    return monthly.groupBy(*KEYS).agg(
        *(F.sum(f"latest.{x}").alias(x) for x in feed.amounts)
    )


def compute_mean_income(df: DataFrame) -> DataFrame:
    """Average each income measure in whole dollars, so duplicate rows are not double-counted."""
    return df.groupBy(*KEYS).agg(
        *(
            F.expr(
                f"bigint(avg(income) FILTER (WHERE column_name = '{name}')) AS {name}"
            )
            for name in INCOME_COLUMNS
        )
    )


def get_latest_labour(df: DataFrame) -> DataFrame:
    """Return the latest record with a finite rate per county-year, preferring unadjusted ones."""
    is_unadjusted = F.col("adjusted").eqNullSafe(0).alias("is_plain")
    preferred = F.max(F.struct(is_unadjusted, "published_at", *LABOUR_COLUMNS)).alias(
        "best"
    )
    deduplicated = df.filter(is_finite("unemprate")).groupBy(*KEYS).agg(preferred)
    return deduplicated.select(*KEYS, *(f"best.{name}" for name in LABOUR_COLUMNS))


def reconciled_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a panel of the main measures with one row per county and year of the population feed.

    Unlike in `county_year_panel`, misspelt counties are mapped to their closest match,
    restatements replace earlier values instead of adding to them, shop counts come from all pages,
    and missing values stay null, including population. Spellings with no match are quarantined as
    ``unknown_counties``.
    """
    market_sizes, shops = run_concurrently(
        spark,
        lambda: materialise(
            estimate_market_sizes(
                read_table(spark, data_dir, "population_by_age"), dense=False
            )
        ),
        lambda: materialise(shops_all_pages(spark, data_dir)),
    )
    sales, tax = read_feeds(spark, data_dir)
    income = filter_top_measures(read_table(spark, data_dir, "area_income"))
    income = income.filter("areatyname = 'County'").withColumn(
        "county", county_name("areaname")
    )
    labour = read_table(spark, data_dir, "area_unemployment")
    labour = get_annual_county_labour(labour, "adjusted", "published_at")

    sources = {
        "sales": sales,
        "tax": tax,
        "income": income,
        "labour": labour,
        "shops": shops,
    }
    spellings = {source: df.select("county") for source, df in sources.items()}
    unmatched = materialise(reconcile_names(market_sizes.select("county"), spellings))
    unresolved = filter_invalid_rows(
        unmatched, {"unknown_county": F.isnotnull("suggestion")}
    )
    Output(spark, output).quarantine(
        "unknown_counties",
        unresolved.select("source", "spelling", "row_count", "reason"),
    )
    suggestions = unmatched.selectExpr("spelling AS county", "suggestion")
    corrections = prepare_lookup(suggestions.dropna().distinct())

    def correct_names(df: DataFrame) -> DataFrame:
        joined = df.join(corrections, "county", "left")
        return joined.withColumn("county", F.coalesce("suggestion", "county"))

    panel = complete_grid(
        market_sizes.select(*KEYS, "global_total_pop", "expected_consumers"), *KEYS
    )
    for source_df in (
        compute_mean_income(correct_names(income)),
        sum_latest_by_year(correct_names(sales), SALES),
        sum_latest_by_year(correct_names(tax), TAX),
        get_latest_labour(correct_names(labour)),
        correct_names(shops)
        .groupBy(*KEYS)
        .agg(*(F.sum(name).alias(name) for name in SOURCES)),
    ):
        panel = panel.join(source_df, list(KEYS), "left")
    return panel
