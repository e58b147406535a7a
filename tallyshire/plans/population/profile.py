"""Population and expected consumers by age bin."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.operators.grid import complete_grid, complete_periods
from tallyshire.sources.tables import read_table


@dataclass(frozen=True)
class AgeBin:
    """An inclusive age range and the share of its population who are consumers."""

    label: str
    suffix: str
    youngest: int
    oldest: int
    usage_rate: Decimal


# Cannabis usage rates by age. The labels are the conventional ones and differ slightly from the
# ranges: age 18 counts as "<18" and age 65 as "50-64".
AGE_BINS = (
    AgeBin("<18", "u18", 0, 18, Decimal("0")),
    AgeBin("18-29", "18_29", 19, 29, Decimal("0.24")),
    AgeBin("30-49", "30_49", 30, 49, Decimal("0.13")),
    AgeBin("50-64", "50_64", 50, 65, Decimal("0.11")),
    AgeBin("65+", "65_plus", 66, 120, Decimal("0.06")),
)
POPULATION_COLUMNS = ("female_population", "male_population", "total_population")


def sum_by_age_bin(
    population: DataFrame,
    count_columns: Sequence[str] = POPULATION_COLUMNS,
    bins: Sequence[AgeBin] = AGE_BINS,
    dense: bool = True,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate to one row per county and year, with a non-null ``<column>_<bin>`` sum per pair.

    This is the only scan of the count columns, and partial aggregation reduces the data about
    100x before the shuffle. If ``dense``, missing county-year combinations are added with zeros.
    If ``years`` is given, counts are read only for those years.
    """
    filtered = (
        population if years is None else population.filter(F.col("year").isin(*years))
    )
    sums = filtered.groupBy("county", "year").agg(
        *(
            F.expr(
                f"sum({name}) FILTER (WHERE age >= {ages.youngest} AND age <= {ages.oldest})"
                f" AS {name}_{ages.suffix}"
            )
            for name in count_columns
            for ages in bins
        )
    )
    if dense and years is None:
        sums = complete_grid(sums, "county", "year")
    elif dense:
        sums = complete_periods(sums, population, "county", "year", years)
    return sums.filter("county IS NOT NULL AND year IS NOT NULL").fillna(
        0, sums.columns[2:]
    )


def profile_population(
    population: DataFrame,
    bins: Sequence[AgeBin] = AGE_BINS,
    by_sex: bool = True,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute usage rate, expected consumers and population per bin, plus total population."""
    count_columns = POPULATION_COLUMNS if by_sex else ("total_population",)
    return sum_by_age_bin(population, count_columns, bins, years=years).selectExpr(
        "county",
        "year",
        *(f"{ages.usage_rate}D AS consumer_fraction_{ages.suffix}" for ages in bins),
        *(
            f"double({_expected_consumers_expr(ages)}) AS expected_consumers_{ages.suffix}"
            for ages in bins
        ),
        *(f"{name}_{ages.suffix}" for name in count_columns for ages in bins),
        f"{_total_population_expr(bins)} AS global_total_pop",
    )


def estimate_market_sizes(
    population: DataFrame,
    bins: Sequence[AgeBin] = AGE_BINS,
    dense: bool = True,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute total population and integer expected consumers per county and year.

    ``total_expected_consumers`` truncates each bin before summing, as the panel does, whereas
    ``expected_consumers`` truncates only the exact sum.
    """
    return sum_by_age_bin(
        population, ["total_population"], bins, dense, years
    ).selectExpr(
        "county",
        "year",
        f"{_total_population_expr(bins)} AS global_total_pop",
        " + ".join(f"bigint({_expected_consumers_expr(ages)})" for ages in bins)
        + " AS total_expected_consumers",
        f"bigint({' + '.join(map(_expected_consumers_expr, bins))}) AS expected_consumers",
    )


def compute_age_bin_shares(
    population: DataFrame, bins: Sequence[AgeBin] = AGE_BINS
) -> DataFrame:
    """Compute each bin's share of the population, as a dense table by county, year and bin."""
    count_columns = ("male_population", "female_population", "total_population")
    bin_structs = [
        F.struct(
            F.lit(ages.label).alias("age_bin"),
            *(F.col(f"{name}_{ages.suffix}").alias(name) for name in count_columns),
        )
        for ages in bins
    ]
    global_total_pop = F.expr(_total_population_expr(bins)).alias("global_total_pop")
    return (
        sum_by_age_bin(population, bins=bins)
        .select("county", "year", F.inline(F.array(*bin_structs)), global_total_pop)
        .withColumn("share", F.try_divide("total_population", "global_total_pop"))
    )


def _expected_consumers_expr(ages: AgeBin) -> str:
    # Use decimal arithmetic: a truncated float product can be off by one, as 100 * 0.29 < 29.
    return f"{ages.usage_rate}BD * total_population_{ages.suffix}"


def _total_population_expr(bins: Sequence[AgeBin]) -> str:
    return " + ".join(f"total_population_{ages.suffix}" for ages in bins)


def population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and expected consumers by age bin, as one wide row per county and year."""
    return profile_population(read_table(spark, data_dir, "population_by_age"))


def expected_consumers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected consumers per county and year, summed over all ages before truncating."""
    market_sizes = estimate_market_sizes(
        read_table(spark, data_dir, "population_by_age")
    )
    return market_sizes.select("county", "year", "expected_consumers")


def age_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per county, year and age bin, with the bin's share of the population."""
    return compute_age_bin_shares(read_table(spark, data_dir, "population_by_age"))
