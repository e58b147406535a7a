"""Income measures by area and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.text import county_name, measure_name
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.operators.ranking import with_position
from tallyshire.operators.series import interpolate
from tallyshire.sources.tables import read_table

FIRST_YEAR = 1990
KEPT_MEASURES = 3
INCOME_COLUMNS = (
    "median_household_income",
    "per_capita_personal_income",
    "total_personal_income",
)
IMPUTED_COLUMNS = ("median_household_income", "per_capita_personal_income")


def count_rows_by_measure(
    income_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each measure's row count across all area types, and its output column name."""
    return (
        income_df.filter(
            (F.col("periodyear") >= first_year) & F.col("incdesc").isNotNull()
        )
        .groupBy("incdesc")
        .agg(
            measure_name("incdesc").alias("column_name"),
            F.count("*").alias("row_count"),
        )
    )


def filter_top_measures(
    income_df: DataFrame, top_n: int = KEPT_MEASURES, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the rows of the ``top_n`` most frequent measures, each with its ``column_name``."""
    top_measures = (
        count_rows_by_measure(income_df, first_year)
        .orderBy(F.desc("row_count"), "incdesc")
        .limit(top_n)
    )
    recent_df = income_df.withColumnRenamed("periodyear", "year").filter(
        F.col("year") >= first_year
    )
    return recent_df.join(F.broadcast(top_measures.drop("row_count")), "incdesc")


def pivot_income_by_area(income_df: DataFrame, area_type: str) -> DataFrame:
    """Pivot measures to columns per area of ``area_type`` and year. Absent measures are null."""
    area_cols = ["stateabbrv", "areaname", "area"]
    return (
        filter_top_measures(income_df)
        .filter(F.col("areatyname") == area_type)
        .dropna(subset=area_cols)
        .groupBy(*area_cols, "year")
        .agg(
            *(
                F.expr(
                    f"sum(coalesce(income, 0)) FILTER (WHERE column_name = '{name}') AS {name}"
                )
                for name in INCOME_COLUMNS
            )
        )
    )


def pivot_income_by_county(income_df: DataFrame) -> DataFrame:
    """Pivot county income and normalise the county name, which two source areas may share."""
    county_df = pivot_income_by_area(income_df, "County")
    return county_df.select(
        county_name("areaname").alias("county"), "year", *INCOME_COLUMNS
    )


def impute_income(county_df: DataFrame) -> DataFrame:
    """Unpivot the two income features from `pivot_income_by_county` and impute missing values."""
    observed_df = county_df.groupBy("county", "year").agg(
        *(
            F.expr(f"avg({name}) FILTER (WHERE {name} > 0) AS {name}")
            for name in IMPUTED_COLUMNS
        )
    )
    long_df = observed_df.unpivot(
        ["county", "year"], list(IMPUTED_COLUMNS), "measure", "value"
    )
    return interpolate(long_df, keys=["county", "measure"], time="year", value="value")


def compare_with_state(income_df: DataFrame) -> DataFrame:
    """Compare each county's mean income with its state's for the same year and measure."""
    valid_df = filter_top_measures(income_df).dropna(
        subset=["stateabbrv", "areaname", "income"]
    )
    join_keys = ["stateabbrv", "year", "incdesc"]
    county_df = (
        valid_df.filter("areatyname = 'County'")
        .groupBy(
            "stateabbrv", county_name("areaname").alias("county"), "year", "incdesc"
        )
        .agg(F.avg("income").alias("county_value"))
    )
    state_df = (
        valid_df.filter("areatyname = 'State'")
        .groupBy(*join_keys)
        .agg(F.avg("income").alias("state_value"))
    )
    ratio = F.try_divide("county_value", "state_value").alias("ratio")
    joined_df = county_df.join(prepare_lookup(state_df), join_keys, "left")
    return joined_df.select(*county_df.columns, "state_value", ratio)


def county_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent income measures as columns, per county and year from 1990."""
    return pivot_income_by_county(read_table(spark, data_dir, "area_income"))


def state_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent income measures as columns, per state and year from 1990."""
    return pivot_income_by_area(read_table(spark, data_dir, "area_income"), "State")


def income_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all income measures by frequency and flag those included in the income tables."""
    counts_df = count_rows_by_measure(read_table(spark, data_dir, "area_income"))
    ranked_df = with_position(counts_df, [F.desc("row_count"), "incdesc"])
    return ranked_df.withColumn("kept", F.col("position") <= KEPT_MEASURES)


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county income features, interpolating over years the gaps the panel fills with 0."""
    return impute_income(county_income(spark, data_dir))


def income_vs_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of county income to state income for the same year and measure."""
    return compare_with_state(read_table(spark, data_dir, "area_income"))
