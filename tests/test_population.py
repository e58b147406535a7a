from decimal import Decimal

from tallyshire.plans.population.audit import population_feed_audit
from tallyshire.plans.population.profile import (
    AgeBin,
    age_bin_shares,
    estimate_market_sizes,
)
from tallyshire.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.tables import write_tables


def make_population_row(age, total, tract=None):
    return "Orla", tract, 2018, age, 0, total, total


def make_population_df(spark, tmp_path, rows):
    return read_table(
        spark, write_tables(tmp_path, population_by_age=rows), "population_by_age"
    )


def test_age_bins_have_inclusive_bounds_and_exclude_invalid_ages(spark, tmp_path):
    boundary_rows = [
        make_population_row(age, 1) for age in (0, 18, 19, 29, 30, 49, 50, 65, 66, 120)
    ]
    invalid_rows = [make_population_row(age, 1000) for age in (-1, 121, None)]
    shares_df = age_bin_shares(
        spark, write_tables(tmp_path, population_by_age=boundary_rows + invalid_rows)
    )
    labels = ["<18", "18-29", "30-49", "50-64", "65+"]
    assert_rows(
        shares_df, [("Orla", 2018, label, 0, 2, 2, 10, 0.2) for label in labels]
    )


def test_truncating_per_bin_gives_fewer_consumers_than_truncating_total(
    spark, tmp_path
):
    population_df = make_population_df(
        spark, tmp_path, [make_population_row(age, 10) for age in (20, 40, 60, 80)]
    )
    assert_rows(estimate_market_sizes(population_df), [("Orla", 2018, 40, 4, 5)])


def test_custom_bins_and_rates_avoid_floating_point_error(spark, tmp_path):
    adult_bins = [AgeBin("adults", "adult", 21, 99, Decimal("0.29"))]
    population_df = make_population_df(
        spark, tmp_path, [make_population_row(20, 7), make_population_row(21, 100)]
    )
    assert_rows(
        estimate_market_sizes(population_df, adult_bins), [("Orla", 2018, 100, 29, 29)]
    )


def test_audit_does_not_count_other_tracts_or_ages_64_apart_as_duplicates(
    spark, tmp_path
):
    rows = [make_population_row(age, 1) for age in (-1, 63, 63, 127, None, None, 0)]
    rows += [make_population_row(63, None, tract=1), ("Orla", 2, 2018, 64, 1, 1, 3)]
    audit_df = population_feed_audit(
        spark, write_tables(tmp_path, population_by_age=rows)
    )
    assert audit_df.first().asDict() == {
        "county": "Orla",
        "year": 2018,
        "row_count": 9,
        "distinct_ages": 3,
        "unbinned_rows": 4,
        "unbinned_people": 4,
        "incomplete_rows": 1,
        "mismatched_rows": 1,
        "repeated_rows": 2,
    }
