"""Test jobs against hand-computed results to catch bugs shared with their SQL definitions."""

import math
from datetime import date

import pytest

from tallyshire.jobs import JOBS
from tests.support.compare import assert_rows
from tests.support.tables import (
    make_grid_rows,
    make_sheet_rows,
    make_shop_row,
    make_square_row,
    utc,
    write_panel,
    write_tables,
)

MEDIAN = "Median Household Income - A"
TOTAL = "Total Personal Income - B"
JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
MARCH_10 = utc("2018-03-10")


def make_adult_population(county, year, population):
    """Build a population row for age 20, where the expected consumer rate is 24%."""
    return county, None, year, 20, None, None, population


def make_sales_row(county, year, month, med, rec=0.0, published=None):
    return county, year, month, med, rec, None, None, published


def make_income_row(kind, area_name, measure, amount, year=2018, state="CO"):
    return state, kind, area_name, 1, year, measure, amount


def make_labour_row(rate, **overrides):
    area_fields = {
        "areatyname": "County",
        "areaname": "Orla County",
        "area": 1,
        "periodyear": 2018,
    }
    rate_fields = {
        "periodtype": 1,
        "period": 0,
        "adjusted": 0,
        "prelim": 0,
        "unemprate": rate,
    }
    return area_fields | rate_fields | overrides


INCOMES = [
    *[make_income_row("State", "Colorado", MEDIAN, amount) for amount in (40, 60)],
    make_income_row("State", "Colorado", TOTAL, 0),
    make_income_row("State", "Colorado", TOTAL, None, year=2017),
    make_income_row("State", "Colorado", "Rare", 7, year=2016),
    make_income_row("State", None, MEDIAN, 1000),
    *[
        make_income_row("County", " Orla County", MEDIAN, amount)
        for amount in (20, 30, None)
    ],
    make_income_row("County", "Orla County", TOTAL, 9),
    make_income_row("County", "Orla County", "Odd", 5, state="UT"),
    *[
        make_income_row("Nation", "All", "Rare", 1, year=1989),
        make_income_row("Nation", "All", None, 1),
    ]
    * 5,
]
SHOPS = {
    "licence_cells": [
        *make_sheet_rows(
            "rec_2018.xlsx",
            [
                make_shop_row("1", " Zed", "L1"),
                make_shop_row("1", "zed ", "L2"),
                make_shop_row("2", "Ash", "L3"),
                make_shop_row("3", None, "L4"),
                make_shop_row("1-9", "Ash", "L5"),
            ],
        ),
        *make_grid_rows("rec_2018.xlsx", [["A note"]], table=1),
        *make_sheet_rows("med_2018.xlsx", []),
    ],
    "zip_codes": [(1, "Town", "Orla"), *[(2, "Town", "Orla")] * 2, (3, "Town", "Dory")],
}
SALES_AND_TAX = {
    "monthly_sales": [
        *[make_sales_row("Orla", 2018, 1, 10.9, 10.9)] * 2,
        make_sales_row("Orla", 2018, 2, math.nan, None),
        make_sales_row("Dory", 2018, 1, 7.0),
        make_sales_row(None, 2018, 1, 1.0),
        make_sales_row("Orla", 2018, 13, 1.0),
    ],
    "monthly_tax": [
        ("Orla", 2018, 1, 1.9, 1.0),
        ("Orla", 2018, 1, 5.0, None),
        ("Orla", 2018, 2, 3.0, 0.0),
        ("Ash", 2018, 1, 9.0, 9.0),
        (None, 2018, 1, 9.0, 9.0),
    ],
}

# Job name -> (input tables, columns to compare (all if empty), expected rows).
CASES = {
    "county_unemployment": (
        {
            "area_unemployment": [
                make_labour_row(4.0, laborforce=100, emp=96, unemp=4),
                make_labour_row(None, adjusted=1, areaname="\tOrla county"),
                *(
                    make_labour_row(9.0, **{column: None})
                    for column in ("prelim", "areaname", "periodyear")
                ),
                make_labour_row(9.0, prelim=1),
                make_labour_row(9.0, periodtype=3),
                make_labour_row(9.0, areatyname="State"),
            ]
        },
        "",
        [
            ("Orla", 2018, 100, 96, 4, 4.0),
            ("Orla county", 2018, None, None, None, None),
        ],
    ),
    "modeling_set": (
        {
            "population_by_age": [
                make_adult_population("Orla", 2018, 110),
                make_adult_population("Dory", 2018, 50),
            ],
            "monthly_sales": [
                make_sales_row("Orla", 2018, 1, 3.9, 4.9),
                make_sales_row("Dory", 2018, 1, 5.0, -5.0),
                make_sales_row("Orle", 2018, 1, 1.0),
            ],
            "area_unemployment": [make_labour_row(4.0), make_labour_row(None)],
            **SHOPS,
        },
        "",
        [
            ("Orla", 2018, 110, 0, 0, 4.0, 26, 0, 4, 7),
            ("Orla", 2018, 110, 0, 0, 0.0, 26, 0, 4, 7),
            ("Orle", 2018, 0, 0, 0, 0.0, 0, 0, 0, 1),
        ],
    ),
    "income_measure_counts": (
        {"area_income": INCOMES},
        "",
        [
            (MEDIAN, "median_household_income", 6, 1, True),
            (TOTAL, "total_personal_income", 3, 2, True),
            ("Odd", "odd", 1, 3, True),
            ("Rare", "rare", 1, 4, False),
        ],
    ),
    "state_income": (
        {"area_income": INCOMES},
        "",
        [
            ("CO", "Colorado", 1, 2018, 100, None, 0),
            ("CO", "Colorado", 1, 2017, None, None, 0),
        ],
    ),
    "income_vs_state": (
        {"area_income": INCOMES},
        "",
        [
            ("CO", "Orla", 2018, MEDIAN, 25.0, 50.0, 0.5),
            ("CO", "Orla", 2018, TOTAL, 9.0, 0.0, None),
            ("UT", "Orla", 2018, "Odd", 5.0, None, None),
        ],
    ),
    "licence_match_rates": (
        SHOPS,
        "",
        [("rec_2018.xlsx", 8, 1, 5, 4, 1, 0.2), ("med_2018.xlsx", 2, 0, 0, 0, 0, None)],
    ),
    "licensee_concentration": (SHOPS, "", [("Orla", 2018, 4, 2, "ash", 0.5, 0.5)]),
    "licence_counties": (
        SHOPS,
        "row_idx county listings",
        [(2, "Orla", 1), (3, "Orla", 1), (4, "Orla", 2), (5, "Dory", 1)],
    ),
    "retail_access_score": (
        {
            "county_shapes": [
                make_square_row("a", "Orla", 0.0),
                make_square_row("b", "Dory", 1.0),
                make_square_row("c", "Corner", 1.0, 1.0),
                make_square_row("d", "Orla", 2.0, state="ut"),
            ],
            **SHOPS,
        },
        "",
        [
            ("a", "Orla", 4, 1, 0, 0, "local"),
            ("b", "Dory", 0, 2, 1, 4, "adjacent"),
            ("c", "Corner", 0, 1, 0, 0, "none"),
        ],
    ),
    "revenue_per_capita": (
        {
            "population_by_age": [
                make_adult_population(county, 2018, population)
                for county, population in zip("ABC", (100, 4, 50))
            ],
            "monthly_sales": [
                make_sales_row(county, 2018, 1, amount)
                for county, amount in zip("ABCD", (1200.0, 48.0, 6.0, 9.0))
            ],
        },
        "",
        [
            ("A", 2018, 1200, 100, 24, 12.0, 50.0, 1),
            ("B", 2018, 48, 4, 0, 12.0, None, 1),
            ("C", 2018, 6, 50, 12, 0.12, 0.5, 3),
            ("D", 2018, 9, 0, 0, None, None, None),
        ],
    ),
    "market_forecast": (
        {
            "population_by_age": [
                *(
                    make_adult_population("A", 2016, 100),
                    make_adult_population("A", 2018, 120),
                    make_adult_population("A", 2019, 999),
                ),
                *(
                    make_adult_population("B", 2017, 5),
                    make_adult_population("C", 2019, 5),
                ),
            ],
            "monthly_sales": [
                make_sales_row("A", 2017, 1, 80.0),
                make_sales_row("A", 2018, 1, 70.0),
            ],
        },
        "",
        [
            ("A", 2023, 170.0, 20.0),
            ("A", 2028, 220.0, 0.0),
            ("B", 2023, None, None),
            ("B", 2028, None, None),
        ],
    ),
    "supportable_shop_counts": (
        {
            "population_by_age": [
                make_adult_population("Orla", 2018, 100),
                make_adult_population("Dory", 2018, 27),
                make_adult_population("Gone", 2017, 500),
            ],
            **SHOPS,
        },
        "",
        [("Orla", 24, 4, 4.0, 0.0), ("Dory", 6, 0, 1.0, 1.0), ("Gone", 0, 0, 0.0, 0.0)],
    ),
    "monthly_sales_with_tax": (
        SALES_AND_TAX,
        "",
        [
            *[("Orla", JANUARY, 10, 10, 1, 1), ("Orla", JANUARY, 10, 10, 5, 0)] * 2,
            ("Orla", FEBRUARY, 0, 0, 3, 0),
            ("Dory", JANUARY, 7, 0, None, None),
        ],
    ),
    "stream_sales_tax_join": (
        SALES_AND_TAX,
        "",
        [
            *[("Orla", JANUARY, 20, 2, 0.1), ("Orla", JANUARY, 20, 5, 0.25)] * 2,
            ("Orla", FEBRUARY, 0, 3, None),
        ],
    ),
    "stream_annual_sales": (
        {
            "monthly_sales": [
                *SALES_AND_TAX["monthly_sales"] * 2,
                make_sales_row("Orla", 2018, 1, -1.9),
            ]
        },
        "",
        [("Orla", 2018, 3, 9, 10), ("Dory", 2018, 1, 7, 0)],
    ),
    "stream_sales_lateness": (
        {
            "monthly_sales": [
                make_sales_row("Orla", 2018, 1, 1.0, published=MARCH_10),
                *[
                    make_sales_row(
                        "Orla", 2017, 12, 1.0, published=utc("2018-03-10 23:59")
                    )
                ]
                * 2,
                make_sales_row("Orla", 2018, 5, 1.0, published=utc("2018-03-11")),
                make_sales_row(None, 2010, 1, 1.0, published=utc("2018-03-12")),
                make_sales_row("Orla", 2010, 1, 1.0),
            ]
        },
        "",
        [
            (date(2018, 3, 10), 3, 0, 2, 3),
            (date(2018, 3, 11), 1, 0, 0, -2),
            (date(2018, 3, 12), 1, 1, 0, None),
        ],
    ),
    "stream_latest_unemployment": (
        {
            "area_unemployment": [
                *(
                    make_labour_row(rate, published_at=MARCH_10)
                    for rate in (3.0, 4.0, math.nan)
                ),
                make_labour_row(8.0),
                make_labour_row(9.0, prelim=1, published_at=utc("2019-01-01")),
                *(make_labour_row(5.0, adjusted=adjusted) for adjusted in (1, 1, None)),
            ]
        },
        "",
        [(1, 2018, 1, 0, 0, 0, MARCH_10, 4.0, 4), (1, 2018, 1, 0, 1, 0, None, 5.0, 2)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, columns, expected = CASES[name]
    result_df = JOBS[name](spark, write_tables(tmp_path, **tables))
    assert_rows(result_df.select(columns.split() or result_df.columns), expected)


def test_feature_correlations_match_expected_values(spark, tmp_path):
    feature_values = [(1, 3, 10), (2, 2, 30), (3, 1, 20), (9, 9, 0)]
    rows = [
        dict(county="A", year=2018, unemprate=0.1, med=med, rec=rec, rec_sales=sales)
        for med, rec, sales in feature_values
    ]
    correlations_df = JOBS["feature_correlations"](spark, write_panel(tmp_path, rows))
    assert correlations_df.count() == 28
    expected = [
        ("med", "rec", -1.0),
        ("med", "total_rev", 0.5),
        ("rec", "total_rev", -0.5),
    ]
    assert_rows(correlations_df.dropna(), expected)
