import math

import pytest

from tallyshire.definitions import build_sql_definition
from tallyshire.plans.panel.assembly import county_year_panel
from tallyshire.plans.panel.audits import panel_key_audit, panel_missing_profile
from tallyshire.plans.panel.features import market_features, read_model_columns
from tallyshire.plans.panel.reconciled import reconciled_panel
from tallyshire.plans.panel.views import panel_search_page
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.hostile import generate_edge_case_tables
from tests.support.tables import (
    make_sheet_rows,
    make_shop_row,
    utc,
    write_panel,
    write_tables,
)


def make_annual_rate_row(rate, published, adjusted=0):
    area_fields = {
        "areatyname": "County",
        "areaname": "Orla County",
        "periodyear": 2018,
    }
    rate_fields = {
        "periodtype": 1,
        "prelim": 0,
        "adjusted": adjusted,
        "unemprate": rate,
    }
    return {**area_fields, **rate_fields, "published_at": utc(published)}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """One county with a restated month, a misspelt name, duplicate income and revised rates."""
    return write_tables(
        tmp_path_factory.mktemp("panel"),
        population_by_age=[("Orla", None, 2018, 20, 40, 60, 100)],
        area_income=[
            ("CO", "County", "Orla County", 1, 2018, "Total Personal Income", 500)
        ]
        * 2,
        monthly_sales=[
            ("Orla", 2018, 1, 10.0, 0.0, None, None, utc("2018-03-10")),
            ("Orla", 2018, 1, 8.0, 0.0, None, None, utc("2018-09-10")),
            ("ORLE County", 2018, 2, 5.0, 0.0),
        ],
        area_unemployment=[
            make_annual_rate_row(4.0, "2019-02-01"),
            make_annual_rate_row(3.0, "2019-03-01"),
            make_annual_rate_row(9.0, "2019-04-01", adjusted=1),
            make_annual_rate_row(math.inf, "2019-05-01"),
        ],
        licence_cells=make_sheet_rows("rec_2018.xlsx", [make_shop_row("1")]),
        zip_codes=[(1, "Town", "Orla")] * 2,
    )


def test_panel_preserves_spelling_variants_and_duplicates(spark, data_dir):
    panel_df = county_year_panel(spark, data_dir, write=False)
    actual_df = panel_df.select(
        "county", "total_personal_income", "med_sales", "rec", "unemprate"
    )
    duplicate_key_rows = [("Orla", 1000, 18, 2, rate) for rate in (4.0, 3.0, 9.0, 0.0)]
    assert_rows(actual_df, [*duplicate_key_rows, ("ORLE County", 0, 5, 0, 0.0)])


def test_audits_report_duplicate_keys_and_zero_filled_values(spark, data_dir):
    key_audit_df = panel_key_audit(spark, data_dir).select(
        "county", "labour_rows", "sources", "panel_rows"
    )
    assert_rows(key_audit_df, [("Orla", 4, 5, 4), ("ORLE County", 0, 1, 1)])
    missing_df = panel_missing_profile(spark, data_dir).filter(
        "measure IN ('unemprate', 'med')"
    )
    assert_rows(missing_df, [(2018, "unemprate", 5, 2, 0), (2018, "med", 5, 1, 4)])


def test_reconciled_panel_merges_spelling_variants_and_deduplicates(spark, data_dir):
    panel_df = reconciled_panel(spark, data_dir)
    actual_df = panel_df.select(
        "total_personal_income", "med_sales", "med_tax_rev", "rec", "unemprate"
    )
    assert_rows(actual_df, [(500, 13, None, 1, 3.0)])


def test_reconciled_panel_keeps_sales_for_year_without_population(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        population_by_age=[
            ("Orla", None, 2017, 20, 0, 0, 9),
            ("Dory", None, 2018, 20, 0, 0, 5),
        ],
        monthly_sales=[("Orla", 2018, 1, 10.0), ("Nowhere", 2018, 1, 1.0)],
        licence_cells=make_sheet_rows(
            "rec_2018.xlsx", [make_shop_row("1"), make_shop_row("2")]
        ),
        zip_codes=[(1, "Town", "Orla"), (2, "Town", "ORLA County")],
    )
    panel_df = reconciled_panel(spark, data_dir, tmp_path)
    assert_rows(
        panel_df.select("county", "year", "global_total_pop", "med_sales", "rec"),
        [
            *[("Orla", 2017, 9, None, None), ("Orla", 2018, None, 10, 2)],
            *[("Dory", 2017, None, None, None), ("Dory", 2018, 5, None, None)],
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/unknown_counties")
    assert_rows(quarantine_df, [("sales", "Nowhere", 1, "unknown_county")])


def test_write_and_return_panel_options_are_independent(spark, data_dir, tmp_path):
    returned_df = county_year_panel(spark, data_dir, tmp_path, write=False)
    assert not list(tmp_path.iterdir())
    options = {"return_panel": False, "partition_by": ["year"]}
    assert county_year_panel(spark, data_dir, tmp_path, **options) is None
    assert (tmp_path / "panel.parquet" / "year=2018").is_dir()
    stored_df = spark.read.parquet(f"{tmp_path}/panel.parquet")
    assert collect_rows(stored_df, *returned_df.columns) == collect_rows(returned_df)


@pytest.mark.parametrize("years", [None, (2018, 2031)])
def test_panel_slice_matches_same_subset_of_full_panel(spark, tmp_path, years):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=3))
    slice_df = read_model_columns(spark, data_dir, years)
    query = f"SELECT {', '.join(slice_df.columns)} FROM ({build_sql_definition('market_features')})"
    assert_matches_sql(
        slice_df, f"{query} WHERE year IN {years}" if years else query, data_dir
    )


def test_sales_per_shop_are_truncated_and_zero_without_shops(spark, tmp_path):
    row = {"county": "Orla", "year": 2018, "med_sales": -7, "rec_sales": 100, "rec": 3}
    features_df = market_features(
        spark, write_panel(tmp_path, [{**row, "rec_tax_rev": 50}])
    )
    assert_rows(features_df.select(features_df.columns[-4:]), [(93, 33, 0, 31)])


def test_search_applies_text_sort_and_pagination_options(spark, tmp_path):
    rows = [
        {"county": name, "year": 2010 + n} for name in ("Orla", "Ash") for n in range(5)
    ]
    options = {
        "text": "ash",
        "sort_by": "year",
        "descending": False,
        "page": 3,
        "page_size": 2,
    }
    page_df = panel_search_page(spark, write_panel(tmp_path, rows), **options)
    assert collect_rows(page_df, "position", "hits", "county", "year") == [
        (5, 5, "Ash", 2014)
    ]
