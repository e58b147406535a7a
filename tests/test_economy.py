from datetime import date

from tallyshire.plans.economy.income import county_income
from tallyshire.plans.economy.labour import employment_stability, monthly_unemployment
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_tables


def make_income_row(measure, income, kind="County", year=2018):
    return "CO", kind, "Orla County", 1, year, measure, income


def make_rate_row(year, month, rate, periodtype=3):
    base_fields = {
        "areatyname": "County",
        "areaname": "Orla County",
        "adjusted": 0,
        "prelim": 0,
    }
    period_fields = {"periodtype": periodtype, "periodyear": year, "period": month}
    return {**base_fields, **period_fields, "unemprate": rate}


def test_measure_selection_uses_all_area_types_from_1990_onward(spark, tmp_path):
    rows = [
        *[make_income_row("Median Household Income - A", 10)] * 2,
        *[make_income_row("Per Capita Personal Income - B", None)] * 2,
        make_income_row("Total Personal Income - B", 7),
        *[make_income_row("Total Personal Income - B", 7, year=1989)] * 5,
        *[make_income_row("Farm Income", 1, kind="State")] * 2,
    ]
    income_df = county_income(spark, write_tables(tmp_path, area_income=rows))
    assert_rows(income_df, [("Orla", 2018, 20, 0, None)])


def test_quarantines_only_monthly_rows_with_invalid_month(spark, tmp_path):
    rows = [
        make_rate_row(2018, 1, 3.0),
        make_rate_row(2018, 13, 4.0),
        make_rate_row(2018, 0, 5.0, periodtype=1),
    ]
    unemployment_df = monthly_unemployment(
        spark, write_tables(tmp_path, area_unemployment=rows), tmp_path
    )
    assert collect_rows(unemployment_df, "month_start", "unemprate") == [
        (date(2018, 1, 1), 3.0)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/area_unemployment")
    assert collect_rows(quarantine_df, "period", "reason") == [(13, "bad_month")]


def test_stability_window_ranges_over_calendar_months_not_rows(spark, tmp_path):
    rows = [
        make_rate_row(2017, 1, 1.0),
        make_rate_row(2017, 1, 3.0),
        make_rate_row(2017, 12, 4.0),
        make_rate_row(2018, 1, 4.0),
    ]
    assert_rows(
        employment_stability(spark, write_tables(tmp_path, area_unemployment=rows)),
        [
            ("Orla", date(2017, 1, 1), 2.0, 1, 2.0, None),
            ("Orla", date(2017, 12, 1), 4.0, 2, 3.0, 2**0.5),
            ("Orla", date(2018, 1, 1), 4.0, 2, 4.0, 0.0),
        ],
    )
