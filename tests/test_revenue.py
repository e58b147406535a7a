import math
import random
from bisect import bisect_left, bisect_right
from datetime import date

from tallyshire.plans.revenue.annual import annual_sales_tax, sales_tax_reconciliation
from tallyshire.plans.revenue.feeds import (
    monthly_sales_clean,
    monthly_tax_clean,
    monthly_tax_indicators,
)
from tallyshire.plans.revenue.reports import annualised_revenue, approx_sales_quantiles
from tallyshire.plans.revenue.upkeep import (
    annual_sales_tax_incremental,
    monthly_sales_upsert,
)
from tests.support.compare import assert_rows, read_report, collect_rows
from tests.support.tables import add_file, utc, write_tables

JANUARY = date(2018, 1, 1)


def make_sales_row(county, month, amount, published=None, year=2018):
    return county, year, month, amount, 0.0, None, None, published and utc(published)


def make_tax_row(county, month, amount, published=None):
    return (
        county,
        2018,
        month,
        amount,
        0.0,
        None,
        None,
        None,
        None,
        published and utc(published),
    )


def test_cleaning_reports_indicator_names_and_quarantines_invalid_dates(
    spark, tmp_path
):
    rows = [
        ("Orla", 2018, 1, -10.9, math.nan, "WH", None),
        (None, 2018, 1, None, 1.0, "NS", None),
        ("Orla", 2018, 13, 1.0, 1.0, "ONLY IN A BAD ROW", "PN"),
        ("Orla", None, 1),
    ]
    data_dir = write_tables(tmp_path, monthly_sales=rows, monthly_tax=rows)

    sales_df = monthly_sales_clean(spark, data_dir, tmp_path)
    assert_rows(
        sales_df,
        [("Orla", JANUARY, -10, 0, [0, 1], []), (None, JANUARY, 0, 1, [1, 0], [])],
    )
    indicator_cols = ["med_blank_code_NS", "med_blank_code_WH"]
    assert read_report(tmp_path, "sales_indicators") == {
        "med_flags": indicator_cols,
        "rec_flags": [],
    }

    tax_df = monthly_tax_clean(spark, data_dir, tmp_path)
    assert_rows(tax_df, [("Orla", JANUARY, -10, 0), (None, JANUARY, 0, 1)])
    indicators_df = monthly_tax_indicators(spark, data_dir)
    assert_rows(
        indicators_df.select("county", *indicator_cols), [("Orla", 0, 1), (None, 1, 0)]
    )

    for feed in ("monthly_sales", "monthly_tax"):
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{feed}")
        assert_rows(
            quarantine_df.select("month", "reason"),
            [(13, "bad_month"), (1, "bad_month")],
        )


def test_annual_totals_truncate_before_summing_fan_out_duplicates_and_drop_unmatched_tax(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        monthly_sales=[
            make_sales_row("Cents", 1, 10.9),
            make_sales_row("Cents", 2, 10.9),
            *[make_sales_row("Six", 1, 10.0)] * 2,
        ],
        monthly_tax=[
            make_tax_row("Cents", 3, 7.5),
            *[make_tax_row("Six", 1, 1.0)] * 3,
            make_tax_row(None, 1, 1.0),
        ],
    )
    annual_df = annual_sales_tax(spark, data_dir, tmp_path)
    assert_rows(annual_df, [("Cents", 2018, 20, 0, 0, 0), ("Six", 2018, 60, 0, 6, 0)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/monthly_tax")
    assert collect_rows(quarantine_df, "reason") == [("no_county",)]
    reconciliation_df = sales_tax_reconciliation(spark, data_dir)
    assert_rows(
        reconciliation_df,
        [("Cents", 2018, 0, 2, 1, 0, 7), ("Six", 2018, 1, 0, 0, 1, 0)],
    )


def test_month_duplicated_in_both_feeds_is_summed_without_join_explosion(
    spark, tmp_path
):
    num_copies = 100_000
    data_dir = write_tables(
        tmp_path,
        monthly_sales=[make_sales_row("Hot", 1, 3.0)] * num_copies,
        monthly_tax=[make_tax_row("Hot", 1, 1.0)] * num_copies,
    )
    assert_rows(
        annual_sales_tax(spark, data_dir),
        [("Hot", 2018, 3 * num_copies**2, 0, num_copies**2, 0)],
    )


def test_revenue_is_annualised_using_latest_month_across_counties(spark, tmp_path):
    rows = [
        make_sales_row("A", 12, 100.0),
        make_sales_row("A", 1, 100.0, year=2019),
        make_sales_row("B", 8, 0.0, year=2019),
    ]
    assert_rows(
        annualised_revenue(spark, write_tables(tmp_path, monthly_sales=rows)),
        [
            ("A", 2018, 100, 12, 100.0, None),
            ("A", 2019, 100, 8, 150.0, 0.5),
            ("B", 2019, 0, 8, 0.0, None),
        ],
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(0)
    amounts = [
        rng.choice([0.0, -rng.random(), rng.paretovariate(1)]) for _ in range(60_000)
    ]
    rows = [(None, 2018, 1, amount) for amount in [*amounts, None, math.nan, math.inf]]
    data_dir = write_tables(tmp_path, monthly_sales=rows[::2])
    add_file(tmp_path, "monthly_sales", rows[1::2])

    amounts.sort()
    quantiles = collect_rows(approx_sales_quantiles(spark, data_dir))
    expected = [
        (2018, "med", percentile, 60_000) for percentile in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:4] for row in quantiles] == expected
    for _, _, percentile, count, amount in quantiles:
        rank = count * percentile / 100
        tolerance = count / 10_000 + 1
        assert amount in amounts
        assert (
            bisect_left(amounts, amount) - tolerance
            < rank
            <= bisect_right(amounts, amount) + tolerance
        )


def test_upsert_keeps_latest_restatement_with_late_and_replayed_batches(
    spark, tmp_path
):
    initial_rows = [
        make_sales_row("A", 1, 5.0, "2019-02-01"),
        make_sales_row("A", 1, 7.0, "2019-02-01"),
        make_sales_row("B", 1, 9.0),
    ]
    data_dir = write_tables(tmp_path / "first", monthly_sales=initial_rows)
    monthly_sales_upsert(spark, data_dir, tmp_path)

    late_rows = [
        make_sales_row("A", 1, 99.0, "2018-03-01"),
        make_sales_row("B", 1, 1.0, "2018-03-01"),
    ]
    monthly_sales_upsert(
        spark, write_tables(tmp_path / "late", monthly_sales=late_rows), tmp_path
    )

    expected = [
        ("A", JANUARY, 7, 0, utc("2019-02-01")),
        ("B", JANUARY, 1, 0, utc("2018-03-01")),
    ]
    assert_rows(monthly_sales_upsert(spark, data_dir, tmp_path), expected)
    assert spark.read.parquet(f"{tmp_path}/current_sales/*").count() == 3


def test_incremental_update_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    before_cutoff = "2018-12-31 23:59:59"
    at_cutoff = "2019-01-01"
    data_dir = write_tables(
        tmp_path,
        monthly_sales=[
            *(
                make_sales_row(county, 1, 10.0, before_cutoff)
                for county in ("Late tax", "Touched")
            ),
            make_sales_row("Quiet", 1, 10.0),
            make_sales_row("Touched", 2, 0.5, at_cutoff),
            make_sales_row("New", 1, 10.0, at_cutoff),
        ],
        monthly_tax=[
            make_tax_row("Late tax", 1, 1.0, before_cutoff),
            make_tax_row("Late tax", 1, 2.0, at_cutoff),
        ],
    )
    expected = [
        ("Late tax", 2018, 20, 0, 3, 0, "updated"),
        ("New", 2018, 10, 0, 0, 0, "inserted"),
        ("Quiet", 2018, 10, 0, 0, 0, "unchanged"),
        ("Touched", 2018, 10, 0, 0, 0, "unchanged"),
    ]
    assert_rows(annual_sales_tax_incremental(spark, data_dir, tmp_path), expected)
    rerun_df = annual_sales_tax_incremental(spark, data_dir, tmp_path)
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in expected])
    assert spark.read.parquet(f"{tmp_path}/annual_revenue/*").count() == 3 + 2


def test_oversized_amount_is_quarantined_and_its_code_is_not_encoded(spark, tmp_path):
    rows = [make_sales_row("Orla", 1, 5.0), ("Orla", 2018, 1, None, 2.0**63, "NS")]
    data_dir = write_tables(tmp_path / "data", monthly_sales=rows)
    assert_rows(
        monthly_sales_clean(spark, data_dir, tmp_path),
        [("Orla", JANUARY, 5, 0, [], [])],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/monthly_sales")
    assert_rows(
        quarantine_df.select("rec_sales", "reason"), [(2.0**63, "oversized_amount")]
    )
    assert_rows(annual_sales_tax(spark, data_dir), [("Orla", 2018, 5, 0, 0, 0)])


def test_indicator_columns_do_not_collide_for_codes_differing_only_in_case(
    spark, tmp_path
):
    rows = [(code, 2018, 1, None, None, code) for code in ("NS", "ns", "WH")]
    data_dir = write_tables(tmp_path / "data", monthly_tax=rows)
    monthly_tax_indicators(spark, data_dir, tmp_path).write.parquet(
        f"{tmp_path}/stored"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    code_by_column = read_report(tmp_path, "tax_indicators")
    assert len(code_by_column) == 3 and code_by_column["med_blank_code_WH"] == "WH"
    for column, code in code_by_column.items():
        assert collect_rows(stored_df.filter(f"{column} = 1"), "county") == [(code,)]
