from collections import Counter

import pytest

from tallyshire.definitions import build_sql_definition
from tallyshire.plans.licences.history import licence_churn, licence_history
from tallyshire.plans.licences.ownership import (
    approx_distinct_licensees,
    approx_frequent_licensees,
    estimate_owner_counts,
    find_frequent_owners,
)
from tallyshire.plans.licences.registry import (
    FIELDS,
    Layout,
    build_registry,
    licence_list_layouts,
    licence_registry,
)
from tallyshire.plans.licences.shops import shops_all_pages, shops_by_year
from tallyshire.plans.licences.zip_matching import (
    licence_zip_rejects,
    licence_zip_repair,
)
from tallyshire.sources.tables import read_table
from tests.support.compare import assert_rows, read_report, collect_rows, run_sql
from tests.support.tables import (
    SHEET_HEADER,
    make_grid_rows,
    make_sheet_rows,
    make_shop_row,
    write_tables,
)


def test_registry_extracts_available_fields_from_each_layout(spark, tmp_path):
    rows_with_type = [
        ["Title"],
        ["License Type ", *SHEET_HEADER],
        ["Retail", *"abcdef", "surplus"],
    ]
    cells = [
        *make_grid_rows("a/retail_aug_2019.xlsx", rows_with_type),
        *make_grid_rows("a/retail_aug_2019.xlsx", [["Notes"]] * 3, table=1),
        *make_grid_rows(
            "a/med_2014.pdf",
            [["Title"], ["ZIP", "Licensee", "License #"], ["1", "Ash", "L1"]],
        ),
        *make_grid_rows("a/rec_2014.pdf", [["Title"], ["2", "Birch", "L2"]]),
        *make_grid_rows("b/rec_2014.pdf", [["Title"], ["3", "No header", "L3"]]),
        *make_grid_rows("a/med_2015.pdf", [["Ash\nTown\n4"]]),
        *make_grid_rows("a/rec_2015.pdf", [["Licensee\nZip"], ["Ash\n5\nTown"]]),
        *make_grid_rows("a/readme.xlsx", [["x"]] * 3),
    ]
    data_dir = write_tables(tmp_path, licence_cells=cells)
    assert_rows(
        licence_registry(spark, data_dir).select("source", "year", *FIELDS),
        [
            ("rec", 2019, *"abcdef"),
            ("med", 2014, "Ash", *[None] * 4, "1"),
            ("rec", 2014, "Birch", *[None] * 4, "2"),
            ("rec", 2014, *[None] * 6),
            ("med", 2015, *[None] * 5, "4"),
            ("rec", 2015, *[None] * 5, "5"),
        ],
    )
    layouts = {
        row.file_path: row for row in licence_list_layouts(spark, data_dir).collect()
    }
    assert [path for path, row in layouts.items() if not row.is_list] == [
        "a/readme.xlsx"
    ]
    assert layouts["a/retail_aug_2019.xlsx"].missing_fields == ""
    assert layouts["a/rec_2014.pdf"].missing_fields == "dba,license_num,address,city"
    assert layouts["b/rec_2014.pdf"].missing_fields == ",".join(FIELDS)
    assert layouts["a/med_2015.pdf"].missing_fields == ",".join(FIELDS[:-1])


@pytest.mark.parametrize(
    ("name", "skipped"),
    [
        ("rec_2018.xlsx", {0, 1, 287}),
        ("med_2018.xlsx", {0, 1}),
        ("rec_2015.pdf", {0, 29}),
    ],
)
def test_junk_rows_are_dropped_only_from_affected_files(spark, tmp_path, name, skipped):
    data_dir = write_tables(tmp_path, licence_cells=make_grid_rows(name, [["x"]] * 300))
    retained_indices = {
        index for (index,) in collect_rows(licence_registry(spark, data_dir), "row_idx")
    }
    assert set(range(300)) - retained_indices == skipped


def test_build_registry_supports_custom_layout(spark, tmp_path):
    rows = make_grid_rows("rec_2020.pdf", [["1\nAsh"], ["junk"], ["2\nBirch"]])
    cells_df = read_table(
        spark, write_tables(tmp_path, licence_cells=rows), "licence_cells"
    )
    layout = Layout(".pdf", "rec_2020", first_row=0, junk_rows=(1,), zip_line=1)
    assert collect_rows(build_registry(cells_df, [layout]), "year", "zip") == [
        (2020, "1"),
        (2020, "2"),
    ]


def test_shop_counts_with_and_without_known_undercounts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        licence_cells=[
            *make_sheet_rows(
                "med_2018.xlsx",
                [
                    make_shop_row("1"),
                    make_shop_row("1", ""),
                    make_shop_row("1", None),
                    make_shop_row("1-1234"),
                ],
            ),
            *make_grid_rows("med_2015.pdf", [["Ash\n1"]]),
            *make_grid_rows("med_2015.pdf", [["Birch\n1"]], table=1),
        ],
        zip_codes=[(1, "Town", "Orla")] * 2,
    )
    counts_df = shops_by_year(spark, data_dir, tmp_path)
    assert_rows(counts_df, [("Orla", 2015, 0, 0), ("Orla", 2018, 4, 0)])
    assert read_report(tmp_path, "licence_matching") == {"without_county": 1}
    assert_rows(
        shops_all_pages(spark, data_dir), [("Orla", 2015, 2, 0), ("Orla", 2018, 3, 0)]
    )


def test_unmatched_licences_get_reject_reason_and_only_unambiguous_repairs(
    spark, tmp_path
):
    unmatched_rows = [
        make_shop_row(" ", city=""),
        make_shop_row("1-99"),
        make_shop_row("2-99", city=" VILLE"),
        make_shop_row("3"),
        make_shop_row("4"),
    ]
    zip_lookup = [
        (1, "Town", "Orla"),
        (2, "Town", "Dory"),
        (2, "Ville", "Orla"),
        (3, "Town", None),
    ]
    cells = make_sheet_rows("med_2018.xlsx", [*unmatched_rows, make_shop_row("1")])
    data_dir = write_tables(tmp_path, licence_cells=cells, zip_codes=zip_lookup)

    reasons = collect_rows(licence_zip_rejects(spark, data_dir), "row_idx", "reason")
    assert reasons == list(
        enumerate(["missing", *["malformed"] * 2, "no_county", "unknown"], 2)
    )
    repairs_df = (
        licence_zip_repair(spark, data_dir).filter("method != 'none'").drop("file_path")
    )
    assert_rows(repairs_df, [(3, "Orla", "digits"), (4, "Orla", "city")])


def test_relocation_creates_new_version_and_closes_licence_in_old_county(
    spark, tmp_path
):
    zip_by_year = {2016: "1", 2017: "1", 2018: "2", 2020: "2"}
    cells = [
        row
        for year, code in zip_by_year.items()
        for row in make_sheet_rows(f"med_{year}.xlsx", [make_shop_row(code)])
    ]
    zip_lookup = [(1, "Town", "Orla"), (2, "Town", "Dory")]
    data_dir = write_tables(tmp_path, licence_cells=cells, zip_codes=zip_lookup)

    versions = collect_rows(
        licence_history(spark, data_dir), "first_year", "last_year", "is_current"
    )
    assert versions == [(2016, 2017, False), (2018, 2018, False), (2020, 2020, True)]
    assert_rows(
        licence_churn(spark, data_dir).drop("source"),
        [("Orla", 2017, 0, 1, 0), ("Orla", 2018, 0, 0, 1), ("Dory", 2018, 1, 0, 0)],
    )


def test_sketches_match_exact_counts_on_sample_data(spark, sample_dir):
    owners_sql = f"""SELECT year, source, lower(trim(licensee, ' ')) AS owner
        FROM ({build_sql_definition("licence_registry")}) WHERE owner <> ''"""
    counts_sql = f"""SELECT year, coalesce(source, 'all'), count(*), count(DISTINCT owner)
        FROM ({owners_sql}) GROUP BY year, ROLLUP (source)"""
    assert_rows(
        approx_distinct_licensees(spark, sample_dir), run_sql(counts_sql, sample_dir)[1]
    )

    exact_counts = Counter(owner for _, _, owner in run_sql(owners_sql, sample_dir)[1])
    total = exact_counts.total()
    frequent_owners = [
        (owner, count, total)
        for owner, count in exact_counts.items()
        if count >= 0.75 * total / 200
    ]
    assert_rows(approx_frequent_licensees(spark, sample_dir), frequent_owners)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    registry_df = spark.range(400_000).selectExpr(
        "2018 AS year",
        "if(id % 2 = 0, 'med', 'rec') AS source",
        """CASE WHEN id % 200 = 0 THEN ' Chain' WHEN id % 500 = 1 THEN 'Too small'
                ELSE string(id div 2) END AS licensee""",
    )
    estimates = collect_rows(estimate_owner_counts(registry_df), "source", "owners")
    assert [owners for _, owners in estimates] == pytest.approx([199_000] * 3, rel=0.03)
    duplicated_df = registry_df.union(registry_df).repartition(5)
    assert (
        collect_rows(estimate_owner_counts(duplicated_df), "source", "owners")
        == estimates
    )

    ((owner, entries, total),) = collect_rows(find_frequent_owners(registry_df))
    assert (owner, total) == ("chain", 400_000)
    assert entries == pytest.approx(2000, abs=total / 4000)


def test_sketches_return_no_rows_for_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert_rows(approx_distinct_licensees(spark, data_dir), [])
    assert_rows(approx_frequent_licensees(spark, data_dir), [])
