from tallyshire.plans.licences.linkage import (
    licence_linkage_accuracy,
    licence_record_linkage,
)
from tests.support.compare import assert_rows
from tests.support.tables import (
    SHEET_HEADER,
    make_grid_rows,
    make_sheet_rows,
    make_shop_row,
    write_tables,
)


def test_records_are_linked_by_highest_priority_unambiguous_key(spark, tmp_path):
    later_rows = [
        make_shop_row("1", "Ash LLC", "M1", "1 Elm St"),
        make_shop_row("1", "New Owner", "M2", "2 Elm St"),
        make_shop_row("1", "Birch", "M3", "9 Moved Rd"),
        make_shop_row("1", "Chain", "M4", "4 Elm St"),
        make_shop_row("1", "Chain", "M5", "5 Elm St"),
        make_shop_row("1", "Twins", "M6", "6 Elm St"),
    ]
    expected_links = {
        "ASH, llc\n1 Elm St.\nTown\n1": ("M1", "owner_and_address"),
        "Ash LLC\n8 Closed Rd\nTown\n1": (None, None),
        "Old Owner\n2 Elm St\nTown\n1": ("M2", "address"),
        "Birch\n3 Elm St\nTown\n1-1234": ("M3", "owner_and_zip"),
        "Chain\n7 Which Rd\nTown\n1": (None, None),
        "Twins\n1 Either Rd\nTown\n1": (None, None),
        "Twins\n2 Or Rd\nTown\n1": (None, None),
        "Elsewhere\n1 Far Rd\nTown\n1": (None, None),
        "": (None, None),
    }
    out_of_scope_rows = [make_shop_row("1", "Elsewhere", "X1", "1 Far Rd")]
    cells = [
        *make_grid_rows(
            "a/med_2015.pdf", [[cell_text] for cell_text in expected_links]
        ),
        *make_sheet_rows("a/med_2016.xlsx", later_rows),
        *make_sheet_rows("a/rec_2016.xlsx", out_of_scope_rows),
        *make_sheet_rows("b/med_2016.xlsx", out_of_scope_rows),
    ]
    links_df = licence_record_linkage(
        spark, write_tables(tmp_path, licence_cells=cells)
    )
    expected = [(index, *link) for index, link in enumerate(expected_links.values())]
    assert_rows(links_df.select("row_idx", "license_num", "rule"), expected)


def test_printed_licence_number_takes_precedence_over_other_match_keys(spark, tmp_path):
    numbered_rows = [
        make_shop_row("9", "Unlike", "M1", "9 Far Rd", "Ville"),
        make_shop_row("1", number="CLOSED"),
    ]
    cells = [
        *make_grid_rows("med_2014.pdf", [["Title"], SHEET_HEADER, *numbered_rows]),
        *make_sheet_rows("med_2017.xlsx", [make_shop_row("1", number="M1")]),
        *make_sheet_rows("med_2018.xlsx", [make_shop_row("1", number="M1")]),
    ]
    links_df = licence_record_linkage(
        spark, write_tables(tmp_path, licence_cells=cells)
    )
    assert_rows(
        links_df.select("row_idx", "license_num", "rule", "linked_year"),
        [(2, "M1", "printed_number", 2017), (3, None, None, None)],
    )


def test_linkage_without_licence_numbers_meets_precision_and_recall_thresholds(
    spark, sample_dir
):
    totals = licence_linkage_accuracy(spark, sample_dir).toPandas()
    totals["links"] = totals.entries.where(totals.rule != "unlinked", 0)
    totals = totals.groupby("fields_of").sum(numeric_only=True)
    precision = totals.correct / totals.links
    recall = totals.correct / totals.listed_later
    assert precision["all_fields"] > 0.99 and recall["all_fields"] > 0.98
    assert precision["med_2015"] > 0.98 and recall["med_2015"] > 0.9
    assert precision["rec_2015"] > 0.94 and recall["rec_2015"] > 0.65
