"""Tests that ingesting raw landing files gives the same results as the equivalent tables."""

import json
import math
from itertools import groupby

import pytest
from pyspark.sql.types import StructType

from tallyshire.definitions import build_sql_definition
from tallyshire.jobs import JOBS
from tallyshire.plans.geography.maps import map_layer
from tallyshire.plans.ingest import refresh
from tallyshire.plans.ingest.refresh import CSV_TABLES, refresh_all, refresh_data_folder
from tallyshire.plans.ingest.shop_lists import shops_from_documents
from tallyshire.sources.tables import SCHEMAS
from tests.support.compare import assert_matches_sql, assert_rows, read_report
from tests.support.files import (
    make_csv_text,
    make_directory_page,
    write_landing_files,
    pdf,
    workbook,
)
from tests.support.hostile import generate_edge_case_tables
from tests.support.tables import (
    SHEET_HEADER,
    make_grid_rows,
    make_sheet_rows,
    make_shop_row,
    make_square_row,
    write_tables,
)


def as_csv_holds_it(value):
    is_blank = value == "" or isinstance(value, float) and not math.isfinite(value)
    return None if is_blank else value


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A data folder, and a landing folder with the same content plus some corrupt files."""
    edge_case_tables = generate_edge_case_tables(seed=1)
    tables = {
        t: [tuple(map(as_csv_holds_it, row)) for row in edge_case_tables[t]]
        for t in CSV_TABLES
    }
    tables["zip_codes"] = [
        (1, "Town", "Orla"),
        (1, "Town", "Dory"),
        (2, "Town", "Cañon"),
    ]
    tables["county_shapes"] = [make_square_row("co-1", "Orla", 0.0)]
    tables["licence_cells"] = [
        *make_sheet_rows(
            "a/rec_2018.xlsx",
            [
                make_shop_row("1"),
                make_shop_row("2.0"),
                make_shop_row("2", licensee=None),
                make_shop_row("7"),
            ],
        ),
        *make_grid_rows(
            "a/med_2014.pdf",
            [["Title"], SHEET_HEADER[::-1], make_shop_row("2", dba="")[::-1]],
        ),
        *make_grid_rows(
            "a/rec_2014.pdf", [["Title"], make_shop_row("1", dba="")[::-1]]
        ),
        *make_grid_rows("a/rec_2015.pdf", [["Title"], ["Owner\n2\nTown"]]),
        *make_grid_rows("b/rec_2014.pdf", [["Title"], make_shop_row("1", dba="")]),
    ]

    # Synthetic files, deliberately corrupted for this test.
    files = {
        "b/med_2014.pdf": b"%PDF-1.4",
        "c/monthly_tax.csv": "county,year\nOrla,twenty\n",
    }
    files["pages/1.html"] = make_directory_page(tables["zip_codes"])
    fields = ("code", "name", "state", "lons", "lats")
    files["maps/county_shapes.json"] = json.dumps(
        dict(zip(fields, tables["county_shapes"][0]))
    )
    for path, rows in groupby(tables["licence_cells"], key=lambda row: row[0]):
        files[path] = (pdf if path.endswith(".pdf") else workbook)(
            [row[3] for row in rows]
        )
    for name in CSV_TABLES:
        header = [
            n.replace("_", " ").title() for n in StructType.fromDDL(SCHEMAS[name]).names
        ]
        files[f"a/{name}.csv"] = make_csv_text([header, *tables[name][::2]])
        files[f"b/{name}.csv"] = make_csv_text(
            row[::-1] for row in [header, *tables[name][1::2]]
        )

    root = tmp_path_factory.mktemp("refresh")
    return write_tables(root / "tables", **tables), write_landing_files(
        root / "landing", files
    )


def test_rerun_after_interrupted_refresh_writes_both_tables(
    spark, folders, tmp_path, monkeypatch
):
    data_dir, landing_dir = folders

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "store_modeling_set", raise_interrupted)
        refresh_all(spark, landing_dir, tmp_path)

    panel_df = refresh_all(spark, landing_dir, tmp_path)
    assert_matches_sql(panel_df, build_sql_definition("county_year_panel"), data_dir)
    modeling_df = spark.read.parquet(f"{tmp_path}/modeling_set.parquet")
    assert_matches_sql(modeling_df, build_sql_definition("modeling_set"), data_dir)
    assert_matches_sql(
        map_layer(spark, tmp_path), build_sql_definition("map_layer"), data_dir
    )

    bad_records_df = spark.read.parquet(f"{tmp_path}/quarantine/monthly_tax_csv")
    assert_rows(
        bad_records_df, [("c/monthly_tax.csv", ["Orla", "twenty"], "bad_number")]
    )
    bad_files_df = spark.read.parquet(f"{tmp_path}/quarantine/documents")
    assert_rows(bad_files_df, [("b/med_2014.pdf", "ValueError: not a complete PDF")])


def test_shops_from_documents_match_shops_from_tables(spark, folders, tmp_path):
    data_dir, landing_dir = folders
    shops_df = shops_from_documents(spark, landing_dir, tmp_path)
    assert_matches_sql(shops_df, build_sql_definition("shops_by_year"), data_dir)
    assert read_report(tmp_path, "licence_matching")["without_county"] == 2


def test_empty_landing_folder_returns_empty_panel(spark, tmp_path):
    assert_rows(refresh_all(spark, write_landing_files(tmp_path, {})), [])


def test_refreshed_folder_contains_all_pages_and_supports_downstream_jobs(
    spark, tmp_path
):
    shop_row = make_shop_row("1", dba="")
    sales_csv = "county,year,month,med_sales\nOrla,2018,1,10.5\n"
    three_page_pdf = pdf(
        [["Title"], SHEET_HEADER, shop_row], [shop_row] * 2, [shop_row] * 4
    )
    files = {
        "_a/med_2014.pdf": three_page_pdf,
        "_a/rec_2018.xlsx": b"",
        "_a/monthly_sales.csv": sales_csv,
        "_a/monthly_tax.csv": "county,year,month,med_tax_rev\nOrla,2018,1,1\n",
        "1.html": make_directory_page([(1, "Town", "Orla")]),
        "zip_pages-2.json": json.dumps(
            {"page_id": 7, "url": "u", "html": "<p>No table</p>"}
        ),
    }
    landing_dir = write_landing_files(tmp_path / "in", files)
    data_dir = tmp_path / "data"
    for _ in range(2):
        totals = {
            r[:2]: r[2:]
            for r in refresh_data_folder(spark, landing_dir, data_dir).collect()
        }
        assert (
            JOBS["stream_sales_tax_join"](spark, data_dir, tmp_path / "stream").count()
            == 1
        )

    assert {table for table, _ in totals} == set(SCHEMAS)
    assert totals["monthly_sales", "med_sales"] == (1, 1, 10.5)
    assert totals["monthly_sales", "published_at"] == (1, 0, 0)
    assert totals["licence_cells", "table_idx"] == (9, 9, 1 * 2 + 2 * 4)
    assert totals["licence_cells", "cells"] == (9, 9, 1 + 8 * 6)
    assert totals["licence_files", "body"] == (2, 2, len(three_page_pdf))
    assert totals["zip_pages", "url"] == (2, 2, len("1.html" + "u"))
    assert totals["county_shapes", "lons"] == (0, 0, 0)

    assert_rows(JOBS["shops_by_year"](spark, data_dir), [("Orla", 2014, 1, 0)])
    assert_rows(JOBS["shops_all_pages"](spark, data_dir), [("Orla", 2014, 7, 0)])
    assert_rows(JOBS["zip_county_lookup"](spark, data_dir), [(1, "Orla")])
    assert_rows(JOBS["stream_shop_counts"](spark, data_dir), [])
    inventory_df = JOBS["licence_file_inventory"](spark, data_dir).select(
        "year", "grid_rows"
    )
    assert_rows(inventory_df, [(2014, 9), (2018, 0)])
