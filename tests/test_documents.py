"""Tests for table extraction from XLSX, PDF and HTML documents."""

import html
import re

import pytest
from pyspark.errors import PythonException

from tallyshire.plans.ingest.directory import html_table_scan, zip_county_lookup
from tallyshire.plans.ingest.shop_lists import (
    document_tables_scan,
    licence_file_inventory,
    pdf_grid_scan,
    xlsx_grid_scan,
)
from tallyshire.sources.pdf import page_tables
from tallyshire.sources.xlsx import sheet_tables
from tests.support.compare import assert_rows, run_sql
from tests.support.files import (
    make_directory_page,
    write_landing_files,
    pdf,
    make_raw_pdf,
    make_raw_workbook,
    workbook,
)
from tests.support.tables import write_tables


def test_xlsx_parses_all_cell_types():
    shared_strings = """<si><t xml:space="preserve"> Leaf &amp; Root </t></si><si><t/></si>
        <si><r><t>Ca</t></r><r><rPr/><t>ñon_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"""
    sheet_data = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>2</v></c><c r="D2"/></row>
        <row r="3"><c r="A3" s="1"/></row>
        <row><c><v>80202.0</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row>
        <row r="9"><c r="A9" t="s"><v>1</v></c><c r="AB9" t="str"><f>X</f><v>far</v></c></row>"""
    assert next(sheet_tables(make_raw_workbook(sheet_data, shared_strings))) == [
        (1, [" Leaf & Root ", None, "Cañon\r"]),
        (3, ["80202.0", "ab"]),
        (8, ["", *[None] * 26, "far"]),
    ]


@pytest.mark.parametrize("deflate", [False, True])
def test_pdf_extracts_one_table_per_page(deflate):
    table = [
        ["Title", ""],
        ["Café (East) \\ €5\nsecond line", "1 2 3 4 re ) Tj 9 0 obj endstream"],
    ]
    pdf_bytes = pdf(table, [], [["third page"]], deflate=deflate)
    assert list(page_tables(pdf_bytes)) == [
        list(enumerate(table)),
        [],
        [(0, ["third page"])],
    ]


def test_pdf_handles_escapes_relative_moves_and_negative_height_rectangles():
    content = rb"""0 50.3 40 -20.1 re S 40 30.2 40 20.1 re S
        BT 2 45 Td (Ca\361on\t(x)) Tj 0 -10 Td (below) Tj ET BT 500 45 Td (outside) Tj ET"""
    assert next(page_tables(make_raw_pdf(content))) == [(0, ["Cañon\t(x)\nbelow", ""])]


@pytest.mark.parametrize(
    ("scan", "build", "extension"),
    [(xlsx_grid_scan, workbook, "xlsx"), (pdf_grid_scan, pdf, "pdf")],
)
def test_quarantines_unreadable_files_and_reads_valid_ones(
    spark, tmp_path, scan, build, extension
):
    valid_file = build([["a"], ["b", "c"]])
    # Simulated failed downloads.
    corrupt_files = {
        "empty": b"",
        "cut": valid_file[:-30],
        "error": b"<html>Not found</html>",
    }
    files = {
        f"x/{stem}.v1.{extension}": body
        for stem, body in {"good": valid_file, **corrupt_files}.items()
    }
    grid_df = scan(
        spark,
        write_landing_files(tmp_path / "in", {**files, "x/other.txt": b""}),
        tmp_path,
    )

    path = f"x/good.v1.{extension}"
    assert_rows(grid_df, [(path, "good", 0, ["a"]), (path, "good", 1, ["b", "c"])])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{extension}")
    assert_rows(
        quarantine_df.select("file_path"),
        [(f"x/{stem}.v1.{extension}",) for stem in corrupt_files],
    )


def test_tables_are_indexed_in_document_order(spark, tmp_path):
    files = {
        "a.pdf": pdf([["1"], ["2"]], [], [["3"]]),
        "b.xlsx": workbook([["x"]]),
        "c.pdf": b"",
    }
    assert_rows(
        document_tables_scan(
            spark, write_landing_files(tmp_path / "in", files), tmp_path
        ),
        [
            *[("a.pdf", 0, 0, ["1"]), ("a.pdf", 0, 1, ["2"]), ("a.pdf", 2, 0, ["3"])],
            *[("b.xlsx", 0, 0, ["x"]), ("b.xlsx", 1, 0, ["0"])],
        ],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/documents").first().file_path
        == "c.pdf"
    )


def test_custom_pdf_extractor_leaves_no_partial_rows_on_failure(spark, tmp_path):
    def extract_delimited_lines(body):
        yield enumerate(line.decode("ascii").split("|") for line in body.splitlines())

    landing_dir = write_landing_files(
        tmp_path, {"a.pdf": "x|y\nz", "b.pdf": "fine\nñot"}
    )
    grid_df = pdf_grid_scan(spark, landing_dir, extractor=extract_delimited_lines)
    assert_rows(grid_df, [("a.pdf", "a", 0, ["x", "y"]), ("a.pdf", "a", 1, ["z"])])


def test_missing_executor_dependency_fails_job(spark, tmp_path):
    def raise_import_error(body):
        raise ImportError("no PDF library")

    with pytest.raises(PythonException, match="no PDF library"):
        pdf_grid_scan(
            spark,
            write_landing_files(tmp_path, {"a.pdf": "x"}),
            extractor=raise_import_error,
        )


def test_only_truncated_sample_files_are_unreadable(spark, sample_dir):
    _, files = run_sql("FROM licence_files", sample_dir)
    eof_markers = b"PK\x05\x06", b"%%EOF"
    is_complete_by_path = {
        path: any(marker in body[-30:] for marker in eof_markers)
        for path, body in files
    }
    inventory_df = licence_file_inventory(spark, sample_dir)
    status_df = inventory_df.selectExpr(
        "file_path", "unreadable_because IS NULL", "grid_rows > 0"
    )
    assert_rows(
        status_df,
        [
            (path, is_complete, is_complete)
            for path, is_complete in is_complete_by_path.items()
        ],
    )


def test_html_scan_reads_only_first_table_element(spark, tmp_path):
    page = """<!-- <table><tr><td>comment</td></tr></table> --><tablet></tablet>
        <TABLE summary="a > b"><thead><TR class=odd><TH>A</TH><th></th></TR></thead>
        <tr></tr><tr><td colspan=2>\n<i>x</i> y </td ></tr></TABLE>
        <table><tr><td>second</td></tr></table>"""
    data_dir = write_tables(
        tmp_path, zip_pages=[(1, "u", page), (2, "u", "<p>No table</p>")]
    )
    assert_rows(
        html_table_scan(spark, data_dir),
        [(1, 0, ["A", ""]), (1, 1, []), (1, 2, ["x y"])],
    )


def test_html_scan_matches_stdlib_unescape_on_sample_pages(spark, sample_dir):
    def extract_text(cell):
        return " ".join(html.unescape(re.sub("<[^>]*>", "", cell)).split())

    expected = []
    for page_id, page in run_sql("SELECT page_id, html FROM zip_pages", sample_dir)[1]:
        first_table = re.split("(?i)</table>", page)[0]
        for index, row in enumerate(re.split("(?i)<tr[^>]*>", first_table)[1:]):
            cells = re.split("(?i)<t[dh][^>]*>", row)[1:]
            expected.append((page_id, index, list(map(extract_text, cells))))
    assert_rows(html_table_scan(spark, sample_dir), expected)


def test_lookup_keeps_duplicates_and_quarantines_rows_without_numeric_zip(
    spark, tmp_path
):
    page = make_directory_page(
        [("007", "Town", "Orla"), (8, "Town", ""), (9,), ("9-1", "x", "y"), ()]
    )
    data_dir = write_tables(tmp_path, zip_pages=[(1, "u", page), (2, "u", page)])
    lookup_df = zip_county_lookup(spark, data_dir, tmp_path)
    assert_rows(lookup_df, [(7, "Orla"), (8, None), (9, None)] * 2)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/directory_rows")
    assert_rows(quarantine_df.select("cells"), [(["9-1", "x", "y"],), ([],)] * 2)
