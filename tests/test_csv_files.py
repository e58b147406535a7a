import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyshire.plans.ingest.catalog import csv_catalog_scan
from tallyshire.plans.ingest.csv_tables import sales_csv_ingest
from tallyshire.sources.csv_files import parse_fields, read_records
from tallyshire.sources.landing import BLOCK_BYTES, Landing
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import make_csv_text, write_landing_files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_parsed_records(landing):
    return read_records(landing).withColumn("fields", parse_fields())


@pytest.fixture(params=[BLOCK_BYTES, 100], ids=["whole", "split"])
def parse(request, spark, tmp_path):
    """Return a parser that reads files whole, or in 100-byte blocks to simulate large files."""
    return lambda files: read_parsed_records(
        Landing(spark, write_landing_files(tmp_path, files), request.param)
    )


def test_round_trips_records_written_by_csv_module(parse):
    rng = random.Random(1)
    fragments = [
        "a",
        "ñ",
        ",",
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "x" * 60,
        "\N{NEXT LINE}",
    ]
    tables = {
        f"{directory}/t.csv": [
            [
                "".join(rng.choices(fragments, k=rng.randrange(6)))
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(40)
        ]
        for directory in ("a", "b")
    }
    records_df = parse(
        {path: make_csv_text([["H\n1", path], *rows]) for path, rows in tables.items()}
    )
    assert_rows(
        records_df.filter("NOT is_header").drop("is_header"),
        [(path, ["h\n1", path], row) for path, rows in tables.items() for row in rows],
    )


def test_ignores_bom_empty_lines_and_mixed_line_endings(parse):
    records_df = parse(
        {"t.csv": BYTE_ORDER_MARK + '\r\n"Med Sales",B\n\n1,2\r\n\r\n""\n \na\rb,'}
    )
    assert set(map(str, collect_rows(records_df, "header"))) == {
        "(['med_sales', 'b'],)"
    }
    fields_df = records_df.filter("NOT is_header").select("fields")
    assert_rows(fields_df, [(["1", "2"],), ([""],), ([" "],), (["a\rb", ""],)])


def test_parses_large_field_and_unescaped_quote(parse):
    large_field = '"a,\n' * 200_000
    records_df = parse({"t.csv": 'h\n5" pipe,x\n' + make_csv_text([[large_field]])})
    assert_rows(
        records_df.filter("NOT is_header").select("fields"),
        [(['5" pipe', "x"],), ([large_field],)],
    )


def test_unclosed_quote_is_treated_as_literal(parse):
    # Synthetic file, intentionally malformed.
    records_df = parse({"t.csv": 'h\n"open\n' + "row\n" * 300})
    fields_df = records_df.filter("NOT is_header").select("fields")
    assert_rows(fields_df, [(['"open'],), *[(["row"],)] * 300])


def test_malformed_quoting_parses_identically_across_block_sizes(spark, tmp_path):
    # Synthetic files, intentionally malformed.
    rng = random.Random(2)
    fragments = ['"', '"', '""', ",", "\n", "\n", "\r\n", "ñ", BYTE_ORDER_MARK]
    files = {f"{n}.csv": "".join(rng.choices(fragments, k=n % 60)) for n in range(600)}
    expected = collect_rows(
        read_records(Landing(spark, write_landing_files(tmp_path, files)))
    )
    for block_bytes in (1, 13):
        assert_rows(read_records(Landing(spark, tmp_path, block_bytes)), expected)


def test_large_file_with_unescaped_quotes_loses_no_records(spark, tmp_path):
    # Synthetic records, intentionally malformed.
    records = f'5" pipe,2018,1,{"x" * 1000}\n' + '"two\nlines",2018,13,\n'
    landing_dir = write_landing_files(
        tmp_path, {"monthly_sales.csv": "county,year,month,note\n" + records * 35_001}
    )
    status_counts_df = (
        sales_csv_ingest(spark, landing_dir).groupBy("county", "status").count()
    )
    assert_rows(
        status_counts_df,
        [('5" pipe', "ok", 35_001), ("two\nlines", "bad_month", 35_001)],
    )


def test_lists_all_landing_files_regardless_of_name_size_or_depth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyshire.sources.landing.FOLDERS_PER_TASK", 2)
    files = {
        "a b/ñ+%41 [x].csv": b"1",
        "year=2018/z.pdf": b"22",
        "a b/empty #1.pdf": b"",
    }
    files |= {"_office/.hidden/c:d/_e.csv": b"3", "1/2/3/4/5/6.txt": b"4"}
    landing = Landing(spark, write_landing_files(tmp_path / "in box", files))
    assert_rows(landing.files(F.lit(True)), files.items())


def test_catalog_unions_files_by_name_and_aligns_columns_by_header(spark, tmp_path):
    files = {
        "a/shop list.csv": 'Name,No.,name\nAsh,1,ignored,surplus\n"NA"\n',
        "b/shop list.csv": "NO.,Extra Note\n22,\N{GRINNING FACE}\n",
        "c/shop list.csv": "Only Header",
        "c/empty.csv": "",
        "c/notes.txt": "a,b\n1,2\n",
    }
    assert_rows(
        csv_catalog_scan(spark, write_landing_files(tmp_path, files)),
        [
            ("shop list_df", "name", 1, 3, 1, 3),
            ("shop list_df", "no.", 2, 3, 2, 3),
            ("shop list_df", "extra_note", 1, 3, 1, 1),
            ("shop list_df", "only_header", 1, 3, 0, 0),
        ],
    )
    shops_df = spark.sql("SELECT name, `no.` FROM `shop list_df`")
    assert_rows(shops_df, [("Ash", "1"), (None, None), (None, "22")])


def test_catalog_supports_arbitrary_table_and_column_names(spark, tmp_path):
    header = ["", "NA", "a`b\nc", "it's", "${x}"]
    profile_df = csv_catalog_scan(
        spark,
        write_landing_files(tmp_path, {"v1.`2.csv": make_csv_text([header, "12345"])}),
    )
    assert collect_rows(profile_df, "column_name") == sorted(
        (name.lower(),) for name in header
    )
    row = spark.table("`v1.``2_df`").first()
    assert row.asDict() == {name.lower(): value for name, value in zip(header, "12345")}


def test_sales_ingest_routes_records_by_status_and_is_idempotent(spark, tmp_path):
    path = "_office/monthly_sales.csv"
    # Synthetic records, intentionally malformed.
    csv_text = """MONTH,Year,County,Note,Med Sales
01,2018, Orla,x,-10.9
1,2018,NA,,N/A
13,2018,Dory,,1
13,2018,Dory,,1e3
1,99999999999,Dory
1,2018,Dory,,99999999999999999999
"""
    landing_dir = write_landing_files(
        tmp_path / "in", {path: csv_text, "office/old_monthly_sales.csv": csv_text}
    )
    for _ in range(2):
        assert_rows(
            sales_csv_ingest(spark, landing_dir, tmp_path / "out").drop("file_path"),
            [
                (" Orla", date(2018, 1, 1), -10, 0, "ok"),
                (None, date(2018, 1, 1), 0, 0, "ok"),
                ("Dory", None, None, None, "bad_month"),
                *[("Dory", None, None, None, "bad_number")] * 2,
                ("Dory", None, None, None, "oversized_amount"),
            ],
        )
    assert spark.read.parquet(f"{tmp_path}/out/ingested_sales.parquet").count() == 2
    quarantined_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine/ingested_sales")
    )
    assert len(quarantined_rows) == 4
    assert (path, ["13", "2018", "Dory", "", "1"], "bad_month") in quarantined_rows
