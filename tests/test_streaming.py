"""Test that streaming results match batch results regardless of batching, order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyshire.definitions import build_sql_definition
from tallyshire.jobs import JOBS
from tallyshire.sources.batch_log import BatchLog
from tallyshire.streaming.workbooks import stream_shop_counts
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.files import make_directory_page, pdf, workbook
from tests.support.hostile import generate_edge_case_tables
from tests.support.tables import SHEET_HEADER, add_file, make_shop_row, write_tables


def run_with_failure_before_commit(job, spark, data_dir, output_dir, monkeypatch):
    """Run a streaming job that fails after writing a micro-batch but before Spark commits it."""
    original_write = BatchLog.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(BatchLog, "write", write_then_fail)
        job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_annual_sales",
        "stream_sales_tax_join",
        "stream_sales_lateness",
        "stream_latest_unemployment",
    ],
)
def test_matches_sql_with_out_of_order_input_and_restart(
    spark, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "out"
    edge_case_tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    shuffled_tables = {
        table: rng.sample(edge_case_tables[table], len(edge_case_tables[table]))
        for table in ("monthly_sales", "monthly_tax", "area_unemployment")
    }
    for batch_index in range(3):
        for table, rows in shuffled_tables.items():
            add_file(data_dir, table, rows[batch_index::3])
        if batch_index == 1:
            run_with_failure_before_commit(
                job, spark, data_dir, output_dir, monkeypatch
            )
        else:
            assert_matches_sql(
                job(spark, data_dir, output_dir), build_sql_definition(name), data_dir
            )
    assert_matches_sql(
        job(spark, data_dir, output_dir), build_sql_definition(name), data_dir
    )


def test_counts_workbooks_exactly_once_and_quarantines_corrupt_files(
    spark, tmp_path, monkeypatch
):
    rows = [
        ["Title"],
        SHEET_HEADER,
        make_shop_row("1", dba=""),
        make_shop_row("1", dba=""),
    ]
    pages = [(1, "u", make_directory_page([(1, "Town", "Orla")]))]
    first_batch = [("a/med_2018.xlsx", workbook(rows)), ("a/med_2014.pdf", pdf(rows))]
    data_dir = write_tables(
        tmp_path / "data", zip_pages=pages, licence_files=first_batch
    )
    assert_rows(stream_shop_counts(spark, data_dir, tmp_path), [("Orla", 2018, 2, 0)])

    # The second file is synthetic and simulates a failed download.
    second_batch = [
        ("b/med_2018.xlsx", workbook(rows)),
        ("b/rec_2018.xlsx", b"<html>Busy</html>"),
    ]
    add_file(data_dir, "licence_files", second_batch)
    run_with_failure_before_commit(
        stream_shop_counts, spark, data_dir, tmp_path, monkeypatch
    )
    add_file(data_dir, "licence_files", [("c/rec_2018.xlsx", workbook(rows))])

    assert_rows(stream_shop_counts(spark, data_dir, tmp_path), [("Orla", 2018, 4, 2)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/workbooks")
    assert_rows(quarantine_df.select("file_path", "batch"), [("b/rec_2018.xlsx", 1)])
