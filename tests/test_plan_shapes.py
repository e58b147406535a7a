"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.types import StructType

from tallyshire.jobs import JOBS
from tallyshire.operators.browse import paginate
from tallyshire.plans.panel.assembly import read_panel_slice
from tallyshire.plans.revenue.annual import read_feeds
from tallyshire.plans.revenue.upkeep import aggregate_affected_years
from tallyshire.sources.csv_files import apply_schema, read_records
from tallyshire.sources.landing import Landing
from tallyshire.sources.tables import SCHEMAS
from tests.support.files import write_landing_files
from tests.support.spark import LARGE_DATA_SETTINGS, get_query_plan, settings


@pytest.fixture
def plan(spark, sample_dir):
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda job: get_query_plan(JOBS[job](spark, sample_dir))


def count_plan_nodes(plan_text: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan_text, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("county_unemployment")
    for predicate in (
        "EqualTo(periodtype,1)",
        "EqualTo(areatyname,County)",
        "EqualTo(prelim,0)",
    ):
        assert predicate in plan_text
    assert "pertypdesc" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        "monthly_sales_clean",
        "monthly_unemployment",
        "html_table_scan",
        "licence_registry",
    ],
)
def test_row_level_jobs_have_no_shuffles_or_python_udfs(plan, job):
    plan_text = plan(job)
    assert count_plan_nodes(plan_text, "Exchange") == 0
    assert count_plan_nodes(plan_text, r"\w*(Python|Pandas|Arrow)") == 0


def test_annual_sales_tax_avoids_joins_and_prunes_long_text_columns(plan):
    plan_text = plan("annual_sales_tax")
    assert (
        count_plan_nodes(plan_text, r"\w*Join"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (0, 2)
    assert "remainderofstate" not in plan_text


def test_dense_population_grid_has_no_joins(plan):
    assert count_plan_nodes(plan("population_profile"), r"\w*(Join|Cartesian)") == 0


def test_panel_joins_only_two_duplicate_key_sources_using_salted_keys(plan):
    join_keys = re.findall(
        r"^Left keys.*county.*", plan("panel_with_gaps"), re.MULTILINE
    )
    assert len(join_keys) == 2
    assert all("_salt" in keys for keys in join_keys)


def test_stored_panel_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_panel_dir
):
    plan_text = get_query_plan(
        read_panel_slice(spark, sample_panel_dir, ["rec"], [2018])
    )
    assert "EqualTo(year,2018)" in plan_text
    assert "ReadSchema: struct<county:string,year:int,rec:bigint>" in plan_text


def test_read_records_opens_only_matching_landing_files(spark, tmp_path):
    landing = Landing(
        spark,
        write_landing_files(tmp_path, {"wanted.csv": "a\n1", "other.csv": "a\n2"}),
    )
    (tmp_path / "other.csv").unlink()
    assert read_records(landing, "wanted.csv").count() == 2


def test_codegen_for_widest_csv_schema_stays_under_jit_method_size_limit(
    spark, tmp_path
):
    records_df = read_records(
        Landing(spark, write_landing_files(tmp_path, {"t.csv": "a\n1"}))
    )
    typed_df = apply_schema(
        records_df, StructType.fromDDL(SCHEMAS["area_unemployment"])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(typed_df, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def get_pushed_filters(df, column: str) -> list[str]:
    """Return the pushed filters of each scan whose read schema contains ``column``."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(
            r"(?m)^(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", get_query_plan(df)
        )
    return [filters for filters, schema in scans if column in schema]


def test_panel_slice_pushes_year_filter_to_population_scan(spark, sample_dir):
    slice_df = read_panel_slice(spark, sample_dir, ["global_total_pop"], [2018])
    (filters,) = get_pushed_filters(slice_df, "total_population")
    assert "EqualTo(year,2018)" in filters


def test_annual_update_scans_only_affected_years(spark, sample_dir):
    affected_keys_df = spark.createDataFrame(
        [("A", 2017), ("B", 2019)], "county string, year int"
    )
    updates_df = aggregate_affected_years(
        *read_feeds(spark, sample_dir), affected_keys_df
    )
    assert [
        "In(year, [2017,2019])" in filters
        for filters in get_pushed_filters(updates_df, "med_")
    ] == [True] * 2


def test_deep_pagination_avoids_single_task_top_n(spark):
    page_df = paginate(
        spark.range(50_000).selectExpr("id div 2 AS half"), "half", page=4000
    )
    assert count_plan_nodes(get_query_plan(page_df), "TakeOrderedAndProject") == 0
    assert sorted(page_df.collect()) == [
        (i + 1, 50_000, i // 2) for i in range(39_990, 40_000)
    ]


def test_correlations_use_one_scan_and_one_shuffle(spark, sample_panel_dir):
    plan_text = get_query_plan(JOBS["feature_correlations"](spark, sample_panel_dir))
    assert (
        count_plan_nodes(plan_text, "Scan parquet"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)
