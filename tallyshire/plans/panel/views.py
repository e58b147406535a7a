"""Preview, search and pagination queries for a table view of the panel."""

from pyspark.sql import DataFrame, SparkSession

from tallyshire.operators.browse import head_and_tail, paginate, search
from tallyshire.plans.panel.assembly import get_or_build_panel
from tallyshire.sources.output import Output


def panel_preview(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_end: int = 50,
) -> DataFrame:
    """Return the stored panel's first and last rows by county and year, with their positions."""
    return head_and_tail(
        get_or_build_panel(spark, data_dir, Output(spark, output)), rows_per_end
    )


def panel_search_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    text: str = "OR 201",
    sort_by: str = "rec_sales",
    descending: bool = True,
    page: int = 2,
    page_size: int = 10,
) -> DataFrame:
    """Return one sorted page of the panel rows that contain every search term in ``text``.

    Terms are literals, never operators: the default matches rows where the county name contains
    "or" and the year or an integer value contains "201".
    """
    matches = search(get_or_build_panel(spark, data_dir, Output(spark, output)), text)
    return paginate(matches, sort_by, descending, page, page_size)
