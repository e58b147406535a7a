"""Extract HTML tables from downloaded web pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.functions.markup import (
    extract_element_contents,
    visible_text,
    strip_comments_and_scripts,
)
from tallyshire.functions.paths import has_extension
from tallyshire.sources.landing import Landing


def read_pages(landing: Landing) -> DataFrame:
    """Read a directory's HTML files, using the path as ``url`` and its hash as ``page_id``."""
    pages_df = landing.files(has_extension("html", "htm"))
    return pages_df.selectExpr(
        "xxhash64(file_path) AS page_id", "file_path AS url", "string(body) AS html"
    )


def extract_first_table_cells(pages_df: DataFrame) -> DataFrame:
    """Explode each page's first table into rows of ``page_id``, ``row_idx`` and text ``cells``."""
    table = F.get(
        extract_element_contents(strip_comments_and_scripts("html"), "table"), 0
    )
    rows_df = pages_df.select(
        "page_id",
        F.posexplode(extract_element_contents(table, "tr")).alias("at", "row"),
    )
    return rows_df.select(
        "page_id",
        F.col("at").cast("bigint").alias("row_idx"),
        F.transform(extract_element_contents("row", "td", "th"), visible_text).alias(
            "cells"
        ),
    )
