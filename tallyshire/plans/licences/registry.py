"""Build a unified licence registry from shop lists with differing Excel and PDF layouts."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.paths import file_name, file_stem, parent_directory
from tallyshire.functions.text import get_line
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.runtime import materialise
from tallyshire.sources.tables import read_table

FIELDS = ("licensee", "dba", "license_num", "address", "city", "zip")
HEADER_ROW = 1
# Some sheets have this extra column at a varying position. The trailing space is intentional.
EXTRA_HEADER = "License Type "


@dataclass(frozen=True)
class Layout:
    """Parsing rules for shop lists that match a file extension and, optionally, a file stem.

    Fields are read by position in `FIELDS` order unless ``headings_in`` or ``zip_line`` is set.
    ``headings_in`` names the file in the same directory whose header row supplies the column names.
    ``zip_line`` is the ZIP's line index when the whole entry is packed into a multiline first cell.
    """

    extension: str
    stem: str | None
    first_row: int
    junk_rows: tuple[int, ...] = ()
    headings_in: str | None = None
    zip_line: int | None = None


# Known layouts used by the licensing offices. Order matters: the first match applies.
LAYOUTS = (
    Layout(".pdf", "med_2014", first_row=2, headings_in="med_2014.pdf"),
    Layout(".pdf", "rec_2014", first_row=1, headings_in="med_2014.pdf"),
    Layout(".pdf", "med_2015", first_row=0, zip_line=-1),
    Layout(".pdf", "rec_2015", first_row=1, junk_rows=(29,), zip_line=2),
    Layout(".xlsx", "rec_2018", first_row=2, junk_rows=(287,)),
    Layout(".xlsx", None, first_row=2),
)

_LAYOUTS_TYPE = """array<struct<extension string, stem string, first_row bigint,
    junk_rows array<bigint>, headings_in string, zip_line int>>"""
_PACKED_COLUMNS_EXPR = f"transform(array{FIELDS!r}, name -> if(name = 'zip', 0, -1))"
_COLUMNS_BY_HEADER_EXPR = (
    f"transform(array{FIELDS!r}, name -> int(array_position(headings, name)) - 1)"
)
_COLUMNS_BY_POSITION_EXPR = f"""slice(
    filter(sequence(0, coalesce(array_size(header), 0) + {len(FIELDS)}),
           at -> NOT get(header, at) <=> {EXTRA_HEADER!r}),
    1, {len(FIELDS)})"""


def with_source_and_year(df: DataFrame) -> DataFrame:
    """Add what the file name says: ``retail_aug_2019.xlsx`` is the "rec" list of 2019."""
    return df.withColumn("file_stem", file_stem()).selectExpr(
        "*",
        "replace(left(file_stem, 3), 'ret', 'rec') AS source",
        "if(right(file_stem, 4) RLIKE '[0-9]{4}', int(right(file_stem, 4)), NULL) AS year",
    )


def resolve_file_layouts(
    cells: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each file's source, year, ``layout``, ``headings`` and field indices (``columns``).

    The layout is null if the file is not a shop list. A missing field has index -1 or null.
    """
    is_header = F.expr(f"table_idx = 0 AND row_idx = {HEADER_ROW}")
    # Use collect_set because first() on an array would force a sort-based aggregation of all cells.
    header = F.get(F.collect_set(F.when(is_header, F.col("cells"))), 0).alias("header")
    files = materialise(cells.groupBy("file_path").agg(header))
    headers = files.withColumnRenamed("file_path", "header_path")
    header_path = F.concat(
        parent_directory(), F.coalesce("layout.headings_in", file_name())
    )
    return (
        with_source_and_year(files.select("file_path"))
        .withColumn("layout", _first_matching_layout(layouts))
        .withColumn("header_path", header_path)
        .join(headers, "header_path", "left")
        .selectExpr(
            "file_path",
            "file_stem",
            "source",
            "year",
            "layout",
            "transform(header, heading -> lower(heading)) AS headings",
            f"""CASE WHEN layout.zip_line IS NOT NULL THEN {_PACKED_COLUMNS_EXPR}
                     WHEN layout.headings_in IS NOT NULL THEN {_COLUMNS_BY_HEADER_EXPR}
                     WHEN layout IS NOT NULL THEN {_COLUMNS_BY_POSITION_EXPR} END AS columns""",
        )
    )


def extract_entries(
    cells: DataFrame, layouts: Sequence[Layout] = LAYOUTS, all_pages: bool = False
) -> DataFrame:
    """Extract the shop rows from a cell grid, with their file metadata and `FIELDS`.

    Only each file's first table is read, unless ``all_pages`` includes later PDF pages. Layouts
    are resolved once per file, so the per-row work is limited to array lookups.
    """
    is_entry = """table_idx = 0 AND row_idx >= layout.first_row
        AND NOT array_contains(layout.junk_rows, row_idx)"""
    if all_pages:
        is_entry += " OR table_idx > 0 AND layout.extension = '.pdf'"
    fields = {
        name: F.expr(f"get(cells, columns[{index}])")
        for index, name in enumerate(FIELDS)
    }
    packed_zip = get_line(fields["zip"], F.col("layout.zip_line"))
    fields["zip"] = F.when(F.isnull("layout.zip_line"), fields["zip"]).otherwise(
        packed_zip
    )
    joined_df = cells.join(
        prepare_lookup(resolve_file_layouts(cells, layouts)), "file_path"
    )
    return joined_df.filter(is_entry).withColumns(fields)


def build_registry(
    cells: DataFrame, layouts: Sequence[Layout] = LAYOUTS, all_pages: bool = False
) -> DataFrame:
    """Return one row per listed shop, with its file path, row index, source, year and raw fields."""
    key_cols = (
        ["file_path", "table_idx", "row_idx"] if all_pages else ["file_path", "row_idx"]
    )
    return extract_entries(cells, layouts, all_pages).selectExpr(
        *key_cols, "source", "year", *FIELDS
    )


def _first_matching_layout(layouts: Sequence[Layout]) -> Column:
    def matches_file(layout: Column) -> Column:
        stem_matches = layout["stem"].isNull() | (layout["stem"] == F.col("file_stem"))
        return (
            F.isnotnull("year")
            & F.col("file_path").endswith(layout["extension"])
            & stem_matches
        )

    candidates = F.from_json(
        F.lit(json.dumps([asdict(layout) for layout in layouts])), _LAYOUTS_TYPE
    )
    return F.get(F.filter(candidates, matches_file), 0)


def licence_registry(
    spark: SparkSession, data_dir: str, all_pages: bool = False
) -> DataFrame:
    """Combine the yearly shop lists into one registry with a common schema.

    The 2015 lists provide only a ZIP, and the 2014 lists only the fields named in their header.
    """
    return build_registry(
        read_table(spark, data_dir, "licence_cells"), all_pages=all_pages
    )


def licence_list_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is parsed as a shop list and which fields are missing.

    A list with no licensee field, e.g. due to a missing or renamed header, contributes no shops.
    """
    missing_expr = (
        f"filter(array{FIELDS!r}, (name, at) -> coalesce(columns[at], -1) < 0)"
    )
    return resolve_file_layouts(
        read_table(spark, data_dir, "licence_cells")
    ).selectExpr(
        "file_path",
        "source",
        "year",
        "layout IS NOT NULL AS is_list",
        f"array_join({missing_expr}, ',') AS missing_fields",
    )
