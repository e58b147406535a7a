"""Previews, search and pagination. Each task sorts only a bounded share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallyshire.functions import ColumnOrName, quoted
from tallyshire.operators.ranking import with_position
from tallyshire.runtime import materialise

# Pages up to this position use a top-k query, which finishes in a single task. Later pages are
# numbered using range partitioning, which costs a shuffle regardless of the offset.
MAX_TOP_ROWS = 10_000


def head_and_tail(df: DataFrame, rows_per_end: int = 50) -> DataFrame:
    """Return the first and last rows, ordered by all columns, each with its ``position``."""
    row_count = df.count()
    struct_df = df.select(F.struct("*").alias("row"))
    head = _top_n_with_position(struct_df, [F.asc("row")], rows_per_end)
    tail = _top_n_with_position(struct_df, [F.desc("row")], rows_per_end)
    tail = tail.withColumn("position", row_count + 1 - F.col("position"))
    return head.union(tail.filter(F.col("position") > rows_per_end)).select(
        "position", "row.*"
    )


def search(df: DataFrame, query: str) -> DataFrame:
    """Return the rows where every term in ``query`` occurs in some string or integer column.

    Terms are matched literally, ignoring ASCII case.
    """
    string_cols, integer_cols = (
        [
            quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, data_type)
        ]
        for data_type in (StringType, IntegralType)
    )
    # Casting integers to strings is expensive, so do it last and only for numeric terms.
    for term in sorted(
        set(query.split(" ")) - {""}, key=lambda term: (_is_numeral(term), term)
    ):
        search_cols = string_cols + integer_cols if _is_numeral(term) else string_cols
        # Terms contain no spaces, so they cannot match across column boundaries.
        row_text = F.expr(f"concat_ws({', '.join([repr(' '), *search_cols])})")
        df = df.filter(row_text.rlike(f"(?i){re.escape(term)}"))
    return df


def paginate(
    df: DataFrame,
    sort_by: str,
    descending: bool = False,
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return one page (1-based), with each row's ``position`` and the total count as ``hits``.

    Ties are broken by all columns in schema order, so pages never overlap.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size count from 1")
    if sort_by not in df.columns:
        raise ValueError(f"no column named {sort_by!r}")
    sort_col = F.col("row").getField(sort_by)
    order_by = [sort_col.desc() if descending else sort_col.asc(), F.asc("row")]
    struct_df = df.select(F.struct("*").alias("row"))
    page_end = page * page_size
    if page_end <= MAX_TOP_ROWS:
        numbered_df = _top_n_with_position(struct_df, order_by, page_end)
    else:
        indexed_df = materialise(
            struct_df.withColumn("serial", F.monotonically_increasing_id())
        )
        numbered_df = with_position(indexed_df, [*order_by, "serial"])
    hits = df.agg(F.count("*")).scalar()
    return numbered_df.filter(
        F.col("position").between(page_end - page_size + 1, page_end)
    ).select("position", hits.alias("hits"), "row.*")


def _is_numeral(term: str) -> bool:
    return re.fullmatch("-?[0-9]*", term) is not None


def _top_n_with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn("position", position)
