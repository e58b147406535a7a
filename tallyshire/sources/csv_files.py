"""Read CSV files whose schemas differ from file to file.

Spark's CSV source applies one schema to all files by position, which would silently swap the
columns of files that order them differently. Here every record carries its own file's header
and columns are resolved by name. All parsing uses native Spark expressions in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallyshire.functions import ColumnOrName, as_column
from tallyshire.functions.numbers import parse_strict_number
from tallyshire.functions.paths import file_name, has_extension
from tallyshire.functions.text import column_name
from tallyshire.sources.csv_pieces import FIELD_PATTERN, FIELDS_PATTERN, read_chunks
from tallyshire.sources.landing import Landing

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

_RECORD_PATTERN = rf"({FIELDS_PATTERN})(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_records(landing: Landing, name: str | None = None) -> DataFrame:
    """Read records from all CSV files in a landing directory, or only those named ``name``.

    Each row has ``file_path``, the file's normalised ``header``, its raw ``fields`` and
    ``is_header``. The same grammar handles files of any size: large files are split at record
    boundaries, and the chunks are parsed in parallel without shuffling any records.
    """
    chunks_df = read_chunks(
        landing, has_extension("csv") if name is None else file_name() == name
    )
    text = F.regexp_replace(F.col("body").cast("string"), _BYTE_ORDER_MARK, "")
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")
    is_header = F.expr("index = 0 AS is_header")
    return (
        _with_header(chunks_df.withColumn("records", records), F.get("records", 0))
        .selectExpr(
            "file_path",
            "header",
            "repeats_header",
            "posexplode_outer(records) AS (index, record)",
        )
        .filter("index >= int(repeats_header)")
        .select("file_path", "header", _split_fields("record"), is_header)
    )


def parse_field(field_col: str) -> Column:
    """Unquote a raw CSV field, returning null if it is one of `NULL_TOKENS`."""
    tokens = (*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))
    return F.expr(
        f"if(array_contains(array{tokens!r}, {field_col}), NULL, {_unquote_expr(field_col)})"
    )


def parse_fields(fields_col: str = "fields") -> Column:
    """Unquote each element of an array column of raw CSV fields."""
    return F.expr(f"transform({fields_col}, field -> {_unquote_expr('field')})")


def to_text_table(
    records_df: DataFrame, columns: Sequence[str], *extra_cols: ColumnOrName
) -> DataFrame:
    """Project data records onto the named string columns, with null where a file lacks one."""
    raw_cols = {
        f"_raw_{idx}": F.get("fields", F.array_position("header", name).cast("int") - 1)
        for idx, name in enumerate(columns)
    }
    parsed_cols = (
        parse_field(field).alias(name) for field, name in zip(raw_cols, columns)
    )
    return (
        records_df.filter("NOT is_header")
        .withColumns(raw_cols)
        .select(*extra_cols, *parsed_cols)
    )


def apply_schema(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast data records to ``schema``; ``valid_numbers`` is false if any number fails to parse."""
    # The lambda in `parse_fields` also breaks up whole-stage codegen here. A single generated
    # method would be too large to JIT-compile, and would run several times slower.
    text_df = to_text_table(
        records_df, schema.names, "file_path", parse_fields().alias("fields")
    )
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    # Invalid numbers are cast to null, so they show up as a drop in the non-null count.
    non_null_count = " + ".join(
        ["0", *(f"int({name} IS NOT NULL)" for name in numeric_cols)]
    )
    typed_cols = {
        field.name: (
            parse_strict_number(field.name, field.dataType)
            if field.name in numeric_cols
            else F.col(field.name).try_cast(field.dataType)
        )
        for field in schema
    }
    return text_df.withColumns(
        {**typed_cols, "_filled": F.expr(non_null_count)}
    ).selectExpr(*text_df.columns, f"{non_null_count} = _filled AS valid_numbers")


def _with_header(df: DataFrame, first_record: ColumnOrName) -> DataFrame:
    raw_header_df = df.withColumn("header", _split_fields(first_record))
    return raw_header_df.withColumn(
        "header", F.transform(parse_fields("header"), column_name)
    )


def _split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    record = as_column(record)
    quoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return (
        F.when(record.contains('"'), quoted)
        .otherwise(F.split(record, ","))
        .alias("fields")
    )


def _unquote_expr(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""
