"""Helpers for writing small Parquet input tables."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshire.plans.panel.assembly import MEASURES
from tallyshire.sources.tables import SCHEMAS

SHEET_HEADER = ["Licensee", "DBA", "License #", "Address", "City", "Zip"]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_file(data_dir: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Append a Parquet part file to a table.

    Each row is a dict or a tuple of the leading columns. Omitted columns are null.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every input table to `data_dir` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.pop(name, ()))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def write_panel(data_dir: Path, rows: Sequence[dict]) -> str:
    """Write a panel table to `data_dir` and return that directory. Omitted measures default to 0."""
    columns = {
        "county": pa.array([row["county"] for row in rows], pa.string()),
        "year": pa.array([row["year"] for row in rows], pa.int32()),
    }
    for name in MEASURES:
        data_type = (
            pa.float64() if name == "unemprate" or "fraction" in name else pa.int64()
        )
        columns[name] = pa.array([row.get(name, 0) for row in rows], data_type)
    panel_dir = Path(data_dir, "panel.parquet")
    panel_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), panel_dir / "part-0.parquet")
    (panel_dir / "_SUCCESS").touch()
    return str(data_dir)


def make_grid_rows(path: str, rows: Iterable[list], table: int = 0) -> list[tuple]:
    """Build licence_cells rows for one table in a file."""
    return [(path, table, index, cells) for index, cells in enumerate(rows)]


def make_sheet_rows(path: str, shops: Iterable[list]) -> list[tuple]:
    """Build licence_cells rows for a workbook with the standard title and header rows."""
    return make_grid_rows(path, [["Shop list"], SHEET_HEADER, *shops])


def make_shop_row(
    zip_code, licensee="Owner", number="L1", address="1 Main St", city="Town", dba=None
):
    return [licensee, dba, number, address, city, zip_code]


def make_square_row(
    code: str, name: str, x: float, y: float = 0.0, state: str = "co"
) -> tuple:
    """Build a county_shapes row for a closed unit square with its lower-left corner at (x, y)."""
    return code, name, state, [x, x + 1, x + 1, x, x], [y, y, y + 1, y + 1, y]
