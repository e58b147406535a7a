"""Column expressions. All use built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
