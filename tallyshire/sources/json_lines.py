"""Read county shapes and other records from JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.sources.landing import Landing
from tallyshire.sources.tables import SCHEMAS


def read_json_lines(
    landing: Landing, file_filter: Column, table_name: str
) -> DataFrame:
    """Parse matching files with an input table's schema, failing on any malformed record."""
    line = F.regexp_replace("line", r"\A\x{FEFF}", "")
    record = F.from_json(line, SCHEMAS[table_name], {"mode": "FAILFAST"})
    return landing.lines(file_filter).select(F.inline(F.array(record)))


def read_shapes(spark: SparkSession, directory: str) -> DataFrame:
    """Read all JSON files under a directory with the ``county_shapes`` schema."""
    is_json = F.col("file_path").endswith(".json")
    return read_json_lines(Landing(spark, directory), is_json, "county_shapes")
