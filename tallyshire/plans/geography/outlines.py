"""Bounding boxes and adjacency derived from county outlines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import is_finite
from tallyshire.operators.overlap import find_overlapping_pairs
from tallyshire.sources.json_lines import read_shapes
from tallyshire.sources.tables import read_table

DEFAULT_STATE = "co"


def read_state_shapes(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Read the county shapes for one state."""
    return read_table(spark, data_dir, "county_shapes").filter(F.col("state") == state)


def outline_points() -> Column:
    """Zip ``lons`` and ``lats`` into points, keeping those where both coordinates are finite."""
    points = F.arrays_zip("lons", "lats")
    return F.filter(
        points, lambda point: is_finite(point["lons"]) & is_finite(point["lats"])
    )


def measure_outlines(shapes: DataFrame) -> DataFrame:
    """Compute each shape's point count and bounding box."""
    return shapes.withColumn("outline", outline_points()).selectExpr(
        "code",
        "name",
        "state",
        "bigint(size(outline)) AS points",
        "array_min(outline.lons) AS min_lon",
        "array_max(outline.lons) AS max_lon",
        "array_min(outline.lats) AS min_lat",
        "array_max(outline.lats) AS max_lat",
    )


def find_adjacent_shapes(shapes: DataFrame) -> DataFrame:
    """Return each ordered pair of shapes that share at least two distinct points."""
    points = shapes.select(
        F.col("code").alias("owner"), F.explode(outline_points()).alias("item")
    )
    return find_overlapping_pairs(points).toDF(
        "code", "neighbour_code", "shared_points"
    )


def geometry_scan(spark: SparkSession, shapes_dir: str) -> DataFrame:
    """Read shapes from a directory of JSON records and return point counts and bounding boxes."""
    return measure_outlines(read_shapes(spark, shapes_dir))


def county_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent county pairs in both directions. A single shared point does not count."""
    return find_adjacent_shapes(read_table(spark, data_dir, "county_shapes"))
