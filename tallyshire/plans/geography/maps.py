"""Choropleth map layers: county outlines with metrics and a colour class, published as JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import equal_width_bin
from tallyshire.ml.forest import ForestSettings
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.plans.geography.outlines import DEFAULT_STATE, read_state_shapes
from tallyshire.plans.models.dataset import read_splits
from tallyshire.plans.models.forest import score_unserved
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS
from tallyshire.plans.panel.features import read_model_columns
from tallyshire.sources.output import Output

MAP_YEARS = range(2012, 2026)
COLOUR_CLASSES = 6


def build_county_choropleth(
    shapes: DataFrame, features: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return unemployment ``rate``, ``customers`` and ``colour_class`` per shape and year.

    ``customers`` is in thousands. Metrics are joined to shapes on county name; if the panel has
    duplicate rows for a county and year, the maximum of each metric is used.
    """
    metrics = (
        features.filter(F.col("year").isin(*years))
        .groupBy(F.col("county").alias("name"), "year")
        .agg(
            F.max("unemprate").alias("rate"),
            (F.max("total_expected_consumers") / 1000).alias("customers"),
        )
    )
    return assign_colour_classes(shapes, metrics, years, by="customers")


def assign_colour_classes(
    shapes: DataFrame, metrics: DataFrame, years: Sequence[int], by: str
) -> DataFrame:
    """Join ``metrics`` to each shape and year, and bin the ``by`` column into ``colour_class``.

    Each year uses a log scale, as a few cities would otherwise push all other counties into the
    first class. Null or negative values get a null class.
    """
    shape_years = shapes.select(
        "code", F.explode(F.lit(sorted(set(years)))).alias("year"), "name"
    )
    output_columns = *shape_years.columns, *metrics.drop("name", "year").columns
    shape_years = shape_years.join(prepare_lookup(metrics), ["name", "year"], "left")
    log_value = F.when(F.col(by) >= 0, F.log(1 + F.col(by)))
    # Safe to broadcast: one row per year.
    yearly_bounds = F.broadcast(
        shape_years.groupBy("year").agg(
            F.min(log_value).alias("lightest"), F.max(log_value).alias("darkest")
        )
    )
    colour_class = equal_width_bin(
        log_value, "lightest", "darkest", COLOUR_CLASSES
    ).alias("colour_class")
    return shape_years.join(yearly_bounds, "year").select(*output_columns, colour_class)


def with_outlines(choropleth: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add outline coordinates as ``x`` and ``y``. Call last to keep them out of earlier stages."""
    outlines = shapes.selectExpr("code", "lons AS x", "lats AS y")
    value_columns = choropleth.drop("code", "name").columns
    return choropleth.join(outlines, "code").select(
        "code", "name", "x", "y", *value_columns
    )


def map_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = FOCUS_YEAR,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish one year's map layer as ``map_layer_<year>``. Missing county metrics are null."""
    shapes = read_state_shapes(spark, data_dir, state)
    choropleth = build_county_choropleth(
        shapes, read_model_columns(spark, data_dir, [year]), [year]
    )
    layer = with_outlines(choropleth, shapes).drop("year")
    return Output(spark, output).publish_json(f"map_layer_{year}", layer)


def map_layers_all_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = MAP_YEARS,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish ``map_layers`` partitioned by year, and return the layers without outlines."""
    shapes = read_state_shapes(spark, data_dir, state)
    choropleth = build_county_choropleth(
        shapes, read_model_columns(spark, data_dir, years), years
    )
    Output(spark, output).publish_json(
        "map_layers", with_outlines(choropleth, shapes), ["year"]
    )
    return choropleth


def opportunity_map_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = FOCUS_YEAR,
    state: str = DEFAULT_STATE,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Publish a revenue map layer, using random forest predictions for counties with no revenue."""
    splits = read_splits(spark, data_dir, year)
    actual = splits.of("test").selectExpr(*KEYS, "double(total_rev)", "false")
    predicted = score_unserved(splits, settings).selectExpr(
        *KEYS, "predicted_rev", "true"
    )
    revenue = (
        actual.union(predicted)
        .toDF("name", "year", "revenue", "is_estimate")
        .groupBy("name", "year", "is_estimate")
        .agg(F.avg("revenue").alias("revenue"))
    )
    shapes = read_state_shapes(spark, data_dir, state)
    layer = with_outlines(
        assign_colour_classes(shapes, revenue, [year], by="revenue"), shapes
    ).drop("year")
    return Output(spark, output).publish_json(f"opportunity_layer_{year}", layer)
