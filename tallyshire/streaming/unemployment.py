"""Streaming job for unemployment rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import is_finite
from tallyshire.sources.output import Output
from tallyshire.sources.tables import stream_table
from tallyshire.streaming.runner import (
    get_current_generation,
    upsert_streaming_aggregate,
)

SERIES_KEYS = ("area", "periodyear", "periodtype", "period", "adjusted")


def get_latest_rates(labour_df: DataFrame) -> DataFrame:
    """Return the current unemployment rate for each area and period.

    Prefer final over preliminary records, then the latest published, then the highest rate. This
    is a total order, so the result is a running maximum and does not depend on arrival order.
    """
    finality = (-F.col("prelim").cast("bigint")).alias("finality")
    latest_record = F.max(
        F.struct(finality, "published_at", "unemprate", "prelim")
    ).alias("winner")
    return (
        labour_df.dropna(subset=[*SERIES_KEYS, "prelim"])
        .filter(is_finite("unemprate"))
        .groupBy(*SERIES_KEYS)
        .agg(latest_record, F.count("*").alias("versions"))
        .select(
            *SERIES_KEYS,
            "winner.prelim",
            "winner.published_at",
            "winner.unemprate",
            "versions"
        )
    )


def stream_latest_unemployment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest unemployment rate per area and period as revisions arrive."""
    stream_name = "latest_unemployment"
    source_table = "area_unemployment"
    out = get_current_generation(
        Output(spark, output), stream_name, data_dir, source_table
    )
    rates_df = get_latest_rates(stream_table(spark, data_dir, source_table))
    return upsert_streaming_aggregate(rates_df, SERIES_KEYS, out, stream_name)
