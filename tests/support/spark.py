"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

# Force shuffle joins and disable partition coalescing so tiny inputs behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
