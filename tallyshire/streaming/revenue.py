"""Streaming jobs for the monthly sales and tax feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.dates import month_index, month_start, utc_date
from tallyshire.functions.numbers import divide_if_positive, whole
from tallyshire.operators.merge import union_by_name
from tallyshire.operators.skew import join_many_to_many
from tallyshire.operators.validation import first_failure_reason, filter_valid_rows
from tallyshire.plans.revenue.feeds import SALES, TAX, Feed, county_and_date_checks
from tallyshire.sources.batch_log import BatchLog
from tallyshire.sources.keyed_table import KeyedTable
from tallyshire.sources.output import Output
from tallyshire.sources.partitioned_log import PartitionedLog
from tallyshire.sources.tables import stream_table
from tallyshire.streaming.runner import (
    process_available_batches,
    get_current_generation,
    upsert_streaming_aggregate,
)

EXPECTED_LAG_MONTHS = 2

_ANNUAL_SCHEMA = (
    "county string, year int, reports bigint, med_sales bigint, rec_sales bigint"
)
_SALES_TAX_SCHEMA = (
    "county string, month_start date, total_sales bigint, total_tax bigint"
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. Each micro-batch has a single timestamp, so a row is new if
    and only if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def join_sales_and_tax_incrementally(
    new_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join sales to tax by county and month, returning only pairs with at least one new record."""
    join_keys = ["county", "month_start"]

    def join_sales_to_tax(sales_df: DataFrame, tax_df: DataFrame) -> DataFrame:
        sales_df = sales_df.select(*join_keys, "total_sales")
        tax_df = tax_df.select(*join_keys, "total_tax")
        return join_many_to_many(sales_df.dropna(), tax_df.dropna(), join_keys)

    joined_df = join_sales_to_tax(new_df, history_df.union(new_df)).union(
        join_sales_to_tax(history_df, new_df)
    )
    return joined_df.withColumn(
        "tax_rate", divide_if_positive("total_tax", "total_sales")
    )


def compute_lateness_metrics(sales_df: DataFrame) -> DataFrame:
    """Compute total, invalid and late record counts and the maximum lag per UTC publish date."""
    publish_date = utc_date("published_at")
    is_valid = first_failure_reason(county_and_date_checks()).isNull()
    lag_months = F.when(
        is_valid, month_index(publish_date) - month_index(month_start())
    )
    return (
        sales_df.filter("published_at IS NOT NULL")
        .select(publish_date.alias("published_on"), lag_months.alias("lag"))
        .groupBy("published_on")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.isnull("lag")).alias("invalid"),
            F.count_if(F.col("lag") > EXPECTED_LAG_MONTHS).alias("late"),
            F.max("lag").alias("max_lag"),
        )
    )


def stream_annual_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate annual sales per county, counting duplicate rows only once."""
    out = get_current_generation(
        Output(spark, output), "annual_sales", data_dir, SALES.table
    )
    table = KeyedTable(
        spark, out.path("annual_sales"), _ANNUAL_SCHEMA, ["county", "year"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = (
            F.sum(whole(col_name)).alias(col_name) for col_name in SALES.amounts
        )
        totals_df = batch_df.groupBy(*table.keys).agg(
            F.count("*").alias("reports"), *sum_exprs
        )
        table.add(totals_df, batch_id)

    process_available_batches(
        deduplicate_stream(_stream_valid_rows(spark, data_dir, SALES)),
        out,
        "annual_sales",
        process_batch,
    )
    return table.read()


def stream_sales_tax_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join sales and tax records by county and month, and compute the effective tax rate.

    A matching record can arrive arbitrarily late, so a stream-stream join would have unbounded
    state and keep a hot month in one partition. Instead, records are appended to a Parquet log
    partitioned by month, and each micro-batch is joined to the partitions for its own months,
    with hot keys salted.
    """
    source_tables = SALES.table, TAX.table
    out = get_current_generation(
        Output(spark, output), "sales_tax_pairs", data_dir, *source_tables
    )
    input_log = PartitionedLog(
        spark, out.path("sales_tax_figures"), _SALES_TAX_SCHEMA, "month_start"
    )
    joined_log = BatchLog(
        spark, out.path("sales_tax_pairs"), f"{_SALES_TAX_SCHEMA}, tax_rate double"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = input_log.write(batch_df, batch_id)
        joined_log.write(
            join_sales_and_tax_incrementally(new_df, input_log.before(batch_id)),
            batch_id,
        )

    combined_df = union_by_name(
        _stream_valid_rows(spark, data_dir, feed).select(
            "county", month_start().alias("month_start"), feed.total().alias(total_col)
        )
        for feed, total_col in ((SALES, "total_sales"), (TAX, "total_tax"))
    )
    process_available_batches(combined_df, out, "sales_tax_pairs", process_batch)
    return joined_log.read()


def stream_sales_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the sales feed with daily counts of total, late and invalid records."""
    out = get_current_generation(
        Output(spark, output), "sales_lateness", data_dir, SALES.table
    )
    metrics_df = compute_lateness_metrics(stream_table(spark, data_dir, SALES.table))
    return upsert_streaming_aggregate(
        metrics_df, ["published_on"], out, "sales_lateness"
    )


def _stream_valid_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_valid_rows(
        stream_table(spark, data_dir, feed.table),
        county_and_date_checks() | feed.in_range(),
    )
