"""Incremental updates of the revenue tables with new, late-arriving and restated records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.dates import LAST_VALID_YEAR, utc_date
from tallyshire.operators.bounded import collect_bounded
from tallyshire.operators.merge import union_with_source
from tallyshire.operators.validation import filter_invalid_rows
from tallyshire.plans.revenue.annual import (
    compute_annual_revenue,
    read_feeds,
    aggregate_annual,
    aggregate_monthly,
)
from tallyshire.plans.revenue.feeds import SALES, clean_feed, county_and_date_checks
from tallyshire.runtime import run_concurrently, materialise
from tallyshire.sources.keyed_table import KeyedTable
from tallyshire.sources.output import Output
from tallyshire.sources.tables import read_table

CURRENT_SALES_SCHEMA = """
    county string, month_start date, med_sales bigint, rec_sales bigint, published_at timestamp"""
ANNUAL_REVENUE_SCHEMA = """
    county string, year int,
    med_sales bigint, rec_sales bigint, med_tax_rev bigint, rec_tax_rev bigint"""


def current_sales_table(out: Output) -> KeyedTable:
    """Return the table that stores the latest sales record per county and month."""
    keys = ["county", "month_start"]
    return KeyedTable(out.spark, out.path("current_sales"), CURRENT_SALES_SCHEMA, keys)


def annual_revenue_table(out: Output) -> KeyedTable:
    """Return the table that stores annual sales and tax."""
    keys = ["county", "year"]
    return KeyedTable(
        out.spark, out.path("annual_revenue"), ANNUAL_REVENUE_SCHEMA, keys
    )


def upsert_sales_batch(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert the records in ``batch`` that are new or supersede the stored ones.

    The latest ``published_at`` is kept, with ties going to the larger amounts. This is a total
    order, so the upsert is idempotent and batches can arrive in any order.
    """
    incoming = clean_feed(batch.filter("county IS NOT NULL"), SALES, "published_at")
    # "stored" sorts after "offered", so a redelivered record is not rewritten.
    candidates = union_with_source(
        {"offered": incoming, "stored": table.read(matching=incoming)}, "origin"
    )
    latest = F.max(F.struct("published_at", *SALES.amounts, "origin")).alias("winner")
    deduplicated = (
        candidates.groupBy(*table.keys).agg(latest).select(*table.keys, "winner.*")
    )
    table.upsert(deduplicated.filter("origin = 'offered'"))


def split_by_publication_year(df: DataFrame) -> list[DataFrame]:
    """Split a feed by UTC publication year, using range filters that allow data skipping."""
    published_at = F.col("published_at")
    year_bounds = df.groupBy(F.year(utc_date(published_at))).agg(
        F.unix_micros(F.min(published_at)).alias("first"),
        F.unix_micros(F.max(published_at)).alias("last"),
    )
    return [
        df.filter(
            published_at.isNull()
            if bounds.first is None
            else published_at.between(
                *(F.timestamp_micros(F.lit(bound)) for bound in bounds[1:])
            )
        )
        for bounds in collect_bounded(
            year_bounds.orderBy("first"), LAST_VALID_YEAR, "delivery years"
        )
    ]


def aggregate_affected_years(
    sales: DataFrame, tax: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Compute annual totals for the county-years in ``affected_keys``, scanning only their years."""
    years = (
        affected_keys.select("year")
        .filter(F.col("year").between(1, LAST_VALID_YEAR))
        .distinct()
    )
    years = [row.year for row in collect_bounded(years, LAST_VALID_YEAR, "years")]
    year_filter = F.col("year").isin(sorted(years))
    monthly = aggregate_monthly(sales.filter(year_filter), tax.filter(year_filter))
    return aggregate_annual(
        monthly.join(affected_keys, affected_keys.columns, "left_semi")
    )


def update_annual_revenue(
    table: KeyedTable, sales: DataFrame, tax: DataFrame, since: datetime
) -> DataFrame:
    """Recompute county-years with rows published at or after ``since`` and upsert the changes.

    A new row also changes the join fan-out of existing rows in its month, so affected keys are
    recomputed from the feeds rather than incremented. Returns each upserted key's ``change``.
    """
    keys = table.keys
    publications = sales.select(*keys, "published_at").union(
        tax.select(*keys, "published_at")
    )
    affected_keys = materialise(
        publications.filter(F.col("published_at") >= since).select(*keys).distinct()
    )
    recomputed = aggregate_affected_years(sales, tax, affected_keys)

    value_struct = F.struct(*table.values)
    stored = table.read(matching=affected_keys).select(
        *keys, value_struct.alias("stored")
    )
    changed = materialise(
        recomputed.join(stored, keys, "left")
        .filter(~value_struct.eqNullSafe(F.col("stored")))
        .withColumn(
            "change", F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        )
    )
    table.upsert(changed)
    return changed.select(*keys, "change")


def monthly_sales_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert monthly sales in one batch per publication year and return the current table.

    Restatements replace earlier records. To recover from an interruption, rerun with the same
    output folder. Rows with a null county, an invalid month or an amount outside the bigint range
    are quarantined.
    """
    sales = read_table(spark, data_dir, SALES.table)
    out = Output(spark, output)
    invalid_df = filter_invalid_rows(sales, county_and_date_checks() | SALES.in_range())
    batches, _ = run_concurrently(
        spark,
        lambda: split_by_publication_year(sales),
        lambda: out.quarantine(SALES.table, invalid_df),
    )
    table = current_sales_table(out)
    for batch in batches:
        upsert_sales_batch(table, batch)
    return table.read()


def annual_sales_tax_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2019-01-01",
) -> DataFrame:
    """Incrementally update the annual sales and tax table and return it with a ``change`` column.

    ``since`` is the ISO 8601 timestamp of the last update, in UTC unless it has an offset. If the
    table does not exist yet, it is first backfilled from the rows published before ``since``.
    """
    sales, tax = read_feeds(spark, data_dir)
    cutoff = datetime.fromisoformat(since)
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    table = annual_revenue_table(Output(spark, output))
    if table.next_version() == 0:
        is_historical = F.col("published_at").isNull() | (
            F.col("published_at") < cutoff
        )
        table.upsert(
            compute_annual_revenue(
                sales.filter(is_historical), tax.filter(is_historical)
            )
        )
    changes = update_annual_revenue(table, sales, tax, cutoff)
    return (
        table.read().join(changes, table.keys, "left").fillna({"change": "unchanged"})
    )
