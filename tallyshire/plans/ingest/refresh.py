"""Full refresh: rebuild the data directory used by all other jobs from the landing files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, TimestampType

from tallyshire.functions.paths import file_name, has_extension
from tallyshire.operators.merge import union_by_name
from tallyshire.plans.ingest.csv_tables import load_csv_table
from tallyshire.plans.ingest.directory import build_zip_directory
from tallyshire.plans.panel.assembly import PANEL_TABLE, assemble_panel, read_inputs
from tallyshire.plans.panel.features import store_modeling_set
from tallyshire.runtime import run_concurrently
from tallyshire.sources.documents import EXTRACTORS, Extractor, read_cells
from tallyshire.sources.json_lines import read_json_lines
from tallyshire.sources.landing import Landing
from tallyshire.sources.output import Output
from tallyshire.sources.tables import SCHEMAS, read_table
from tallyshire.sources.web_pages import read_pages

CSV_TABLES = (
    "population_by_age",
    "area_income",
    "area_unemployment",
    "monthly_sales",
    "monthly_tax",
)


def load_tables(
    landing: Landing, out: Output, pdf_extractor: Extractor = EXTRACTORS["pdf"]
) -> None:
    """Load a landing directory into the input tables, quarantining invalid files and records."""
    licence_files = landing.files(has_extension(*EXTRACTORS))
    extractors = {**EXTRACTORS, "pdf": pdf_extractor}
    run_concurrently(
        out.spark,
        lambda: out.store("licence_cells", read_cells(licence_files, out, extractors)),
        lambda: out.store("licence_files", licence_files),
        lambda: _load_zip_directory(landing, out),
        *(partial(load_csv_table, landing, table, out) for table in CSV_TABLES),
        lambda: out.store(
            "county_shapes", _read_json_records(landing, "county_shapes")
        ),
    )


def write_derived_tables(out: Output) -> DataFrame:
    """Overwrite the panel and the modelling set from the stored tables, and return the panel."""
    inputs = read_inputs(out.spark, out.folder, report_to=out)
    panel = out.store(PANEL_TABLE, assemble_panel(inputs))
    store_modeling_set(panel, out)
    return panel


def compute_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, non-null count and sum or total length of every input table column."""

    def compute_table_totals(table_name: str) -> DataFrame:
        table = read_table(spark, data_dir, table_name)
        struct_exprs = ", ".join(
            f"""named_struct('column_name', '{field.name}', 'row_count', count(*),
                'filled', count({field.name}),
                'control_total', coalesce(sum({_size_expr(field)}), 0D))"""
            for field in table.schema
        )
        totals = table.selectExpr(f"array({struct_exprs}) AS columns")
        return totals.selectExpr(f"'{table_name}' AS table_name", "inline(columns)")

    return union_by_name(map(compute_table_totals, SCHEMAS))


def _size_expr(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return f"double({field.name})"
    if isinstance(field.dataType, TimestampType):
        return "0"
    return f"{'array_size' if isinstance(field.dataType, ArrayType) else 'length'}({field.name})"


def _read_json_records(landing: Landing, table: str) -> DataFrame:
    """Read the records of all files matching ``<table>.json`` or ``<table>-*.json``."""
    return read_json_lines(
        landing, file_name().rlike(rf"\A{table}(-.*)?\.json\z"), table
    )


def _load_zip_directory(landing: Landing, out: Output) -> None:
    pages = out.store(
        "zip_pages", read_pages(landing).union(_read_json_records(landing, "zip_pages"))
    )
    out.store("zip_codes", build_zip_directory(pages, out))


def refresh_all(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    pdf_extractor: Extractor = EXTRACTORS["pdf"],
) -> DataFrame:
    """Rebuild the input tables, the panel and the modelling set from a landing directory.

    The job is idempotent: every step overwrites its own output, so it is safe to rerun after a
    failure. The output directory can then be used as ``data_dir`` for the other jobs. Returns the
    stored panel.
    """
    out = Output(spark, output)
    load_tables(Landing(spark, landing_dir), out, pdf_extractor)
    return write_derived_tables(out)


def refresh_data_folder(
    spark: SparkSession,
    landing_dir: str,
    output: str | None = None,
    pdf_extractor: Extractor = EXTRACTORS["pdf"],
) -> DataFrame:
    """Run a full refresh, also store the raw CSV files as a table, and return control totals.

    The totals are computed from the stored tables, so they can be reconciled against the
    publishers' totals or the previous refresh. Each CSV file becomes one row of ``csv_files`` and
    must fit in a task's memory; `refresh_all` has no such limit.
    """
    landing = Landing(spark, landing_dir)
    out = Output(spark, output)
    csv_files = landing.files(has_extension("csv")).withColumn(
        "body", F.col("body").cast("string")
    )
    run_concurrently(
        spark,
        lambda: load_tables(landing, out, pdf_extractor),
        lambda: out.store("csv_files", csv_files),
    )
    write_derived_tables(out)
    return compute_control_totals(spark, out.folder)
