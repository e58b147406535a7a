"""Record linkage between PDF list entries and the numbered licences in later lists.

Shops relocate and change owners, so no single field identifies one. Entries are instead linked by
a cascade of composite match keys. Later lists are first reduced to one licence per key, so an
entry has at most one candidate per rule and common names or ZIPs cause no join fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.paths import parent_directory
from tallyshire.functions.text import leading_number, get_line
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.plans.licences.history import filter_numbered_licences
from tallyshire.plans.licences.registry import extract_entries
from tallyshire.runtime import materialise
from tallyshire.sources.tables import read_table

# Match keys, most reliable first. Owner alone is excluded: for a closed shop, it usually matches
# another shop in the same chain.
MATCH_RULES: Mapping[str, Sequence[str]] = {
    "printed_number": ("number",),
    "name_and_address": ("dba", "address"),
    "owner_and_address": ("licensee", "address"),
    "owner_and_name": ("licensee", "dba"),
    "address": ("address", "city"),
    "name": ("dba",),
    "owner_and_zip": ("licensee", "zip"),
    "owner_and_city": ("licensee", "city"),
}
# Line index of each field in the packed (multi-line) 2015 cells, as passed to `get_line`.
PACKED_LINE_INDEXES = {
    "med_2015": {"licensee": -4, "address": -3, "city": -2, "zip": -1},
    "rec_2015": {"licensee": 1, "zip": 2, "city": 3},
}
# The 2014 lists put the licence number under a header that does not map to a registry field.
LICENCE_NUMBER_HEADER = "license #"

_ENTRY_KEYS = ("file_path", "table_idx", "row_idx")
_TEXT_FIELDS = ("licensee", "dba", "address", "city")
_MATCH_FIELDS = (*_TEXT_FIELDS, "zip", "number")


def split_entries_by_format(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries on all PDF pages and the numbered workbook entries, with match fields."""
    entries = extract_entries(cells, all_pages=True)
    printed_number = F.get(
        "cells", F.array_position("headings", LICENCE_NUMBER_HEADER).cast("int") - 1
    )
    field_exprs = {
        "number": F.nullif(F.trim(F.coalesce("license_num", printed_number)), F.lit(""))
    }
    for stem, line_indexes in PACKED_LINE_INDEXES.items():
        for name, line_index in line_indexes.items():
            packed_value = F.when(
                F.col("file_stem") == stem, get_line(F.get("cells", 0), line_index)
            )
            field_exprs[name] = packed_value.otherwise(
                field_exprs.get(name, F.col(name))
            )

    is_pdf = F.col("file_path").endswith(".pdf")
    pdf_entries = entries.filter(is_pdf).withColumns(field_exprs)
    reference_entries = filter_numbered_licences(entries.filter(~is_pdf)).withColumn(
        "number", F.trim("license_num")
    )
    return tuple(
        df.select(*_ENTRY_KEYS, "source", "year", *_MATCH_FIELDS)
        for df in (pdf_entries, reference_entries)
    )


def link_entries(pdf_entries: DataFrame, reference_entries: DataFrame) -> DataFrame:
    """Add the matched ``license_num``, ``rule`` and ``linked_year`` to ``pdf_entries``.

    Match keys are scoped to one office (parent directory) and source, and are used only if they
    identify a single licence in the first year they appear. An entry with a printed licence number
    is matched on that number only. If different entries in one list match the same licence, the
    entry with the higher-priority rule is linked; on a tie, none is.
    """
    pdf_entries = materialise(pdf_entries)
    # Most licences are unchanged from year to year, so deduplicate before generating match keys.
    versions = reference_entries.groupBy(_blocking_key(), *_MATCH_FIELDS).agg(
        F.min("year").alias("year")
    )
    key_index = _get_unambiguous_min_by(
        _with_match_keys(versions), ["bucket", "key"], by="year", value="number"
    )
    key_index = prepare_lookup(
        key_index.toDF("bucket", "key", "linked_year", "license_num")
    )
    candidates = materialise(
        _with_match_keys(pdf_entries.select("*", _blocking_key()))
        .filter("number IS NULL OR rank = 0")
        .select(*_ENTRY_KEYS, "year", "rank", "bucket", "key", "profile")
        .join(key_index, ["bucket", "key"])
        .filter("linked_year > year")
        .withColumn(
            "claimant", F.when(F.col("rank") > 0, F.xxhash64("profile")).otherwise(0)
        )
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.min(F.struct("rank", "license_num", "linked_year", "claimant")).alias(
                "best"
            )
        )
        .select(*_ENTRY_KEYS, "best.*")
    )
    best_matches = _get_unambiguous_min_by(
        candidates, ["file_path", "license_num"], by="rank", value="claimant"
    )
    links = candidates.join(
        prepare_lookup(best_matches), best_matches.columns, "left_semi"
    ).select(
        *_ENTRY_KEYS,
        "license_num",
        F.lit(list(MATCH_RULES))[F.col("rank")].alias("rule"),
        "linked_year",
    )
    return pdf_entries.join(links, list(_ENTRY_KEYS), "left")


def evaluate_linkage_accuracy(
    pdf_entries: DataFrame, reference_entries: DataFrame
) -> DataFrame:
    """Evaluate linkage by masking the printed licence numbers and using them as ground truth.

    Each entry is evaluated with all its fields, and with only the fields of each packed layout.
    """
    field_sets = {"all_fields": (*_TEXT_FIELDS, "zip"), **PACKED_LINE_INDEXES}
    masked_fields = {
        name: F.when(
            F.col("fields_of").isin(
                [key for key in field_sets if name in field_sets[key]]
            ),
            F.col(name),
        )
        for name in _MATCH_FIELDS
    }
    reference_numbers = reference_entries.selectExpr(
        "number AS truth", "true AS is_listed"
    ).distinct()
    masked_entries = (
        pdf_entries.filter("number IS NOT NULL")
        .withColumn("truth", F.col("number"))
        .join(prepare_lookup(reference_numbers), "truth", "left")
        .withColumn("fields_of", F.explode(F.lit(list(field_sets))))
        .withColumns(
            {**masked_fields, "file_path": F.concat_ws("#", "file_path", "fields_of")}
        )
    )
    correct_count = F.count_if(F.col("license_num") == F.col("truth"))
    return (
        link_entries(masked_entries, reference_entries)
        .groupBy("fields_of", F.coalesce("rule", F.lit("unlinked")).alias("rule"))
        .agg(
            F.count("*").alias("entries"),
            F.count("is_listed").alias("listed_later"),
            correct_count.alias("correct"),
            F.try_divide(correct_count, F.count("license_num")).alias("precision"),
        )
    )


def _blocking_key() -> Column:
    return F.concat(parent_directory(), "source").alias("scope")


def _with_match_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one ``rank`` and ``key`` per rule whose fields are all non-null.

    Keys share long prefixes, so each also gets a hash, ``bucket``, which sorts much faster.
    """
    normalised_fields = F.struct(
        *(_normalise_field(name).alias(name) for name in _TEXT_FIELDS),
        leading_number("zip").cast("string").alias("zip"),
        "number",
    )
    # concat returns null if any field is null.
    key_exprs = ", ".join(
        f"concat(scope, '|{rule}', "
        + ", ".join(f"'|', profile.{name}" for name in fields)
        + ")"
        for rule, fields in MATCH_RULES.items()
    )
    return (
        df.withColumn("profile", normalised_fields)
        .selectExpr("*", f"posexplode(array({key_exprs})) AS (rank, key)")
        .filter("key IS NOT NULL")
        .withColumn("bucket", F.xxhash64("key"))
    )


def _normalise_field(name: str) -> Column:
    cleaned = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " ")
    return F.nullif(F.trim(cleaned), F.lit(""))


def _get_unambiguous_min_by(
    df: DataFrame, keys: Sequence[str], by: str, value: str
) -> DataFrame:
    """Return the minimum ``by`` and its ``value`` per key, dropping keys whose ties conflict."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min(F.struct(by, value)).alias("least"),
            F.max(F.struct(-F.col(by), value)).alias("greatest"),
        )
        .filter(f"least.{value} = greatest.{value}")
        .select(*keys, "least.*")
    )


def licence_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each 2014 and 2015 entry to the shop's licence number in later lists.

    ``license_num``, ``rule`` and ``linked_year`` are null for closed shops and ambiguous matches.
    Entries with ``table_idx`` 0 correspond to those in `licence_registry`.
    """
    return link_entries(
        *split_entries_by_format(read_table(spark, data_dir, "licence_cells"))
    ).drop("number")


def licence_linkage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision of each linkage rule on entries with a printed licence number.

    Where ``rule`` is ``unlinked``, ``listed_later`` counts the missed links (false negatives).
    """
    return evaluate_linkage_accuracy(
        *split_entries_by_format(read_table(spark, data_dir, "licence_cells"))
    )
