"""Expressions that normalise names, column headers and postal codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshire.functions import ColumnOrName

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def county_name(area_name: ColumnOrName) -> Column:
    """``El Paso County`` as ``El Paso``. A lower-case ``county`` stays."""
    return F.btrim(F.replace(area_name, F.lit("County")), F.lit(WHITE_SPACE))


def column_name(heading: ColumnOrName) -> Column:
    """Convert a header to snake case, e.g. ``Med Sales`` to ``med_sales``."""
    return F.replace(F.lower(heading), F.lit(" "), F.lit("_"))


def measure_name(description: ColumnOrName) -> Column:
    """Extract the measure name, e.g. ``total_income`` from ``Total Income - Some Source``."""
    return column_name(F.substring_index(description, " -", 1))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase the text. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def get_line(text: ColumnOrName, line_number: Column | int) -> Column:
    """Return a line by 1-based number, or null if out of range. Negatives count from the end."""
    return F.try_element_at(F.split(text, "\n"), F.lit(line_number))


def zip_number(text: ColumnOrName) -> Column:
    """Parse a postal code as a number. Return null if it is malformed.

    Accepts padding and the ``.0`` suffix that spreadsheets append, but rejects ``80202-1234``.
    """
    return _extract_number(text, r"\A\s*([0-9]{1,15})(?:\.0+)?\s*\z")


def leading_number(text: ColumnOrName) -> Column:
    """Parse a leading integer of up to 15 digits, e.g. 80202 from ``80202-1234``, else null."""
    return _extract_number(text, r"\A\s*([0-9]{1,15})(?![0-9])")


def _extract_number(text: ColumnOrName, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0).cast("bigint")
