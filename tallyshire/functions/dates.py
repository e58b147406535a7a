"""Date expressions for monthly data. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshire.functions import ColumnOrName, as_column

FIRST_VALID_YEAR, LAST_VALID_YEAR = 1000, 9999

_SECONDS_PER_DAY = 86_400


def is_valid_month(
    year: ColumnOrName = "year", month: ColumnOrName = "month"
) -> Column:
    """Return true for a four-digit year with a month from 1 to 12, otherwise false or null."""
    is_valid_year = as_column(year).between(FIRST_VALID_YEAR, LAST_VALID_YEAR)
    return is_valid_year & as_column(month).between(1, 12)


def month_start(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return the first day of the month. The year and month must be valid."""
    return F.make_date(year, month, F.lit(1))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
