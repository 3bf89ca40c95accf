"""Calendar helpers.

Dates are carried as ``DateType``; reports also show ``year`` (int),
``month`` (full English name, e.g. ``January``) and ``day`` (int). Months are
always ordered by their number, never by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names in calendar order; reports use them as written.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
_US_DAY = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date_to_date(text: Column | str) -> Column:
    """Calendar date written at the start of an order time.

    Accepts ``2019-01-05 13:22:11``, ``2019-01-05T13:22:11-08:00`` and
    ``01/05/2019 13:22``. The time of day and any UTC offset are ignored, so
    the day is the one the marketplace wrote, whatever the session time zone.
    """
    col = _col(text)
    iso = F.nullif(F.regexp_extract(col, _ISO_DAY, 1), F.lit(""))
    us = F.nullif(F.regexp_extract(col, _US_DAY, 1), F.lit(""))
    return F.coalesce(F.try_to_date(iso, "yyyy-MM-dd"), F.try_to_date(us, "M/d/yyyy"))


def workbook_date_to_date(text: Column | str) -> Column:
    """Calendar date of a workbook ``Date`` cell (``yyyy-MM-dd 00:00:00``)."""
    iso = F.nullif(F.regexp_extract(_col(text), _ISO_DAY, 1), F.lit(""))
    return F.try_to_date(iso, "yyyy-MM-dd")


def month_name(date: Column | str) -> Column:
    """Full English month name of a date."""
    return F.date_format(_col(date), "MMMM")


def month_number(name: Column | str) -> Column:
    """1 to 12 for a full English month name as written; null otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.nullif(F.array_position(names, _col(name)), F.lit(0)).cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month given by a year and a month name."""
    return F.make_date(_col(year), month_number(month), F.lit(1))


def us_date_text(date: Column | str) -> Column:
    """A date as ``MM/dd/yyyy`` text."""
    return F.date_format(_col(date), "MM/dd/yyyy")


def first_of_month_text(year: Column | str, month: Column | str) -> Column:
    """The first day of a month as ``MM/01/yyyy`` text."""
    return F.date_format(month_start(year, month), "MM/dd/yyyy")
