"""Report period from an inventory file name.

Monthly inventory reports carry their period only in the file name, e.g.
``INVENTORY Health Report FEBRUARY 2019 - US batch 003.csv`` or
``INVENTORY_2019_february_US batch 001.csv``. Only the base name counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmix.functions.calendar import MONTH_NAMES

# Leftmost full month name in any case.
MONTH_IN_NAME = "(?i)(" + "|".join(m.lower() for m in MONTH_NAMES) + ")"
# Leftmost 19xx or 20xx that touches no other digit.
YEAR_IN_NAME = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def _failure(path: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit("no month name and year found in inventory file name: "), path)
    )


def _found(path: Column) -> Column:
    base = base_name(path)
    return (F.regexp_extract(base, MONTH_IN_NAME, 1) != "") & (
        F.regexp_extract(base, YEAR_IN_NAME, 1) != ""
    )


def period_month(path: Column | str) -> Column:
    """Capitalized month name found in a file name; the job fails naming the
    file when the name has no month or no year."""
    col = _col(path)
    name = F.initcap(F.regexp_extract(base_name(col), MONTH_IN_NAME, 1))
    return F.when(_found(col), name).otherwise(_failure(col).cast("string"))


def period_year(path: Column | str) -> Column:
    """Year found in a file name; the job fails naming the file when the
    name has no month or no year."""
    col = _col(path)
    year = F.regexp_extract(base_name(col), YEAR_IN_NAME, 1).cast("int")
    return F.when(_found(col), year).otherwise(_failure(col).cast("int"))
