"""Column expressions for the text fields of trending exports.

Every function here returns a ``Column`` built from Spark's own SQL functions,
so it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from both ends of ids, codes, dates and counts.
WHITE_SPACE = " \t\n\r\f\u000b"

_LIST_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"
_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text, case and Unicode are kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_list_date(c: Column | str) -> Column:
    """Parse a trending list date written ``yy.dd.mm`` (year, day, month).

    The century is fixed at 20.  Text that is not exactly two digits per part, or
    that names no real calendar day (``19.31.11``), gives null.
    """
    text = strip_ws(c)
    parsed = F.try_to_date(F.concat(F.lit("20"), text), "yyyy.dd.MM")
    return F.when(text.rlike(_LIST_DATE_TEXT), parsed)


def parse_count(c: Column | str) -> Column:
    """Parse a non-negative decimal count; null unless the trimmed text is all digits and fits a long."""
    text = strip_ws(c)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def count_text(c: Column | str) -> Column:
    """A count written as decimal text without leading zeros, for text-ordered comparisons."""
    return _col(c).cast("string")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
