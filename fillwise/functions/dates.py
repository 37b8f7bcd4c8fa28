"""Date parsing for the two accepted text formats.

Orders write dates as month/day/year (``M/D/YYYY``, month and day with one or
two digits) or year-month-day (``YYYY-M-D``). A value is a date only when it
has one of these shapes with a four-digit year and names a real calendar day,
so ``2025-02-30`` and ``03/04/25`` are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillwise.functions.text import _col

US_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_us_date(c: Column | str) -> Column:
    """``M/D/YYYY`` text to a date, NULL when it is not one."""
    c = _col(c)
    month_day = F.replace(F.substring_index(c, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(c.rlike(US_SHAPE), F.concat_ws("-", F.substring(c, -4, 4), month_day).try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-M-D`` text to a date, NULL when it is not one."""
    c = _col(c)
    # A cast reads this shape several times faster than a date pattern does.
    return F.when(c.rlike(ISO_SHAPE), c.try_cast("date"))


def is_us_date(c: Column | str) -> Column:
    return parse_us_date(c).isNotNull()


def is_iso_date(c: Column | str) -> Column:
    return parse_iso_date(c).isNotNull()


def normalize_date(c: Column | str) -> Column:
    """First format that parses, month/day/year before year-month-day; else NULL."""
    return F.coalesce(parse_us_date(c), parse_iso_date(c))


def date_format_label(c: Column | str) -> Column:
    """``us``, ``iso`` or NULL, following the same precedence as :func:`normalize_date`."""
    return F.when(parse_us_date(c).isNotNull(), F.lit("us")).when(
        parse_iso_date(c).isNotNull(), F.lit("iso")
    )


def strict_iso_date(c: Column | str, what: str = "date") -> Column:
    """``YYYY-M-D`` text to a date; any other non-NULL text fails the job."""
    c = _col(c)
    parsed = parse_iso_date(c)
    failure = F.when(
        c.isNotNull(), F.raise_error(F.concat(F.lit(f"{what} is not a YYYY-M-D date: "), c))
    ).cast("date")
    return F.coalesce(parsed, failure)
