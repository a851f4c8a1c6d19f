"""Sale date, month, weekday and clock-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day first, one- or two-digit day and month, two-digit year.
SALE_DATE_FORMAT = "d/M/yy"
# Two-digit years from this one on belong to the previous century (69 -> 1969).
CENTURY_PIVOT_YEAR = 2069


def parse_sale_date(text: Column, strict: bool = True) -> Column:
    """Parse `d/M/yy` text into a DATE with the 1969 century pivot.

    Null text stays null. With `strict`, a present text that is not a real date
    (31/02/21, 2021-03-04) fails the job instead of silently becoming null; the check
    runs only on the rows where the column is evaluated.
    """
    parsed = F.try_to_date(text, SALE_DATE_FORMAT)
    pivoted = F.when(F.year(parsed) >= CENTURY_PIVOT_YEAR, F.add_months(parsed, -1200)).otherwise(
        parsed
    )
    if not strict:
        return pivoted
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable sale date: "), text)),
    ).otherwise(pivoted)


def sales_month(date: Column) -> Column:
    """'YYYY-MM' of a date; null for a null date."""
    return F.date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    """Full English weekday name ('Sunday' ... 'Saturday'); null for a null date."""
    return F.date_format(date, "EEEE")


def weekday_number(date: Column) -> Column:
    """1 for Sunday through 7 for Saturday; null for a null date."""
    return F.dayofweek(date)


def hour_of(time_text: Column) -> Column:
    """Hour as the whole number made of the leading digits of a clock text.

    '9:05:00' gives 9 and '14:30' gives 14; null when the text is null or does not
    start with a digit. Clock text is never cast to a time type, so junk such as
    '25:00' cannot fail a report.
    """
    digits = F.regexp_extract(time_text, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
