"""Display labels, dates and store text.

Numbers are rounded from their binary double value with ties to even, as
chart labels show them: 0.25 gives 0.2 and 2.675 gives 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def fixed_decimals(col: Column | str, decimals: int) -> Column:
    """The value as a double with ``decimals`` places, no thousands separator.

    SQL ``format_number`` with a pattern has no grouping separator; the value
    is cast to double first so that rounding sees the binary value.
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _c(col).cast("double"), F.lit(pattern))


def grouped_decimals(col: Column | str, decimals: int) -> Column:
    """The value as a double with ``decimals`` places and comma thousands groups."""
    return F.format_number(_c(col).cast("double"), decimals)


def percent_label(col: Column | str) -> Column:
    """One decimal and a percent sign, e.g. ``12.3%``."""
    return F.concat(fixed_decimals(col, 1), F.lit("%"))


def thousands_label(col: Column | str) -> Column:
    """The value already in thousands, with one decimal and `` mil``, e.g. ``1.2 mil``."""
    return F.concat(fixed_decimals(col, 1), F.lit(" mil"))


def currency_label(col: Column | str) -> Column:
    """Reais with thousands commas and cents, e.g. ``R$ 1,234.50``; a minus follows ``R$ ``."""
    return F.concat(F.lit("R$ "), grouped_decimals(col, 2))


def plain_currency_label(col: Column | str) -> Column:
    """Reais with cents and no grouping, e.g. ``R$ 1234.50``, as item lines show them."""
    return F.concat(F.lit("R$ "), fixed_decimals(col, 2))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_c(col), "month")


def month_label(col: Column | str) -> Column:
    """English month name, a slash and the four-digit year, e.g. ``March/2025``."""
    return F.date_format(_c(col), "MMMM/yyyy")


def iso_date(col: Column | str) -> Column:
    """A date as ISO text, ``yyyy-MM-dd``."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def parse_iso_date(col: Column | str) -> Column:
    return F.to_date(_c(col), "yyyy-MM-dd")


def future_month(col: Column | str, months: Column | int) -> Column:
    """Add whole calendar months to a month start."""
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(_c(col), m)


def store_label(name: Column | str, city: Column | str) -> Column:
    """``name - city``, as store pickers show a store."""
    return F.concat(_c(name), F.lit(" - "), _c(city))


def store_address(name, city, state, street, street_number, postal_code) -> Column:
    """One-line address joined with ``, ``; null when any part is null.

    ``concat`` propagates nulls, unlike ``concat_ws``, which would skip them.
    """
    parts = [_c(p) for p in (name, city, state, street, street_number, postal_code)]
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(", "))
        joined.append(p)
    return F.concat(*joined)
