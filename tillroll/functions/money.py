"""Money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schemas


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, rounded half up to four decimals, never to cents.

    Null when the product does not fit the money column.
    """
    return F.round(_c(quantity) * _c(unit_price), 4).try_cast(schemas.MONEY)


def discount_or_zero(discount: Column | str) -> Column:
    """A missing discount counts as no discount."""
    return F.coalesce(_c(discount), F.lit(0).cast(schemas.MONEY)).cast(schemas.MONEY)


def net_paid(gross: Column | str, discount: Column | str) -> Column:
    """Gross minus discount. The discount is never spread over the items, and
    the result may be negative when a typed-in discount exceeds the gross.
    Null when the difference does not fit the money column."""
    return (_c(gross) - _c(discount)).try_cast(schemas.MONEY)


def sum_or_zero(col: Column | str) -> Column:
    """Sum ignoring nulls, 0 when every value is null (as a spreadsheet total)."""
    return F.coalesce(F.sum(_c(col)), F.lit(0).cast(schemas.SUM_MONEY)).cast(schemas.SUM_MONEY)


def exact_mean(col: Column | str) -> Column:
    """Unweighted mean as a double: the exact decimal sum divided by the count."""
    c = _c(col)
    return F.sum(c).cast("double") / F.count(c)
