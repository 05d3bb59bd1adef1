"""Text cleaning and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Every character that Unicode counts as whitespace: tabs, line ends, no-break spaces and other separators.
WHITESPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A decimal number after commas have become dots: digits with at most one dot.
_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_text(col: Column | str) -> Column:
    """Strip surrounding Unicode whitespace, keeping inner text untouched.

    Without a list, Spark's ``trim`` only removes spaces, so it would keep tabs and newlines.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def decimal_comma(col: Column | str, dtype: T.DecimalType) -> Column:
    """Parse a printed number with a decimal comma into ``dtype``.

    Every comma becomes a dot; the result must then be digits with at most one
    dot. Extra digits are rounded half up to the type's scale, and a value that
    does not fit the type, or text such as ``1.249.80`` (a thousands separator),
    gives null instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    dotted = F.replace(c, F.lit(","), F.lit("."))
    return F.when(dotted.rlike(_PLAIN_DECIMAL), dotted.try_cast(dtype))
