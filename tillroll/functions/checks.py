"""Shape checks on single values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The e-mail shape the sign-up form accepts: ASCII letters, digits or ._%+-,
# then @, then ASCII letters, digits, dots or hyphens, then a dot and two or
# more ASCII letters, optionally followed by one final newline. (?d) makes only
# \n a line end, so \n? admits a final LF but not a final CR LF.
EMAIL_PATTERN = r"(?d)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"


def email_is_valid(col: Column | str) -> Column:
    """True when the whole e-mail has the accepted shape; null or empty is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))
