"""Stable ids derived from natural keys.

Loads run without a database sequence, and a rerun must give a key the id it
got before. The id is taken from a SHA-256 of the key: its first 15 hex digits
(60 bits), placed in the top quarter of the BIGINT range, above any identity id
a database would have handed out. Because every derived id is at least
``DERIVED_ID_FLOOR``, a probe for derived ids pushes ``>= DERIVED_ID_FLOOR``
into the Parquet scan and skips files of identity ids by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DERIVED_ID_FLOOR = 1 << 62


def stable_id(*parts: Column | str) -> Column:
    """A deterministic BIGINT id for the natural key made of ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    key = cols[0] if len(cols) == 1 else F.concat_ws("\u0001", *cols)
    hex15 = F.substring(F.sha2(key, 256), 1, 15)
    return (F.conv(hex15, 16, 10).cast("bigint") + F.lit(DERIVED_ID_FLOOR)).cast("bigint")
