"""Validation of typed-in lines, store submissions and contacts.

Every check is an ordered ``when`` chain: the first failing rule is reported.
Rejected rows are kept with their reason rather than dropped, so a load can
quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checks import email_is_valid
from tillroll.functions.money import line_total

# Units a typed-in line may use, exactly as written (case and spaces matter).
MANUAL_UNITS = ["UN", "KG", "LT", "G", "ML"]

# Code given to every typed-in line.
MANUAL_CODE = "MANUAL"

# Smallest quantity and price a typed-in line may have.
MIN_MANUAL_AMOUNT = "0.01"

# The 27 Brazilian state codes a store address may use.
STATE_CODES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]

# Minimum raw lengths, in code points, of store fields.
MIN_STORE_LENGTHS = [("name", 3, "short_name"), ("city", 2, "short_city"),
                     ("tax_id", 14, "short_tax_id"), ("postal_code", 8, "short_postal_code")]

STORE_REQUIRED = ["name", "city", "tax_id", "street", "street_number", "postal_code", "state"]


def manual_items(entries: DataFrame) -> DataFrame:
    """Judge typed-in lines: accepted lines get their line total, others a reason.

    Nothing is trimmed: a blank or a tab is a description. Quantity and price
    must be at least 0.01 and the unit one of UN, KG, LT, G, ML exactly. A
    price whose line total would not fit the money column is a bad price too.
    """
    floor = F.lit(MIN_MANUAL_AMOUNT).cast("decimal(12,4)")
    reason = (
        F.when(F.col("description").isNull() | (F.col("description") == ""), "no_description")
        .when(F.col("quantity").isNull() | (F.col("quantity") < floor), "bad_quantity")
        .when(F.col("unit").isNull() | ~F.col("unit").isin(MANUAL_UNITS), "bad_unit")
        .when(F.col("unit_price").isNull() | (F.col("unit_price") < floor), "bad_price")
        .when(line_total("quantity", "unit_price").isNull(), "bad_price")
    )
    return entries.select(
        "source_key", "line_no",
        F.lit(MANUAL_CODE).alias("code"),
        "description", "quantity", "unit", "unit_price",
        F.when(reason.isNull(), line_total("quantity", "unit_price")).alias("line_total"),
        reason.alias("reject_reason"),
    )


def store_error(prefix: str = "") -> F.Column:
    """The first failing store rule on raw values, or null.

    Lengths count code points before any stripping, so a name of three spaces
    passes; there is no digit or checksum test. The state rule comes last.
    """
    def c(name):
        return F.col(prefix + name)

    missing = F.lit(False)
    for name in STORE_REQUIRED:
        missing = missing | c(name).isNull() | (c(name) == "")
    chain = F.when(missing, "missing_field")
    for name, length, code in MIN_STORE_LENGTHS:
        chain = chain.when(F.char_length(c(name)) < length, code)
    return chain.when(~c("state").isin(STATE_CODES), "bad_state")


def store_validation(submissions: DataFrame) -> DataFrame:
    """Each submission's first failing rule, or null when it passes."""
    return submissions.select("arrival", store_error().alias("error"))


def contact_email_audit(contacts: DataFrame) -> DataFrame:
    """Flag contacts whose e-mail lacks the shape the sign-up form accepts."""
    return contacts.select("user_id", "email", email_is_valid("email").alias("valid"))
