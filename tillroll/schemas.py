"""Declared schemas of every stored and incoming table.

Money is DECIMAL(18,4) (line prices DECIMAL(14,4)) and quantities
DECIMAL(12,4), so sums are exact and do not depend on partition order.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
PRICE = T.DecimalType(14, 4)
QUANTITY = T.DecimalType(12, 4)
SUM_MONEY = T.DecimalType(28, 4)


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STORES = _fields(
    ("store_id", T.LongType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("street", T.StringType()),
    ("street_number", T.StringType()),
    ("postal_code", T.StringType()),
    ("tax_id", T.StringType()),
    ("added_by", T.StringType()),
)

PURCHASES = _fields(
    ("purchase_id", T.LongType()),
    ("user_id", T.StringType()),
    ("store_id", T.LongType()),
    ("purchase_date", T.DateType()),
    ("gross_total", MONEY),
    ("discount", MONEY),
    ("net_paid", MONEY),
    ("created_at", T.TimestampType()),
)

PURCHASE_ITEMS = _fields(
    ("purchase_id", T.LongType()),
    ("user_id", T.StringType()),
    ("line_no", T.IntegerType()),
    ("code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", QUANTITY),
    ("unit", T.StringType()),
    ("unit_price", PRICE),
    ("line_total", MONEY),
)

RECEIPT_PAGES = _fields(
    ("receipt_id", T.StringType()),
    ("page_no", T.IntegerType()),
    ("text", T.StringType()),
    ("error", T.StringType()),
)

MANIFEST = _fields(
    ("source_key", T.StringType()),
    ("origin", T.StringType()),
    ("user_id", T.StringType()),
    ("store_id", T.LongType()),
    ("purchase_date", T.DateType()),
    ("discount", MONEY),
    ("submitted_at", T.TimestampType()),
)

MANUAL_ENTRIES = _fields(
    ("source_key", T.StringType()),
    ("line_no", T.IntegerType()),
    ("description", T.StringType()),
    ("quantity", QUANTITY),
    ("unit", T.StringType()),
    ("unit_price", PRICE),
)

STORE_SUBMISSIONS = _fields(
    ("arrival", T.LongType()),
    ("user_id", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("street", T.StringType()),
    ("street_number", T.StringType()),
    ("postal_code", T.StringType()),
    ("tax_id", T.StringType()),
)

CONTACTS = _fields(
    ("user_id", T.StringType()),
    ("email", T.StringType()),
)

RECEIPT_FILES = _fields(
    ("file_name", T.StringType()),
    ("content", T.BinaryType()),
)

TABLES = {
    "stores": STORES,
    "purchases": PURCHASES,
    "purchase_items": PURCHASE_ITEMS,
    "receipt_pages": RECEIPT_PAGES,
    "manifest": MANIFEST,
    "manual_entries": MANUAL_ENTRIES,
    "store_submissions": STORE_SUBMISSIONS,
    "contacts": CONTACTS,
    "receipt_files": RECEIPT_FILES,
}

# Item rows as produced by receipt extraction, before they get a purchase id.
RECEIPT_ITEMS = _fields(
    ("receipt_id", T.StringType()),
    ("line_no", T.IntegerType()),
    ("code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", QUANTITY),
    ("unit", T.StringType()),
    ("unit_price", PRICE),
    ("line_total", MONEY),
)
