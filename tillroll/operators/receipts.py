"""Receipt text assembly, item extraction and receipt classification.

A receipt prints each item as a block of two lines::

    <description> (Código: <code> ) Vl. Total
    Qtde.:<quantity> UN: <unit> Vl. Unit.: <unit price> <line total>

with decimal commas. Blocks are found left to right without overlap in the
whole receipt text, so a block may straddle a page break. Only Spark
expressions run; no Python runs per receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import WHITESPACE, decimal_comma, strip_text

CODE_LABEL = "(Código:"
#: What stands between the labels inside a block, and the two amounts at its end.
CODE, TITLE = r"(?U)^\s*\p{Nd}+\s*\z", r"(?U)^ Vl\.\s*Total\s*\n\z"
QUANTITY, UNIT = r"^[\p{Nd}.,]+\z", r"(?U)^\s*[\p{L}\p{N}_]+\s*Vl\.\s*\z"
AMOUNTS, TOTAL = r"^[\p{Nd}.,]+ [\p{Nd}.,]+", r"^[\p{Nd}.,]+"


def receipt_text(pages: DataFrame) -> DataFrame:
    """One text per receipt: its pages in page order, each followed by a newline.

    A receipt whose any page failed to decode (an error, or no text) has no
    text; its error is that of the lowest such page. The pages of one receipt
    are one document, so collecting them per receipt is bounded by the
    document's size.
    """
    bad = F.col("error").isNotNull() | F.col("text").isNull()
    grouped = pages.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min(F.when(bad, F.struct("page_no", "error"))).alias("_first_bad"),
        F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("_pages"),
    )
    joined = F.array_join(F.transform("_pages", lambda p: F.concat(p["text"], F.lit("\n"))), "")
    return grouped.select(
        "receipt_id",
        "pages",
        F.when(F.col("_first_bad").isNull(), joined).alias("text"),
        F.col("_first_bad")["error"].alias("error"),
    )


def _read_fields(pieces: Column) -> Column:
    """Cut what follows each code label at the labels inside a block; ``sound`` tells whether it is one.

    ``amounts`` is a block's two amounts and all that follows them.
    """
    def up_to_labels(piece: Column) -> Column:
        return F.struct(piece.alias("whole"), *[F.substring_index(piece, label, 1).alias(name) for name, label in (
            ("code", ")"), ("title", "Qtde.:"), ("quantity", " UN:"), ("unit", "Unit.:"))])

    def between_labels(cut: Column) -> Column:
        def after(name: str, label: str, text: Column) -> Column:
            return F.substr(text, F.length(cut[name]) + len(label) + 1)

        return F.struct(
            cut["whole"].alias("whole"), cut["code"].alias("code"), after("code", ")", cut["title"]).alias("title"),
            after("title", "Qtde.:", cut["quantity"]).alias("quantity"), after("quantity", " UN:", cut["unit"]).alias("unit"),
            F.ltrim(after("unit", "Unit.:", cut["whole"]), F.lit(WHITESPACE)).alias("amounts"))

    def judge(block: Column) -> Column:
        sound = (block["code"].rlike(CODE) & block["title"].rlike(TITLE) & block["quantity"].rlike(QUANTITY)
                 & block["unit"].rlike(UNIT) & block["amounts"].rlike(AMOUNTS))
        return F.struct(*[block[c].alias(c) for c in ("whole", "code", "quantity", "unit", "amounts")], sound.alias("sound"))

    return F.transform(F.transform(F.transform(pieces, up_to_labels), between_labels), judge)


def _last_line(text: Column) -> Column:
    return F.substring_index(text, "\n", -1)


def _is_item(piece: Column, line: Column) -> Column:
    """Whether a block has a description: ``line``, which ends with the space before the code label."""
    return piece["sound"] & line.endswith(" ") & (F.length(line) > 1)


def _with_lines(first: Column, pieces: Column) -> Column:
    """The items among the pieces, each with the ``line`` printed before its code label.

    It begins on the same line, after an earlier block that ends there. A label
    that no block follows is part of the line. Earlier pieces are only gone
    through where no line ends after the block before. No item is carried along,
    as every step would copy all of them.
    """
    def step(line: Column, piece: Column) -> Column:
        return _last_line(F.when(_is_item(piece, line), F.regexp_replace(piece["amounts"], AMOUNTS, "")).otherwise(
            F.concat(line, F.lit(CODE_LABEL), piece["whole"])))

    def add_line(piece: Column, i: Column) -> Column:
        before = F.get(pieces, i - 1)
        ended = F.when(before["sound"], before["amounts"]).otherwise(before["whole"]).contains("\n")
        line = F.when(ended, _last_line(before["whole"])).otherwise(
            F.aggregate(F.slice(pieces, F.lit(1), i), _last_line(first), step))
        return F.struct(line.alias("line"), *[piece[c].alias(c) for c in ("code", "quantity", "unit", "amounts", "sound")])

    return F.filter(F.transform(pieces, add_line), lambda piece: _is_item(piece, piece["line"]))


def receipt_items(texts: DataFrame) -> DataFrame:
    """Every item block of each readable receipt, numbered from 1 as ``line_no``.

    A text is cut at its code labels. The fields of a block are then read one
    after the other, each up to the label printed after it. Description and
    code are stripped of surrounding Unicode whitespace. A number that is not
    digits with at most one dot after commas become dots, or that does not fit
    its column, is null; extra decimals round half up.
    """
    parts = texts.where(F.col("text").contains(CODE_LABEL)).select(
        "receipt_id", F.split("text", r"\(Código:").alias("parts"))
    pieces = parts.select("receipt_id", F.get("parts", F.lit(0)).alias("first"),
                          _read_fields(F.slice("parts", F.lit(2), F.size("parts"))).alias("pieces"))
    blocks = pieces.select("receipt_id", F.posexplode(_with_lines(F.col("first"), F.col("pieces"))).alias("pos", "block"))
    amounts = F.split("block.amounts", " ", 2)
    return blocks.select(
        "receipt_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_text("block.code").alias("code"),
        strip_text("block.line").alias("description"),
        decimal_comma("block.quantity", schemas.QUANTITY).alias("quantity"),
        strip_text(F.substring_index("block.unit", "Vl.", 1)).alias("unit"),
        decimal_comma(F.get(amounts, F.lit(0)), schemas.PRICE).alias("unit_price"),
        decimal_comma(F.regexp_extract(F.get(amounts, F.lit(1)), TOTAL, 0), schemas.MONEY).alias("line_total"),
    )


def receipt_status(texts: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Classify each receipt: ``unreadable``, ``bad_number``, ``no_items`` or ``ok``.

    One bad number rejects the whole receipt while the others are still
    classified; a gross too large for the money column counts as a bad number.
    The gross is the sum of the printed line totals of an ok receipt; it is
    never checked against quantity times price. ``texts`` comes
    out of an aggregation by receipt, so the per-receipt item counts and the
    join back to the texts reuse its partitioning instead of shuffling again.
    """
    items = receipt_items(texts) if items is None else items
    bad_number = F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("line_total").isNull()
    per_receipt = items.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(bad_number).alias("bad_numbers"),
        F.sum("line_total").alias("total"),
    )
    joined = texts.select("receipt_id", F.col("text").isNull().alias("unreadable")).join(
        per_receipt, "receipt_id", "left")
    blocks = F.coalesce(F.col("blocks"), F.lit(0).cast("bigint"))
    gross = F.col("total").try_cast(schemas.MONEY)
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when((F.col("bad_numbers") > 0) | (F.col("total").isNotNull() & gross.isNull()), "bad_number")
        .when(blocks == 0, "no_items")
        .otherwise("ok")
    )
    return joined.select(
        "receipt_id",
        status.alias("status"),
        blocks.alias("items"),
        F.when(status == "ok", gross).alias("gross_total"),
    )
