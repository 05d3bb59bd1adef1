"""Personal data in texts: fixed formats first, then more of the same found by the words that precede it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written

KINDS = ("email", "ip", "card", "phone")

#: Marks around matches and in place of the separators inside card numbers. Where a text has them itself, they are
#: read as a control character, which belongs to no format either.
OPEN, CLOSE, GAP = "\uE000", "\uE001", "\uE002"

#: Matches start where no shorter search could: at the start of a run of their characters, or right after the last
#: match. This keeps the search linear on long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]++"
         r"(?:\.(?=[A-Za-z0-9-])[A-Za-z0-9-]*+)*+")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = f"[0-9][0-9{GAP}]{{13,}}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word that could be an identifier.
IDENTIFIER = r"(?<![A-Za-z0-9._%+@-])[A-Za-z._%+-]*+[0-9@][A-Za-z0-9._%+@-]*+"

SPAN = "struct<start:int,end:int,value:string>"


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All matches with their places in characters. ``possible`` is a cheap test that every match passes."""
    marked = F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        found = F.array(F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value")))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], found)).otherwise(state["found"])
                        .alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"),
                     F.array().cast(f"array<{SPAN}>").alias("found"))
    spans = F.aggregate(F.split(marked, f"[{OPEN}{CLOSE}]"), start, step, lambda state: state["found"])
    return F.when(possible & text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum, from the right, is a multiple of ten."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _base_spans(text: Column) -> dict[str, Column]:
    """The fixed formats; a match that fails its check is dropped."""
    gapped = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", GAP)

    def size(span: Column) -> Column:
        return F.length(_digits(span["value"]))

    return {
        "email": _matches(text, EMAIL, text.contains("@")),
        "ip": F.filter(_matches(text, IP, text.contains(".")),
                       lambda span: span["value"].rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")),
        "card": F.filter(_matches(gapped, CARD, text.rlike("[0-9][0-9 -]{13}")),
                         lambda span: size(span).between(14, 19) & _luhn(_digits(span["value"]))),
        "phone": F.filter(_matches(text, PHONE, text.contains("+")), lambda span: size(span).between(10, 15)),
    }


def _listed(spans: Column) -> Column:
    """kind:start:end of spans (start, rank, end), in their order, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def _learned(mentions: DataFrame, words: DataFrame, min_values: int, min_precision: float) -> DataFrame:
    """Identifiers that the words before them give away: value and rank of their kind.

    Patterns and identifiers form a graph, linked by mentions. Each round
    scores a pattern by the share of its word's uses that known identifiers of a
    kind follow, and accepts the identifiers that good patterns precede. The
    last round is the one that accepts nothing new.
    """
    known = written(mentions.where("rank is not null").select("value", "rank").distinct(), "known-identifiers")
    before, size = 0, known.count()
    while size > before:
        patterns = (
            mentions.select("before", "value").join(known, "value").groupBy("before", "rank")
            .agg(F.count("*").alias("hits"), F.count_distinct("value").alias("values"))
            .where(F.col("values") >= min_values).join(words, "before")
            .where(F.col("hits") >= min_precision * F.col("uses")).select("before", "rank"))
        found = mentions.where("rank is null").select("before", "value").join(patterns, "before")
        known = written(known.union(found.select("value", "rank")).distinct(), "known-identifiers")
        before, size = size, known.count()
    return known


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_values: int = 5,
                  min_precision: float = 0.8) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

    Fixed formats come first; card numbers must pass the Luhn check. They are
    the seeds of a bootstrap: a word that at least ``min_precision`` of the time
    precedes an identifier of one kind, with ``min_values`` different ones,
    becomes a pattern ("card:"), and what follows it elsewhere is of that kind
    too, even in a format not known. Newly found identifiers are seeds in the
    next round, until a round finds none.

    Returns ``id_col``, n_email, n_ip, n_card, n_phone (fixed formats),
    base_spans and spans (all), both as kind:start:end in characters, end
    exclusive, by start and kind, joined by commas. A null or empty text has
    none. Repeated rows are counted one by one and get the same result.

    Only Spark expressions run. Mentions are small rows, and pattern counts are
    combined before the shuffle, so a frequent word does no harm.
    """
    text = F.translate(F.coalesce(text_col, F.lit("")), OPEN + CLOSE + GAP, "\x01\x01\x01")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    body = F.col("text")
    base = _base_spans(body)

    def before(start: Column) -> Column:
        near = F.substring(body, F.greatest(F.lit(1), start - 59), F.least(start, F.lit(60)))
        return F.lower(F.regexp_extract(near, r"(\S+)\s+$", 1))  # as uses are counted: words between white space

    def tagged(spans: Column, rank: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), s["value"].alias("value"),
            before(s["start"]).alias("before")))

    fixed = F.concat(*[tagged(base[kind], F.lit(rank)) for rank, kind in enumerate(KINDS)])
    loose = tagged(F.filter(_matches(body, IDENTIFIER, body.rlike("[0-9@]")), lambda s: (
        F.length(s["value"]) >= 6) & (s["value"].contains("@") | (F.length(_digits(s["value"])) >= 4))),
        F.lit(None).cast("int"))
    scanned = written(
        texts.select("id", F.monotonically_increasing_id().alias("row"), fixed.alias("fixed"), loose.alias("loose")),
        "identifiers")
    free = F.filter("loose", lambda s: ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    mentions = written(
        scanned.select("row", F.explode(F.concat("fixed", free)).alias("m")).select("row", "m.*")
        .where("before != ''"), "mentions")
    used = (
        texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
        .groupBy("before").agg(F.count("*").alias("uses"))
        .join(mentions.groupBy("before").agg(F.count_distinct("value").alias("values"))
              .where(F.col("values") >= min_values).select("before"), "before", "left_semi"))
    known = _learned(mentions, written(used, "word-uses"), min_values, min_precision)
    more = (
        mentions.where("rank is null").drop("rank").join(known, "value").groupBy("row")
        .agg(F.collect_set(F.struct("start", "rank", "end")).alias("more")))
    plain = F.transform("fixed", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"),
                                                    s["end"].alias("end")))

    def count(rank: int) -> Column:
        return F.size(F.filter("fixed", lambda span: span["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return scanned.drop("loose").join(more, "row", "left").select(
        F.col("id").alias(id_col), *counts, _listed(plain).alias("base_spans"),
        F.when(F.col("more").isNull(), _listed(plain)).otherwise(_listed(F.concat(plain, "more"))).alias("spans"))
