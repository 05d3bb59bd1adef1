"""Removal of lines that recur across the pages of one site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.jaccard_join import jaccard_groups
from tillroll.llm.tables import written


def drop_boilerplate_lines(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                           max_ratio: float = 0.08, min_pages: int = 5) -> DataFrame:
    """Drop lines that more than ``max_ratio`` of a site's pages contain, and ``min_pages`` at least.

    Lines are compared without the white space around them. A page counts once
    for a line, however often it repeats it, and pages of equal text count as
    one. Blank lines are kept.

    Near copies share most lines without these being boilerplate. So where a
    line is only frequent because of them, counting each group of near copies
    once, one page of each group keeps it, and with it the text they share.

    Returns the rows and columns of ``docs``, with ``text_col`` cleaned. A null
    text stays null, a page made of nothing but boilerplate becomes empty, and
    rows without a host form one site.

    At most (lines per page / ``max_ratio``) lines of a site can pass the ratio,
    so they fit one row per site. Page counts are combined before the shuffle.
    Only pages with a frequent line are searched for near copies.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    page_key = F.xxhash64(host, F.col(text_col))

    def key(line):
        return F.xxhash64(F.trim(line, F.lit(" \t\r\f\x0b")))

    def frequent(count, total):
        return (F.col(count) >= min_pages) & (F.col(count) > max_ratio * F.col(total))

    blank = F.xxhash64(F.lit(""))
    pages = written(
        docs.select(host.alias("host"), page_key.alias("key"),
                    F.array_distinct(F.transform(F.split(text_col, "\n"), key)).alias("lines"))
        .groupBy("host", "key").agg(F.first("lines").alias("lines")), "site-pages")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (
        pages.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= min_pages))
    boilerplate = written(
        counts.join(totals, "host").where(frequent("with_line", "pages") & (F.col("line") != blank))
        .groupBy("host").agg(F.collect_list("line").alias("boilerplate")), "site-boilerplate")

    carriers = written(
        pages.join(boilerplate, "host")
        .select("host", "key", F.array_intersect("lines", "boilerplate").alias("lines")).where(F.size("lines") > 0),
        "boilerplate-pages")
    texts = docs.select(page_key.alias("key"), F.col(text_col).alias("text"))
    alike = jaccard_groups(texts.join(carriers.select("key"), "key", "left_semi").dropDuplicates(["key"]), id_col="key")
    grouped = written(carriers.join(alike.select("key", "component_id"), "key"), "grouped-pages")
    copies = (
        grouped.groupBy("host", "component_id").agg((F.count("*") - 1).alias("copies"))
        .groupBy("host").agg(F.sum("copies").alias("copies")))
    different = totals.join(copies, "host").select("host", (F.col("pages") - F.col("copies")).alias("different"))
    by_group = (
        grouped.select("host", "component_id", "key", F.explode("lines").alias("line"))
        .groupBy("host", "component_id", "line").agg(F.min("key").alias("key")))
    by_copies = (
        by_group.groupBy("host", "line").agg(F.count("*").alias("groups")).join(different, "host")
        .where(~frequent("groups", "different")).select("host", "line"))
    spared = written(by_group.join(by_copies, ["host", "line"]).groupBy("key").agg(
        F.collect_list("line").alias("spared")), "spared-lines")

    lines = F.split(F.col(f"page.{text_col}"), "\n")
    removed = F.array_except("boilerplate", F.coalesce("spared", F.array().cast("array<bigint>")))
    cleaned = F.array_join(F.filter(lines, lambda line: ~F.array_contains("removed", key(line))), "\n")
    text = F.when(F.col("removed").isNull(), F.col(f"page.{text_col}")).otherwise(cleaned)
    return (
        docs.select(host.alias("host"), page_key.alias("key"), F.struct("*").alias("page"))
        .join(boilerplate, "host", "left").join(spared, "key", "left").select("page", removed.alias("removed"))
        .select(*[(text if name == text_col else F.col("page")[name]).alias(name) for name in docs.columns]))
