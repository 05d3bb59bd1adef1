"""From raw documents to token ids: five stages, each over all that the one before kept.

A stage takes the session, the documents and the folder of the stored tables.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, jaccard_join, language_id, line_dedup, queries
from tillroll.llm.tables import written

#: Languages are only accepted with at least this probability.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have no text, no letters or no clear language. Each row is judged by itself."""
    model = language_id.train_language_model(docs.where(~queries.held_out()),
                                             queries.tokenizer_file("piece_bpe_32k.model"))
    judged = language_id.identify_languages(docs.select(F.struct("*").alias("page"), "text"), model, id_col="page")
    return judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
                        ).select("page.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that a site prints on many of its pages."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are one document and stay together. A document without an id is in no group and stays.
    """
    copies = jaccard_join.jaccard_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(written(copies, "copies"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item. One without an id can't be named as a finding and stays."""
    leaks = decontaminate.benchmark_leaks(docs, queries.table(spark, folder, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left: doc_id, tokens and the byte offset at which each one ends."""
    return byte_bpe.encode_texts(docs, queries.bpe_file())


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_site_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents, each one's result written before the next begins."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
