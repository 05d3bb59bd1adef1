"""The operators applied to the stored tables ``documents``, ``benchmark`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe, decontaminate, jaccard_join, language_id, licenses, line_dedup, pii, quality_rules, substring_dedup,
    url_filter, warc,
)
from tillroll.session import new_run_dir


#: Hosts and paths to keep and to leave out.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A published vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_file() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which no language model learns."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures, and whether it is kept."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then read these back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to", "target_uri", "error")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: the number of tokens, and digests of the ids and of the decoded bytes."""
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"), bpe_file())
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return byte_bpe.decode_tokens(encoded, bpe_file()).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice found in a document."""
    return licenses.license_notices(table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model that has not seen the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    return identified(docs, model)


def identified(docs: DataFrame, model: language_id.PieceModel) -> DataFrame:
    return language_id.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                                              "score")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of earlier ones, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their sites' boilerplate lines."""
    return line_dedup.drop_boilerplate_lines(table(spark, folder, "documents")).withColumn("n_chars", F.length("text"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest for the fixed formats, and all spans."""
    return pii.personal_data(table(spark, folder, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the group of near copies it belongs to."""
    return jaccard_join.jaccard_groups(table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page is allowed or blocked by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)
