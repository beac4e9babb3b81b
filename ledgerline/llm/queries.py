"""The operators applied to whole input tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import (decontaminate, exact_dedup, html_text, language_model, licenses, manifest, mixing,
                            ngram_join, quality, substring_dedup, token_alignment, url_filter, warc)
from ledgerline.sources.tables import read_raw

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    found = exact_dedup.find_copies(read_raw(spark, folder, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sizes(read_raw(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item."""
    return decontaminate.contamination(read_raw(spark, folder, "documents"), read_raw(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_raw(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(read_raw(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL: by rule, else block hosts without any https page."""
    insecure = ~F.bool_or(F.lower(F.col("url")).startswith("https://"))
    return url_filter.judge_urls(read_raw(spark, folder, "pages"), URL_RULES, insecure)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similarity_groups(read_raw(spark, folder, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_documents(read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return substring_dedup.remove_repeats(read_raw(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(read_raw(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common their links are in the corpus."""
    return token_alignment.align_tokenizers(read_raw(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model that a seventh of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read_raw(spark, folder, "documents"), held_out)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check copies of all documents against the manifest; half of the copies have lost their line ends."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.verify_documents(read_raw(spark, folder, "documents"), {"text": text})
