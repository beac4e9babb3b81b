"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that its predecessor
kept and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import drop_contaminated
from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.ngram_join import drop_similar
from ledgerline.llm.quality import drop_rejected
from ledgerline.llm.text import keep
from ledgerline.sources.tables import read_raw


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return drop_rejected(docs, read_raw(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that contain passages of benchmark items."""
    return drop_contaminated(docs, read_raw(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mix_documents(docs)


STAGES = [
    ("quality_classifier", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("benchmark_decontamination", without_benchmarks),
    ("source_mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``; each result is written and read again."""
    docs = read_raw(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
