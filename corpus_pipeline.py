"""Prepares a document corpus for training: each stage works on what the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import host_quality, packing, passages, personal_data, simhash
from carepulse.llm.jobs import read, vocabulary
from carepulse.operators.joins import bounded_broadcast
from carepulse.sources.tables import stored


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars again counts the characters of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that are good enough by themselves and by their host."""
    return host_quality.good_documents(docs)


def simhash_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group: the one with the smallest id.  Rows without id stay, and rows
    that repeat an id stay or go together."""
    others = simhash.near_duplicates(docs, shingle=3, distance=3).where("doc_id != component_id")
    others = stored(others.select("doc_id").distinct(), "near-duplicates")
    return docs.join(bounded_broadcast(others), "doc_id", "left_anti").select(docs.columns)


def substring_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without the passages that one with a smaller id has as well."""
    return _measured(passages.without_passages(docs, stored(passages.shared_passages(docs), "passages")))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with tags in place of personal data."""
    return _measured(personal_data.redact(personal_data.find_personal_data(docs)))


def sequence_packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The ids of all documents, dealt out to training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("simhash near-duplicates", simhash_near_duplicates),
    ("substring duplicates", substring_duplicates),
    ("personal data", personal_data_redaction),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of a corpus folder; each result is stored before the next."""
    docs = read(spark, source, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source), "pipeline")
    return docs
