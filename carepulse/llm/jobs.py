"""Corpus jobs by name: each applies an operator to a whole table of a corpus folder."""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import byte_bpe, embedding_dedup, host_quality, language_model, packing, passages, phrases, pieces, simhash, toxicity, url_filter
from carepulse.llm import personal_data as personal_data_spans

# The longest rule that fits a page decides.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def vocabulary(name: str) -> str:
    """A file in the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Each document's log10 probability under a model of six sevenths of the corpus."""
    docs = read(spark, source, "documents")
    return language_model.score_documents(docs.withColumn("held_out", language_model.held_out(F.col("doc_id"))))


def simhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in up to three bits."""
    found = simhash.near_duplicates(read(spark, source, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which pages may be used, by address rules."""
    return url_filter.judge_urls(read(spark, source, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each part of each document goes in training sequences, with a checksum of its ids."""

    def checksums(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
        return pa.array([zlib.crc32(ids[a : a + n]) for a, n in zip(start.tolist(), length.tolist(), strict=True)], pa.int64())

    found = packing.pack_documents(read(spark, source, "documents"), vocabulary("byte_bpe_50k.json"), content=checksums, content_type="ids_crc32 long")
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measures of each document's text, and whether it and its host are good enough to keep."""
    judged = host_quality.judge_documents(read(spark, source, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate")


ENCODING_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _digests(doc_id: pa.Array, ids: np.ndarray, at: np.ndarray, text: np.ndarray, text_at: np.ndarray) -> pa.RecordBatch:
    def each(data: np.ndarray, offsets: np.ndarray) -> list[str]:
        return [hashlib.sha256(data[a:b]).hexdigest() for a, b in pairwise(offsets.tolist())]

    return pa.record_batch({"doc_id": doc_id, "n_tokens": np.diff(at), "ids_sha256": each(ids, at), "decoded_sha256": each(text, text_at)})


def piece_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    return pieces.encode_documents(read(spark, source, "documents"), vocabulary("piece_bpe_32k.model"), _digests, ENCODING_DIGESTS)


def byte_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's byte-level ids and of the bytes that they decode to."""
    return byte_bpe.encode_documents(read(spark, source, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"), _digests, ENCODING_DIGESTS)


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Each language's best phrases of two to four words."""
    return phrases.collocations(read(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read(spark, source, "documents"))


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95."""
    return embedding_dedup.near_duplicates(read(spark, source, "embeddings"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Places of e-mail and IP addresses, cards and phone numbers in each document."""
    found = personal_data_spans.find_personal_data(read(spark, source, "documents"))
    counts = [F.expr(f"cast(size(filter(base_spans, x -> x.kind = {i})) as long)").alias(f"n_{kind}") for i, kind in enumerate(personal_data_spans.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data_spans.as_text("base_spans"), 256).alias("base_sha256"), personal_data_spans.as_text("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    out = toxicity.held_out(F.col("doc_id"))
    found = toxicity.score_documents(read(spark, source, "documents"), read(spark, source, "labels").where(~out))
    return found.select("doc_id", out.alias("held_out"), "score", "predicted")
