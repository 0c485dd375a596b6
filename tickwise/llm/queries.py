"""The operators applied to whole landed tables.

Each function takes ``(spark, base_dir)`` and returns one row for each
document, with texts and spans reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    byte_pair_tokens,
    exact_duplicates,
    language_id,
    quality_rules,
    repeated_passages,
    secret_scans,
    shared_strings,
    simhash_duplicates,
    source_mixing,
    vector_search,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def topic(text: Column) -> Column:
    """A rough kind of content, from marks that texts of that kind hold."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.rlike("(?i)licen[sc]e|copyright"), "legal")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def ranks(folder: str | None = None) -> bytes:
    """The tokenizer's ranks, from ``folder`` or that in TOKENIZER_DIR."""
    return byte_pair_tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics, perplexity and verdict of every document."""
    return quality_rules.quality_verdicts(documents(spark, base_dir))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's sampling probability and whether the mix takes it."""
    mixed = source_mixing.mix_sources(documents(spark, base_dir), topic(F.col("text")))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    rows = simhash_duplicates.near_duplicates(documents(spark, base_dir), shingle=4, distance=4)
    return rows.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copy that stays, for every document."""
    return exact_duplicates.exact_duplicates(documents(spark, base_dir))


def strip_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed as repeated, and a digest of what each document keeps."""
    rows = repeated_passages.without_repeats(documents(spark, base_dir), window=20)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def strip_shared_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and spans removed as shared, and a digest of what each document keeps."""
    rows = shared_strings.without_shared_strings(documents(spark, base_dir), length=400)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    rows = secret_scans.scan_secrets(documents(spark, base_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("forms", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("forms", "random"))
    return rows.select("doc_id", *map(number, secret_scans.FORMS), F.sha2(listed(F.col("forms")), 256).alias("base_sha256"), listed(every).alias("spans"))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, digests of its ids and of their decoding."""
    table = ranks()
    tokens = byte_pair_tokens.decode(byte_pair_tokens.encode(documents(spark, base_dir), table), table)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(docs.filter(~held_out).select("lang", "text"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return vector_search.top_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024.0)
