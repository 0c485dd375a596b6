"""The documents table turned into training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one
before it kept.  ``run`` stores every stage's result in the shared folder and
reads it back for the next, so a lost executor costs one stage at most.

Verdicts belong to rows, not ids: a stage numbers its rows and removes those
that its operator rejects.  So a row without an id, or with one that another
text has too, is judged like any other.  Exact dedup leaves one row of those
that repeat.  Of equal or similar texts the one with the smallest id stays, and
one without an id only where none has one.  A null text counts as empty.
Columns keep their names and values, whatever they are called, and an empty
table passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import byte_pair_tokens, exact_duplicates, quality_rules, queries, simhash_duplicates, source_mixing
from tickwise.session import cut_lineage, remove_folder, shared_root, temporary_tables


# Texts pass between Spark and Python in batches of this size, for which both
# hold buffers: at Spark's own 64 MB they take up much of an executor.
BATCH_BYTES = "4m"

# Less text at once than the operators take by themselves: the executors still
# hold memory from the stages before.
BLOCK_BYTES = 3 << 20


def _small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size, which then holds for the stage's result too."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, stored so that it stays the same, and its column's name."""
    _small_batches(docs.sparkSession)
    number = "row"
    while number.lower() in (x.lower() for x in docs.columns):
        number += "_"
    return cut_lineage(docs.withColumn(number, F.monotonically_increasing_id())), number


def _without(rows: DataFrame, number: str, rejected: DataFrame) -> DataFrame:
    """``rows`` but those whose number is in ``rejected`` (number).

    The numbers are stored first: the planner then knows their size, and only
    if they are too many to broadcast does it move the texts.
    """
    return rows.join(cut_lineage(rejected.select(F.col("number").alias(number))), number, "left_anti").drop(number)


def _all_but_first(rows: DataFrame, number: str, groups: DataFrame, group: str) -> DataFrame:
    """(number) of the rows in ``groups`` (doc_id, ``group``) but each group's first; a group's doc_id are row numbers."""
    ids = rows.select(F.col(number).alias("number"), F.col("doc_id").alias("id"))
    members = cut_lineage(groups.select(F.col("doc_id").alias("number"), F.col(group).alias("group")).join(ids, "number"))
    first = members.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("missing"), "id", "number"))["number"].alias("number"))
    return members.select("number").join(first.select("number"), "number", "left_anti")


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows, number = _numbered(docs)
    verdicts = quality_rules.quality_verdicts(rows, doc_id=number, block_bytes=BLOCK_BYTES)
    return _without(rows, number, verdicts.filter("not kept").select(F.col("doc_id").alias("number")))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    rows, number = _numbered(docs)
    groups = exact_duplicates.exact_duplicates(rows, doc_id=number)
    return _without(rows, number, _all_but_first(rows, number, groups.filter("group_size > 1"), "keep_id"))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows, number = _numbered(docs)
    groups = simhash_duplicates.near_duplicates(rows, doc_id=number, shingle=4, distance=4)
    return _without(rows, number, _all_but_first(rows, number, groups, "component_id"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sample whose sources, languages and topics have their target weights."""
    columns = [F.col(f"`{x}`") for x in docs.columns]
    # the draw depends on all a row holds, so rows without an id have draws of their own
    draw = F.xxhash64(*(x for column in columns for x in (column, F.isnull(column))))
    rows = docs.select(draw.alias("draw"), "text", "source", "lang", F.struct(*columns).alias("row"))
    return source_mixing.mix_sources(rows, queries.topic(F.col("text")), doc_id="draw").filter("sampled").select("row.*")


def tokens_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    _small_batches(spark)
    table = queries.ranks()
    tokens = byte_pair_tokens.decode(byte_pair_tokens.encode(docs, table, block_bytes=BLOCK_BYTES), table)
    return tokens.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", quality_rules_stage),
    ("exact dedup", exact_dedup_stage),
    ("SimHash near-dedup", near_dedup_stage),
    ("mixing sources to target weights", mixing_stage),
    ("byte-level BPE encoding and decoding", tokens_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of ``sf_dir`` to tokens; only the last stage's table stays stored."""
    docs, stored = queries.documents(spark, sf_dir), None
    folder = f"{shared_root(spark)}/tickwise/corpus_pipeline/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        if stored:
            remove_folder(spark, stored)
        stored = f"{folder}/{i}"
        docs = spark.read.parquet(stored)
    return docs
