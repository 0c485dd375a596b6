"""Every stage on rows that repeat, have no id, or share one."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def rows(spark):
    a, b, c, d = (" ".join(words(i, 150)) for i in range(4))
    found = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (5, c), (5, d)]
    return spark.createDataFrame(found, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")}).cache()


def ids(rows):
    return sorted((x.doc_id or 0 for x in rows.select("doc_id").collect()))


def test_quality_rules_judge_rows_without_ids(spark, rows):
    assert ids(corpus_pipeline.quality_rules_stage(spark, rows, "")) == [0, 0, 0, 3, 3, 5, 5, 7]


def test_one_row_of_each_text_goes_on_to_the_tokens(spark, rows):
    exact = corpus_pipeline.exact_dedup_stage(spark, rows, "").cache()
    assert ids(exact) == [0, 3, 5, 5] and exact.select("text").distinct().count() == 4
    near = corpus_pipeline.near_dedup_stage(spark, exact, "").cache()
    assert ids(near) == [0, 3, 5, 5]
    assert set(ids(corpus_pipeline.mixing_stage(spark, near, ""))) <= {0, 3, 5}
    assert ids(corpus_pipeline.tokens_stage(spark, near, "")) == [0, 3, 5, 5]


def test_near_copies_leave_the_smallest_id(spark, rows):
    text = " ".join(words(9, 3000))
    near = spark.createDataFrame([(None, text), (4, text + " more"), (2, text + " again")], "doc_id long, text string")
    assert ids(corpus_pipeline.near_dedup_stage(spark, near, "")) == [2]


def test_columns_keep_their_names_and_values(spark, rows):
    """Also those called like a column that a stage works with."""
    named = rows.withColumns({x: F.lit(f"{x} ") for x in ("row", "ROW_", "number", "topic", "n_tokens", "mix_lang", "sampled", "draw", "kept")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, named, "")
        assert found.columns == named.columns, name
        assert {x["row"] + x["topic"] + x["mix_lang"] + x["draw"] for x in found.collect()} <= {"row topic mix_lang draw "}


def test_empty_tables_and_null_texts_pass_through(spark, rows):
    none = rows.withColumn("text", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), "").isEmpty(), name
    assert ids(corpus_pipeline.exact_dedup_stage(spark, none, "")) == ids(corpus_pipeline.near_dedup_stage(spark, none, "")) == [3]
    assert corpus_pipeline.quality_rules_stage(spark, none, "").isEmpty()


def test_only_the_tokens_stay_stored(spark, rows, scratch, tmp_path):
    prose = rows.withColumn("n_chars", F.length("text"))
    prose.write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < tokens.count() <= 4
    left = {x.relative_to(scratch).parts[:2] for x in Path(scratch).rglob("*.parquet")}
    assert left == {("tickwise", "corpus_pipeline")} and len(list(Path(scratch).glob("tickwise/corpus_pipeline/*/*"))) == 1
