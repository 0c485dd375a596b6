"""Language identification by multinomial naive Bayes over hashed n-grams.

Spark counts the hashed character pairs and triples of each language; the
matrix of log-probabilities has ``BUCKETS`` rows for each language and is sent
to every task, which scores whole batches with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrays import characters, mix, text_bytes, whole_windows

BUCKETS = 1 << 16
ROWS = 250
MOST_LANGUAGES = 500
UNKNOWN = "und"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each pair and triple of characters, and its row."""
    points, bounds = characters(*text_bytes(texts))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    buckets, rows = [], []
    for width in (2, 3):
        fits = whole_windows(bounds, width)
        grams = np.full(len(fits), width, np.uint64)
        for k in range(width):
            grams = grams << np.uint64(16) | points[k : k + len(fits)]
        buckets.append((mix(grams[fits]) >> np.uint64(48)).astype(np.int32))
        rows.append(row[: len(fits)][fits])
    return np.concatenate(buckets), np.concatenate(rows)


def count_features(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all of ``labelled`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                for lang in pc.unique(rows["lang"]):
                    buckets, _ = _features(rows.filter(pc.equal(rows["lang"], lang))["text"])
                    total = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            # a language without n-grams still counts as one, by its first bucket
            seen = seen if len(seen) else np.zeros(1, np.int64)
            yield pa.record_batch({"lang": [lang] * len(seen), "bucket": seen.astype(np.int32), "n": total[seen]})

    return labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities, a column for each.

    Languages are equally likely beforehand.  The matrix is small by its
    shape; more than ``MOST_LANGUAGES`` labels are refused as not languages.
    """
    counts = count_features(labelled.filter("lang is not null"))
    names = sorted(x.lang for x in labelled.filter("lang is not null").select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"over {MOST_LANGUAGES} different labels: this column does not hold languages")
    table = counts.toArrow()
    matrix = np.full((BUCKETS, len(names)), 0.5)
    number = {x: i for i, x in enumerate(names)}
    columns = np.array([number[x] for x in table["lang"].to_pylist()], np.int64)
    matrix[np.asarray(table["bucket"]), columns] += np.asarray(table["n"])
    return names, np.log(matrix / matrix.sum(axis=0))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each text.

    ``score`` is its posterior probability.  A null text, one without a
    letter, and any text when nothing was learned is ``und`` with score 0.
    Ties go to the first name.  Repeated rows are judged alike.
    """
    names, matrix = model
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.ascontiguousarray(shared.value.T)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                buckets, row = _features(part["text"])
                sums = np.array([np.bincount(row, x[buckets], part.num_rows) for x in columns]).reshape(len(names), part.num_rows).astype(np.float64)
                known = np.asarray(part["lettered"]) & bool(names)
                best = sums.argmax(axis=0) if names else np.zeros(part.num_rows, int)
                weight = np.exp(sums - sums.max(axis=0, initial=-np.inf)).sum(axis=0)
                yield pa.record_batch({
                    "doc_id": part["doc_id"],
                    "lang_pred": [names[b] if k else UNKNOWN for b, k in zip(best, known)],
                    "score": np.where(known, 1 / np.maximum(weight, 1), 0.0),
                })

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
