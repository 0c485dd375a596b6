"""Quality rules: text statistics and language-specific perplexity bands.

The language model is a modified Kneser-Ney model of ``ORDER`` characters for
each language.  Spark counts the n-grams of all documents and derives every
order's discounts, continuation counts and interpolated probabilities with
joins and windows.  The finished model is stored as sorted hash arrays, one
for each shard of the hash space.  Documents look their n-grams up there block
by block, so no task and no driver ever holds the whole model, however large
the corpus makes it.

A document is rejected when its perplexity for each character lies outside its
language's band around the median.  Log-perplexity is a mean over a text, so
short texts scatter more, by one over the square root of their length, and the
band widens with them.  Outside lie garbled, repetitive and symbol-ridden texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm import blocks as B
from tickwise.llm.arrays import WHITESPACE, characters, covered, distinct, mix, one_of_each, pack, rolling, row_slices, runs, span_hashes, text_bytes, unpack, whole_windows, word_spans
from tickwise.session import cut_lineage

ORDER = 4
BITS = 16
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
# white space, and all but the first byte of a character
NO_WORD_CHARACTER = WHITESPACE.copy()
NO_WORD_CHARACTER[0x80:0xC0] = True
BLOCK_BYTES = 6 << 20


def _joined(points: np.ndarray, places: int) -> np.ndarray:
    """The n-grams that begin at each of the first ``places`` characters."""
    grams = points[:places].copy()
    for k in range(1, ORDER):
        grams <<= np.uint64(BITS)
        grams |= points[k : k + places]
    return grams


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram at each place where one fits, and each row's first among them."""
    points, bounds = characters(data, offsets)
    fits = whole_windows(bounds, ORDER)
    return _joined(points, len(fits))[fits], np.concatenate([[0], np.cumsum(fits)])[np.minimum(bounds, len(fits))]


def _keys(grams: np.ndarray, bounds: np.ndarray, languages: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Hash of each n-gram with its row's language."""
    data, offsets = text_bytes(languages)
    seeds = span_hashes(data, offsets[:-1], offsets[1:])
    return mix(grams ^ np.repeat(seeds, np.diff(bounds)))


def _slices(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """A few rows at a time, with their n-grams' hashes and each row's first."""
    for part in row_slices(text_bytes(rows["text"])[1]):
        some = rows.slice(part.start, part.stop - part.start)
        grams, bounds = _grams(*text_bytes(some["text"]))
        yield some, _keys(grams, bounds, some["lang"]), bounds


def _distinct(rows: pa.Table) -> np.ndarray:
    return distinct(np.concatenate([np.zeros(0, np.uint64), *(distinct(keys) for _, keys, _ in _slices(rows))]))


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): after how many different characters, or the start of a
    text, each language holds each n-gram.  Copies of a text add nothing."""

    def different(grams: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = one_of_each(mix(grams) ^ before)
        return grams[some], before[some]

    def preceded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points, bounds = characters(data, offsets)
        before = np.concatenate([np.zeros(1, np.uint64), points])[:-1]
        before[bounds[:-1][bounds[:-1] < len(before)]] = 0
        fits = whole_windows(bounds, ORDER)
        return different(_joined(points, len(fits))[fits], before[: len(fits)][fits])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                data, offsets = text_bytes(batch.filter(pc.equal(batch["lang"], lang))["text"])
                parts = []
                for x in row_slices(offsets):
                    at = offsets[x.start : x.stop + 1]
                    parts.append(preceded(data[at[0] : at[-1]], at - at[0]))
                grams, before = different(*(np.concatenate(x) for x in zip(*parts)))
                yield pa.record_batch({"lang": pa.repeat(lang, len(grams)).cast(pa.string()), "gram": grams.view(np.int64), "before": before.astype(np.int32)})

    return docs.mapInArrow(count, "lang string, gram long, before int").groupBy("lang", "gram").agg(F.count_distinct("before").alias("n"))


def _low(gram: Column, characters: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << BITS * characters) - 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(lang, gram, logp): log-probability of each n-gram's last character
    after the others, by interpolated modified Kneser-Ney smoothing.

    Orders below the highest count the different characters seen before an
    n-gram.  Each order has its own three discounts, from how many n-grams
    occur once to four times; where those are missing, a half.
    """
    orders = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        orders[k] = orders[k + 1].groupBy("lang", _low(F.col("gram"), k).alias("gram")).agg(F.count("*").alias("n"))
    lower = None
    for k in range(1, ORDER + 1):
        seen = [F.sum((F.col("n") == i).cast("long")).alias(f"n{i}") for i in range(1, 5)]
        ratio = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        discount = [
            F.coalesce(F.greatest(F.lit(0.0), F.try_divide((i + 1) * ratio * F.col(f"n{i + 1}"), F.col(f"n{i}")) * -1 + i), F.lit(0.5))
            for i in (1, 2, 3)
        ]
        discounts = orders[k].groupBy("lang").agg(*seen).select("lang", *(F.when(F.col("n1") + F.col("n2") > 0, d).otherwise(0.5).alias(f"d{i}") for i, d in enumerate(discount, 1)))
        context = Window.partitionBy("lang", F.shiftrightunsigned("gram", BITS)) if k > 1 else Window.partitionBy("lang")
        own = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = (
            orders[k]
            .join(discounts, "lang")
            .withColumn("total", F.sum("n").over(context))
            .withColumn("left", F.sum(own).over(context) / F.col("total"))
            .withColumn("p", (F.col("n") - own) / F.col("total"))
        )
        if k == 1:
            rows = rows.withColumn("below", 1 / F.count("*").over(context))
        else:
            rows = rows.withColumn("suffix", _low(F.col("gram"), k - 1)).join(lower, ["lang", "suffix"])
        p = F.col("p") + F.col("left") * F.col("below")
        lower = rows.select("lang", F.col("gram").alias("suffix"), p.alias("below"))
    return lower.select("lang", F.col("suffix").alias("gram"), F.log("below").alias("logp"))


def sorted_arrays(model: DataFrame, shards: int) -> DataFrame:
    """(shard, hashes, logps): the model as one pair of sorted arrays a shard."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.asarray(batch["gram"]).view(np.uint64)
            keys = _keys(grams, np.arange(len(grams) + 1), batch["lang"])
            shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            yield pa.record_batch({"shard": shard.astype(np.int32), "key": keys.view(np.int64), "logp": batch["logp"]})

    def arrays(key: tuple, rows: pa.Table) -> pa.Table:
        keys = np.asarray(rows["key"]).view(np.uint64)
        order = np.argsort(keys)
        logps = np.asarray(rows["logp"]).astype(np.float32)[order]
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "hashes": [pack(keys[order])], "logps": [logps.tobytes()]})

    return (
        model.mapInArrow(hashed, "shard int, key long, logp double")
        .groupBy("shard")
        .applyInArrow(arrays, "shard int, hashes binary, logps binary")
    )


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def text_statistics(texts: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    n_words = np.diff(bounds)
    row_seed = mix(np.arange(1, len(offsets), dtype=np.uint64))
    # lines that hold a word, as spans between line breaks and row ends
    breaks = np.flatnonzero(data == ord("\n"))
    line_starts = distinct(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == ord("\n"))
    words_before = np.searchsorted(starts, line_starts)
    worded = np.searchsorted(starts, line_ends) > words_before
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    lines = span_hashes(data, line_starts, line_ends) ^ row_seed[line_row]
    order, first, _ = runs(lines)
    again = np.ones(len(lines), bool)
    again[order[first]] = False
    # words in windows of eight that the text holds twice or more
    words = span_hashes(data, starts, ends)
    fits = np.flatnonzero(whole_windows(bounds, 8))
    row = np.repeat(np.arange(len(n_words)), n_words)
    _, first, of = runs(rolling(words, 8)[fits] ^ row_seed[row[fits]])
    twice = np.diff(np.append(first, len(fits))) > 1
    flags = np.zeros(len(words) + 1, bool)
    flags[fits] = twice[of]
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets) - _per_text(NO_WORD_CHARACTER[data], offsets),
        "n_symbols": _per_text(IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row[again], minlength=len(n_words)),
        "n_repeat_words": _per_row(covered(flags, 8, len(words)), bounds),
    }


def scored(docs: DataFrame, model: DataFrame, shards: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's statistics and log-probability of a character on average."""
    blocks = B.packed(docs, block_bytes)

    def ask(rows: pa.Table) -> pa.Table:
        keys = _distinct(rows)
        cuts = B.shard_bounds(keys, shards)
        return pa.table({"shard": pa.array(range(shards), pa.int32()), "keys": pa.array([pack(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def look_up(questions: pa.Table, model: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(unpack(x.as_py()) for x in model["hashes"])])
        logps = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x.as_py(), np.float32) for x in model["logps"])])
        out = [logps[np.searchsorted(hashes, unpack(x.as_py()))].tobytes() for x in questions["keys"]]
        return pa.table({"block": questions["block"], "shard": questions["shard"], "logps": pa.array(out, pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        logps = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in answers["logps"]]).astype(np.float64)
        known = _distinct(rows)
        return pa.concat_tables(judge(*part, known, logps) for part in _slices(rows))

    def judge(rows: pa.Table, keys: np.ndarray, bounds: np.ndarray, known: np.ndarray, logps: np.ndarray) -> pa.Table:
        statistics = text_statistics(rows["text"])
        n_words = statistics["n_words"]
        # each n-gram is looked up once, in sorted order: several times faster than at every place
        order, first, of = runs(keys)
        mean = _per_row(logps[np.searchsorted(known, keys[order[first]])][of], bounds) / np.maximum(np.diff(bounds), 1)
        unknown = (np.diff(bounds) == 0) | (n_words == 0)
        data, offsets = text_bytes(rows["text"])
        text_hash = span_hashes(data, offsets[:-1], offsets[1:])
        return pa.table({"doc_id": rows["doc_id"], "lang": rows["lang"]} | statistics | {"char_logp": pa.array(mean, mask=unknown), "text_hash": text_hash.view(np.int64)})

    questions = B.ask(blocks, ask, "block long, shard int, keys binary")
    answers = questions.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(look_up, "block long, shard int, logps binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return B.finish(
        blocks, answers, score,
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, char_logp double, text_hash long",
    )


def quality_verdicts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    least_words: int = 20, most_repeated: float = 0.3,
    reach: float = 3.5, apart: float = 0.02, least_scatter: float = 0.25, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row for each document: its statistics, perplexity, band and verdict.

    ``base_failed``: fewer than ``least_words`` words, or more than the share
    ``most_repeated`` of them in repeated windows of eight.  ``kept`` is false
    then, or if the log-perplexity is further from its language's median than
    ``reach`` times the scatter of texts with that many words.  The scatter
    combines ``apart``, by which texts of any length differ, with that of a
    single word over the square root of their number.  The latter and the
    median are fitted to the distinct texts that pass the base rules, so
    copies do not narrow the band; a word's scatter is at least
    ``least_scatter``.  A null text has no words; a null language is a language
    of its own; a text too short for an n-gram has no perplexity and only the
    base rules judge it.  Repeated rows are judged alike.  An empty table gives
    no rows.
    """
    docs = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), F.col(text).cast("string").alias("text")
    )
    shards = B.shards_for(docs)
    counts = cut_lineage(count_grams(docs))
    model = cut_lineage(sorted_arrays(kneser_ney(counts), shards))
    rows = cut_lineage(scored(docs, model, shards, block_bytes))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    distinct = rows.filter(~failed).groupBy("lang", "text_hash").agg(F.first("char_logp").alias("char_logp"), F.first("n_words").alias("n"))
    medians = distinct.groupBy("lang").agg(F.percentile_approx("char_logp", 0.5, 10_000).alias("median"))
    deviation = F.abs(F.col("char_logp") - F.col("median")) * F.sqrt("n")
    # the median deviation of a normal distribution is 1 / 1.4826 of its standard one
    scatter = F.greatest(1.4826 * F.percentile_approx(deviation, 0.5, 10_000), F.lit(least_scatter))
    bands = distinct.join(medians, "lang").groupBy("lang").agg(F.first("median").alias("median"), scatter.alias("scatter"))
    spread = reach * F.sqrt(apart**2 + F.pow("scatter", F.lit(2)) / F.greatest("n_words", F.lit(1)))
    within = F.coalesce(F.col("perplexity").between(F.col("least_perplexity"), F.col("most_perplexity")), F.lit(True))
    return (
        rows.join(bands, "lang", "left")
        .withColumn("perplexity", F.exp(-F.col("char_logp")))
        .withColumn("least_perplexity", F.exp(-F.col("median") - spread))
        .withColumn("most_perplexity", F.exp(spread - F.col("median")))
        .drop("char_logp", "text_hash", "median", "scatter")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
    )
