"""Spelling variants: words at one edit, found by composing automata.

The words that begin in one state, that is share their first half or their
last, form a partition: an edit leaves one half alone, so any two near words
meet in some partition.  A partition's words become the minimal acceptor of
that set.  Composed with a transducer that makes exactly one edit and with the
acceptor again, it accepts the pairs of near words: both copies walk the same
path until the edit, then whatever both states still accept.

A partition with too many words is halved again, on what its words do not yet
share.  In the end two letters are left to differ, so a partition outgrows its
limit only by the pairs that the alphabet has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import cut_lineage

MOST = 5000

State = tuple[bool, dict[str, int]]


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters, with A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), 0)


def acceptor(words: list[str]) -> list[State]:
    """The minimal automaton of sorted, distinct words: (final, arcs) of each state, the initial one last."""
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            state = known.setdefault((final[0], *arcs.items()), len(states))
            if state == len(states):
                states.append((final[0], arcs))
            if path:
                path[-1][1][last[len(path) - 1]] = state

    for word in words:
        settle(len(commonprefix([last, word])) + 1)
        path += [([False], {}) for _ in range(len(word) - len(path) + 1)]
        path[-1][0][0] = True
        last = word
    settle(1)
    final, arcs = path.pop()
    states.append((final[0], arcs))
    return states


def both_accept(states: list[State], a: int, b: int, barred: str = "") -> Iterator[str]:
    """The endings that two states share, but those that begin with ``barred``."""
    stack = [(a, b, "")]
    while stack:
        a, b, ending = stack.pop()
        if states[a][0] and states[b][0]:
            yield ending
        arcs, other = states[a][1], states[b][1]
        stack += [(arcs[x], other[x], ending + x) for x in arcs.keys() & other.keys() if ending or x != barred]


def edits(states: list[State], at: int) -> list[tuple[str, str]]:
    """Endings accepted from one state that differ by an edit of their first letter.

    A letter inserted into a run of its like counts as the run's last one, so
    each pair is found once.
    """
    arcs = states[at][1]
    replaced = [(x + z, y + z) for x, y in combinations(arcs, 2) for z in both_accept(states, arcs[x], arcs[y])]
    return replaced + [(x + z, z) for x in arcs for z in both_accept(states, arcs[x], at, x)]


def near_pairs(words: list[str]) -> list[tuple[str, str]]:
    """All pairs of the sorted, distinct words that are one edit apart."""
    states = acceptor(words)
    known: dict[int, list[tuple[str, str]]] = {}
    found, path, stack = [], [], [(0, "", len(states) - 1)]
    while stack:
        depth, letter, at = stack.pop()
        path[max(0, depth - 1) :] = letter
        if at not in known:
            known[at] = edits(states, at)
        if known[at]:
            start = "".join(path)
            found += [(start + x, start + y) for x, y in known[at]]
        stack += [(depth + 1, x, y) for x, y in states[at][1].items()]
    return found


def _halved(rows: DataFrame) -> DataFrame:
    """Each word under the halves of its letters from ``skip`` on, ``rest`` in number.

    The shorter of two near words has ``rest`` letters there or one less.
    """
    sides = [
        F.struct(least.alias("least"), F.lit(side).alias("side")) for least in (F.col("rest"), F.col("rest") - 1) for side in (0, 1)
    ]
    each = rows.select("part", "word", "skip", "rest", F.explode(F.array(*sides)).alias("x")).select("*", "x.*").filter("least >= 0")
    front = F.floor(F.col("least") / 2).cast("int")
    back = F.col("least") - front
    first = F.col("side") == 0
    half = F.when(first, F.substring("word", F.col("skip") + 1, front)).otherwise(F.substring("word", F.col("skip") + F.col("rest") - back + 1, back))
    return each.select(
        F.xxhash64("part", "least", "side", half).alias("part"), "word",
        F.when(first, F.col("skip") + front).otherwise(F.col("skip")).alias("skip"), (F.col("rest") - F.when(first, front).otherwise(back)).alias("rest"),
    )


def near_words(words: DataFrame, most: int = MOST) -> DataFrame:
    """(a, b): all pairs of the distinct ``word`` values that are one edit apart, each once."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            found = []
            for part, word in zip(batch["part"].to_pylist(), batch["word"].to_pylist()):
                if part != now:
                    found += near_pairs(held)
                    now, held = part, []
                if not held or held[-1] != word:
                    held.append(word)
            yield _pairs(found)
        yield _pairs(near_pairs(held))

    rows = words.select(F.lit(0).cast("long").alias("part"), "word", F.lit(0).alias("skip"), F.length("word").alias("rest"))
    ready = None
    while True:
        rows = cut_lineage(_halved(rows))
        sizes = rows.groupBy("part").agg(F.count("*").alias("n"), F.max("rest").alias("longest")).filter("n > 1")
        rows = cut_lineage(rows.join(sizes, "part"))
        large = (F.col("n") > most) & (F.col("longest") > 2)
        done = rows.filter(~large).select("part", "word")
        ready = done if ready is None else ready.unionByName(done)
        rows = rows.filter(large).select("part", "word", "skip", "rest")
        if rows.isEmpty():
            break
    found = ready.repartition("part").sortWithinPartitions("part", "word").mapInArrow(compose, "a string, b string")
    return found.distinct()


def _pairs(found: list[tuple[str, str]]) -> pa.RecordBatch:
    ordered = [(min(x), max(x)) for x in found]
    return pa.record_batch({"a": pa.array([x for x, _ in ordered], pa.string()), "b": pa.array([x for _, x in ordered], pa.string())})


def spelling_variants(words: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5, most: int = MOST) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of a table with one ``word`` for each occurrence.

    Words of at least ``letters`` code points that occur ``least`` times count.
    The near words of one differ from it by one inserted, deleted or replaced
    code point.  Its form is the most frequent of them (ties: the smallest), if
    ``ratio`` times as frequent as the word; its root is the last form that
    forms lead to, or the word itself.  Null and empty words are left out, and
    an empty table gives no rows; other columns are ignored.
    """
    counts = words.select(F.col("word").cast("string").alias("word")).filter(F.length("word") >= max(letters, 1))
    counts = cut_lineage(counts.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least))
    pairs = cut_lineage(near_words(counts, most))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("near")), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near")).alias("less"), "b")).alias("best")
    )
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.b").alias("word"), (-F.col("best.less")).alias("n")))
    formed = counts.join(near, "word", "left").withColumn("form", form)
    rows = cut_lineage(formed.select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n")))
    # every form is more frequent than its word, so jumps double until all end
    jumps = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = cut_lineage(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if jumps.filter("moved").isEmpty():
            break
        jumps = jumps.drop("moved")
    return rows.join(jumps.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
