"""Mix sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The cells' token
weights are raked: scaled in turn so that each dimension's totals meet its
targets, until all do.  A document is then sampled with a probability in
proportion to its cell's weight for each token.  A budget of tokens sets the
scale; cells too rare for their weight are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NONE = "(none)"


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(dimension, share): shares of the tokens to a power, which below 1
    lifts what is rare and lowers what is common."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    raised = F.pow(F.col("tokens").cast("double"), F.lit(power))
    return sums.select(dimension, (raised / F.sum(raised).over(Window.partitionBy(F.lit(0)))).alias("share"))


def given_shares(cells: DataFrame, dimension: str, weights: DataFrame) -> DataFrame:
    """(dimension, share): ``weights`` (value, weight) as shares among the values that have tokens.

    A NULL value stands for documents without one.  Values that ``weights``
    leaves out get nothing.
    """
    named = weights.select(F.coalesce(F.col("value").cast("string"), F.lit(NONE)).alias(dimension), F.col("weight").cast("double").alias("weight"))
    present = named.filter("weight > 0").join(cells.filter("tokens > 0").select(dimension).distinct(), dimension, "left_semi")
    return present.select(dimension, (F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, most_sweeps: int = 60, sweeps_at_once: int = 4) -> DataFrame:
    """``cells`` with ``weight``: tokens scaled so that every dimension's
    weights come to its targets' shares.

    A cell whose value has no target gets weight 0.  Where targets contradict
    each other or the cells, the last sweep counts.
    """
    total = Window.partitionBy(F.lit(0))
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for dimension, shares in targets.items():
        state = state.join(shares.select(dimension, F.col("share").alias(f"share_{dimension}")), dimension, "left").fillna(0.0, [f"share_{dimension}"])
    state = state.withColumn("weight", F.col("weight") / F.sum("weight").over(total))
    for _ in range(0, most_sweeps, sweeps_at_once):
        for _ in range(sweeps_at_once):
            for dimension in targets:
                now = F.sum("weight").over(Window.partitionBy(dimension))
                state = state.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"share_{dimension}") / now).otherwise(0.0))
        state = cut_lineage(state.coalesce(1))
        gaps = [
            state.groupBy(dimension).agg(F.abs(F.sum("weight") - F.first(f"share_{dimension}")).alias("gap")).agg(F.max("gap").alias("gap"))
            for dimension in targets
        ]
        gap = gaps[0]
        for more in gaps[1:]:
            gap = gap.unionByName(more)
        if (gap.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return state.select(*cells.columns, "weight")


def probabilities(weights: DataFrame, budget: float | None) -> DataFrame:
    """``weights`` with ``probability``: min(1, scale * weight / tokens), where
    the scale makes the expected tokens the share ``budget`` of all.

    Without a budget the scale is the largest that keeps every cell to its weight.
    """
    rate = F.col("weight") / F.col("tokens")
    whole = Window.partitionBy(F.lit(0))
    if budget is None:
        return weights.withColumn("probability", F.coalesce(F.try_divide(rate, F.max(rate).over(whole)), F.lit(0.0)))
    rarest = whole.orderBy(rate.desc()).rowsBetween(Window.unboundedPreceding, -1)
    rest = whole.orderBy(rate.desc()).rowsBetween(0, Window.unboundedFollowing)
    # the scale if exactly the cells before this one are taken whole; the largest is the one that holds
    scale = F.try_divide(budget * F.sum("tokens").over(whole) - F.coalesce(F.sum("tokens").over(rarest), F.lit(0)), F.sum("weight").over(rest))
    return weights.withColumn("scale", scale).withColumn("probability", F.least(F.lit(1.0), F.max("scale").over(whole) * rate)).drop("scale")


def mix_sources(docs: DataFrame, topic: Column, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
                power: float = 0.9, budget: float | None = 0.8, seed: int = 11, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """``docs`` with topic, n_tokens, probability and sampled.

    ``targets`` gives the wanted token weights as (value, weight) for any of
    "source", "lang" and "topic"; a value it leaves out is not sampled.  The
    others' targets are their token shares, tempered by ``power``.
    The sample's expected tokens are the share ``budget`` of all.  No document
    is repeated: a cell with fewer tokens than its target is taken whole and
    the others fill the budget in proportion to their targets.  With a budget
    of None the sample is the largest that meets the targets exactly.
    The draw is a hash of the id, the same on every run.  A null source,
    language or topic is a value of its own; a text without words costs
    nothing and is sampled.  Columns of ``docs`` named like the new ones are
    replaced.  An empty table stays empty.
    """
    cell = ["mix_source", "mix_lang", "mix_topic"]
    named = [F.coalesce(x.cast("string"), F.lit(NONE)) for x in (F.col(source), F.col(lang), topic)]
    n_tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    columns = [x for x in docs.columns if x not in ("topic", "n_tokens", "probability", "sampled")]
    rows = docs.select(*columns, n_tokens.alias("n_tokens"), *(x.alias(name) for x, name in zip(named, cell)))
    cells = cut_lineage(rows.groupBy(*cell).agg(F.sum("n_tokens").alias("tokens")))
    wanted = {f"mix_{name}": weights for name, weights in (targets or {}).items()}
    if not wanted.keys() <= set(cell):
        raise ValueError(f"targets are for source, lang and topic, not {sorted(targets)}")
    shares = {x: given_shares(cells, x, wanted[x]) if x in wanted else tempered(cells, x, power) for x in cell}
    weights = rake(cells.filter("tokens > 0"), shares)
    rates = probabilities(weights, budget).select(*cell, "probability")
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        rows.join(cut_lineage(rates), cell, "left")
        .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
        .select(*columns, F.col("mix_topic").alias("topic"), "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))
    )
