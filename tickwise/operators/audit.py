"""Audits of the landed history: restatements, copies, gaps and lateness.

Raw landed rows can hold one heavily re-fetched code with a large share of
all rows.  Every audit here therefore either aggregates before it shuffles
(partial aggregation combines copies in each task) or works on consolidated
rows, where a code has at most one row per calendar day.  Windows that order
a code's slices by landing time are split by landing hour first, so a busy
code's slices spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import file_code, normalise_code, slice_end, slice_start, utc_date
from tickwise.operators.consolidate import clean_rows, dealt_by_code, dealt_by_day, supplying_paths
from tickwise.operators.ingest import slice_manifest
from tickwise.operators.prepare import TRADING
from tickwise.schemas import QUOTE_MEASURES
from tickwise.session import cut_lineage

# Width of the landing-time buckets that split a busy code's slices.
MICROS_PER_HOUR = 3_600_000_000


def restated_quotes(quote_rows: DataFrame) -> DataFrame:
    """Code-days whose landed versions disagree, with the turnover spread.

    The few versions of a code and day are collected as sets: distinct counts
    would copy every row for each of them.
    """
    rows = clean_rows(quote_rows).filter(F.col("trade_date").isNotNull())
    # -0.0 and 0.0 are one value, but two in a set
    version = F.struct(*[F.col(c) if c == "trade_status" else (F.col(c) + 0.0).alias(c) for c in QUOTE_MEASURES])
    per_key = dealt_by_day(rows, quote_rows.count()).groupBy("code", "trade_date").agg(
        F.size(F.collect_set(version)).cast("long").alias("versions"),
        F.size(F.collect_set("source_path")).cast("long").alias("slices"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
    )
    return per_key.filter(F.col("versions") >= 2)


def duplicate_landings(quote_rows: DataFrame) -> DataFrame:
    """Slices with rows equal in every column, and how many extra copies.

    Rows are dealt out by slice first, which serves both groupings.
    """
    groups = quote_rows.repartition("source_path").groupBy(*quote_rows.columns).agg(F.count("*").alias("n"))
    return (
        groups.filter(F.col("n") >= 2)
        .groupBy("source_path")
        .agg(F.sum(F.col("n") - 1).alias("duplicated_rows"))
    )


def slice_code_mismatches(quote_rows: DataFrame) -> DataFrame:
    """Rows whose code differs, as a string, from the code in their file name."""
    rows = quote_rows.select(
        "source_path", "code", file_code("source_path").alias("file_code"), "trade_date"
    )
    return rows.filter(~F.col("code").eqNullSafe(F.col("file_code")))


def instrument_activity(consolidated: DataFrame) -> DataFrame:
    """Per code: first and last stored day with a status, and day counts."""
    status = F.col("trade_status")
    known_day = F.when(status.isNotNull(), F.col("trade_date"))
    return consolidated.groupBy("code").agg(
        F.min(known_day).alias("first_day"),
        F.max(known_day).alias("last_day"),
        F.count_if(status == TRADING).alias("trading_days"),
        F.count_if(status.isNotNull() & (status != TRADING)).alias("halted_days"),
        F.count_if(status.isNull()).alias("unlisted_days"),
    )


def market_calendar(days: DataFrame) -> DataFrame:
    """Every stored day with its position among market days.

    ``days`` has one row per stored (code, day) with ``trade_status``.
    Market days are days on which any code traded.  ``n_le`` counts market
    days up to and including the day, ``n_lt`` those strictly before it.
    The table has one row per calendar day, so its single ordered window
    stays small however much data there is.
    """
    per_day = days.groupBy("trade_date").agg(
        F.max(F.when(F.col("trade_status") == TRADING, 1).otherwise(0)).alias("is_market")
    )
    ordered = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("n_le", F.sum("is_market").over(ordered)).withColumn(
        "n_lt", F.col("n_le") - F.col("is_market")
    )


def coverage_gaps(consolidated: DataFrame, n_rows: int = 0) -> DataFrame:
    """Market days missing from a code's history between its first and last day.

    Between two consecutive stored days of a code every market day is
    missing, so the gaps are the market days strictly between them: their
    positions run from ``n_le(previous) + 1`` to ``n_lt(day)``.  Only real
    gaps are expanded.  The calendar (one row per day) is computed once and
    checkpointed before its two broadcast uses, so the quotes are not
    consolidated again for each use.  ``n_rows`` is about how many rows there
    are; the windows spread over tasks by it.
    """
    by_code = Window.partitionBy("code").orderBy("trade_date")
    rows = dealt_by_code(consolidated.select("code", "trade_date"), n_rows).withColumn(
        "prev_date", F.lag("trade_date").over(by_code)
    )
    calendar = cut_lineage(market_calendar(consolidated.select("trade_date", "trade_status")))
    cal = F.broadcast(calendar.select("trade_date", "n_le", "n_lt"))
    steps = rows.filter(F.col("prev_date").isNotNull())
    steps = steps.join(cal.select("trade_date", "n_lt"), "trade_date").join(
        cal.select(F.col("trade_date").alias("prev_date"), F.col("n_le").alias("prev_n_le")),
        "prev_date",
    )
    gaps = steps.filter(F.col("n_lt") > F.col("prev_n_le")).select(
        "code", F.explode(F.sequence(F.col("prev_n_le") + 1, F.col("n_lt"))).alias("position")
    )
    market_days = F.broadcast(
        calendar.filter(F.col("is_market") == 1).select(
            F.col("n_le").alias("position"), "trade_date"
        )
    )
    return gaps.join(market_days, "position").select("code", "trade_date")


def suspension_spells(consolidated: DataFrame, n_rows: int = 0) -> DataFrame:
    """Runs of consecutive non-trading rows per code, with the first status.

    The running count of trading rows is constant inside a spell, so it keys
    the spell within its code.  ``n_rows`` is as for ``coverage_gaps``.
    """
    rows = dealt_by_code(
        consolidated.filter(F.col("trade_status").isNotNull()).select("code", "trade_date", "trade_status"), n_rows
    )
    by_code = Window.partitionBy("code").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn(
        "spell_key",
        F.sum(F.when(F.col("trade_status") == TRADING, 1).otherwise(0)).over(by_code),
    )
    return (
        rows.filter(F.col("trade_status") != TRADING)
        .groupBy("code", "spell_key")
        .agg(
            F.min("trade_date").alias("spell_start"),
            F.max("trade_date").alias("spell_end"),
            F.count("*").cast("int").alias("days"),
            F.min_by("trade_status", "trade_date").alias("status"),
        )
        .drop("spell_key")
    )


def landed_slices(quote_rows: DataFrame) -> DataFrame:
    """One row per landed slice file: its code, range, run and landing time."""
    slices = quote_rows.groupBy("source_path").agg(
        F.max("loaded_at").alias("loaded_at"), F.max("run_id").alias("run_id")
    )
    return slices.select(
        "source_path",
        file_code("source_path").alias("code"),
        slice_start("source_path").alias("slice_start"),
        slice_end("source_path").alias("slice_end"),
        "loaded_at",
        "run_id",
    )


def earlier_max(slices: DataFrame, key: str, value: str, at: str = "loaded_at") -> DataFrame:
    """Add ``earlier_max``: max of ``value`` over same-``key`` rows landed strictly earlier.

    Done in two levels so no single task orders all slices of a busy key:
    per (key, landing hour) the hour's maximum is folded into a running
    maximum over earlier hours (one row per key and hour, bounded by the
    calendar), and within one landing hour a window ordered by time covers
    the rest.
    """
    rows = slices.withColumn("_ts", F.unix_micros(at)).withColumn(
        "_bucket", F.floor(F.col("_ts") / F.lit(MICROS_PER_HOUR))
    )
    per_bucket = rows.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    before_bucket = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(before_bucket).alias("_prior"))
    same_bucket_before = (
        Window.partitionBy(key, "_bucket").orderBy("_ts").rangeBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_same_bucket", F.max(value).over(same_bucket_before))
    rows = rows.join(per_bucket, [key, "_bucket"])
    return rows.withColumn(
        "earlier_max", F.greatest(F.col("_prior"), F.col("_same_bucket"))
    ).drop("_bucket", "_ts", "_prior", "_same_bucket")


def late_slices(quote_rows: DataFrame) -> DataFrame:
    """Slices landed after a slice of the same file code that ends later."""
    slices = earlier_max(landed_slices(quote_rows), "code", "slice_end")
    return slices.filter(F.col("earlier_max") > F.col("slice_end")).select(
        "source_path", "code", "slice_end", "loaded_at"
    )


def unloaded_slices(slice_files: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """Valid slice files whose rows never reached the loaded table.

    Manifest rows and loaded paths are stacked and grouped by path rather
    than anti-joined: a join would let the optimizer copy the file-name rule
    onto every landed row through the join key.  Here the rule runs on the
    listing only, and the landed rows are reduced to their paths first.
    """
    cols = ["code", "start_date", "end_date", "size_bytes"]
    listed = slice_manifest(slice_files).select("path", *cols, F.lit(False).alias("loaded"))
    loaded = quote_rows.select("source_path").distinct().select(
        F.col("source_path").alias("path"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(cols, ["string", "date", "date", "long"])],
        F.lit(True).alias("loaded"),
    )
    paths = listed.unionByName(loaded).groupBy("path").agg(
        *[F.max(c).alias(c) for c in cols],
        F.bool_or("loaded").alias("loaded"),
        F.bool_or(~F.col("loaded")).alias("listed"),
    )
    return paths.filter(F.col("listed") & ~F.col("loaded")).select("path", *cols)


def superseded_slices(quote_rows: DataFrame, slice_files: DataFrame) -> DataFrame:
    """Landed slices that supply no consolidated row, with their rows and size.

    They can be archived: consolidating the other slices alone gives the same
    table.  Landed rows, chosen versions and the file listing are stacked and
    grouped by path, so copies of a path combine before the shuffle.
    """
    def part(df: DataFrame, path: str, rows=0, supplied=0, size=None) -> DataFrame:
        return df.select(
            F.col(path).alias("path"),
            F.lit(rows).cast("long").alias("rows"),
            F.lit(supplied).alias("supplied"),
            (F.lit(None) if size is None else F.col(size)).cast("long").alias("size_bytes"),
        )

    stacked = (
        part(quote_rows, "source_path", rows=1)
        .unionByName(part(supplying_paths(quote_rows), "source_path", supplied=1))
        .unionByName(part(slice_files, "path", size="size_bytes"))
    )
    per_path = stacked.groupBy("path").agg(
        F.sum("rows").alias("rows"), F.max("supplied").alias("supplied"), F.max("size_bytes").alias("size_bytes")
    )
    return per_path.filter((F.col("rows") > 0) & (F.col("supplied") == 0)).select("path", "rows", "size_bytes")


def run_summary(landing_runs: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """Per run: slices, rows and codes landed and the landing time span.

    Rows are first combined per (run, slice, code), which folds a busy
    code's many rows map-side; the distinct counts then run on that small
    table.
    """
    per_slice = quote_rows.groupBy("run_id", "source_path", normalise_code("code").alias("code")).agg(
        F.count("*").alias("n"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    landed = per_slice.groupBy("run_id").agg(
        F.count_distinct("source_path").alias("slices"),
        F.sum("n").alias("rows"),
        F.count_distinct("code").alias("codes"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    runs = landing_runs.select("run_id", "status").join(landed, "run_id", "left")
    return runs.select(
        "run_id",
        "status",
        F.coalesce("slices", F.lit(0)).alias("slices"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("codes", F.lit(0)).alias("codes"),
        "first_loaded",
        "last_loaded",
    )


def run_plan_audit(landing_runs: DataFrame, quote_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Each landed slice of a scheduled run next to the range the refresh rule plans.

    A scheduled run's window ends on the day the run starts; ad hoc runs,
    which fetch older windows and follow no plan, are left out.

    The rule plans, for a code and a run window [S, E], the range from the
    earlier of the code's last stored slice end and S to the later of that
    end and E.  The last end is taken over the code's slices landed before
    this one, by runs of either kind.  ``as_planned`` is true when the slice is
    exactly that range.
    """
    slices = earlier_max(landed_slices(quote_rows), "code", "slice_end")
    started = landing_runs.select("run_id", utc_date("started_at").alias("started_on"))
    runs = windows.join(started, "run_id").filter(F.col("end_date") == F.col("started_on"))
    audited = slices.join(runs, "run_id")
    last_end = F.col("earlier_max")
    plan_start = F.when(last_end.isNull(), F.col("start_date")).otherwise(F.least(last_end, F.col("start_date")))
    plan_end = F.when(last_end.isNull(), F.col("end_date")).otherwise(F.greatest(last_end, F.col("end_date")))
    audited = audited.select(
        "run_id",
        "source_path",
        "code",
        "slice_start",
        "slice_end",
        last_end.alias("last_end"),
        plan_start.alias("plan_start"),
        plan_end.alias("plan_end"),
    )
    return audited.withColumn(
        "as_planned",
        (F.col("slice_start") == F.col("plan_start")) & (F.col("slice_end") == F.col("plan_end")),
    )


def quote_snapshot_mismatch(final_polls: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Final polls whose change or status disagrees with the consolidated day."""
    polls = final_polls.select(
        F.col("code"),
        F.col("day").alias("trade_date"),
        F.col("chg").alias("snap_chg"),
        F.col("trade_status").alias("snap_status"),
    )
    quotes = consolidated.select(
        "code",
        "trade_date",
        F.col("chg").alias("quote_chg"),
        F.col("trade_status").alias("quote_status"),
    )
    paired = polls.join(quotes, ["code", "trade_date"])
    differs = ~F.col("snap_chg").eqNullSafe(F.col("quote_chg")) | ~F.col("snap_status").eqNullSafe(
        F.col("quote_status")
    )
    return paired.filter(differs).select(
        "code", "trade_date", "snap_chg", "quote_chg", "snap_status", "quote_status"
    )


def stopped_runs(landing_runs: DataFrame) -> DataFrame:
    """Runs that stopped: status 'failed' or no finish time."""
    return landing_runs.filter(
        (F.col("status") == "failed") | F.col("finished_at").isNull()
    ).select("run_id")


def restart_summary(landing_runs: DataFrame, quote_rows: DataFrame, universe: DataFrame) -> DataFrame:
    """Per stopped run: how many universe codes it landed, missed, and got back.

    ``missing_codes`` = universe codes the run never landed;
    ``restarted_codes`` = those of them that a restart of the run landed;
    ``still_missing`` = the rest.  Everything is counted from distinct
    (run, code) pairs that were actually landed, so no run is paired with
    every code.  The universe size is one number, taken once.
    """
    universe_size = universe.count()
    stopped = stopped_runs(landing_runs)
    landed = quote_rows.select("run_id", normalise_code("code").alias("code")).distinct()
    landed = landed.join(universe.select("code"), "code", "left_semi")
    own = landed.join(stopped, "run_id", "left_semi")
    restarts = landing_runs.filter(F.col("restart_of").isNotNull()).select("run_id", "restart_of")
    recovered = (
        landed.join(restarts, "run_id")
        .select(F.col("restart_of").alias("run_id"), "code")
        .join(stopped, "run_id", "left_semi")
        .join(own, ["run_id", "code"], "left_anti")
        .distinct()
    )
    own_counts = own.groupBy("run_id").agg(F.count("*").alias("landed_codes"))
    recovered_counts = recovered.groupBy("run_id").agg(F.count("*").alias("restarted_codes"))
    out = stopped.join(own_counts, "run_id", "left").join(recovered_counts, "run_id", "left")
    landed_codes = F.coalesce("landed_codes", F.lit(0))
    restarted_codes = F.coalesce("restarted_codes", F.lit(0))
    return out.select(
        "run_id",
        F.lit(universe_size).alias("universe_codes"),
        landed_codes.alias("landed_codes"),
        (F.lit(universe_size) - landed_codes).alias("missing_codes"),
        restarted_codes.alias("restarted_codes"),
        (F.lit(universe_size) - landed_codes - restarted_codes).alias("still_missing"),
    )
