"""Ready-made queries over a folder of landed tables.

Each function takes ``(spark, base_dir, ...)``, reads the landed tables in
``base_dir`` and returns a DataFrame; optional keyword arguments carry the
query's parameters.  They are thin compositions of ``tickwise.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import normalise_code, utc_date
from tickwise.functions.dates import as_date
from tickwise.operators import audit as A
from tickwise.operators import breadth as B
from tickwise.operators import consolidate as C
from tickwise.operators import indicators as N
from tickwise.operators import ingest as I
from tickwise.operators import limit_history as H
from tickwise.operators import limits as L
from tickwise.operators import membership as M
from tickwise.operators import prepare as P
from tickwise.operators import reports as R
from tickwise.operators import revisions as V
from tickwise.plans import jobs as J
from tickwise.plans.inputs import DEFAULT_END, DEFAULT_START, Inputs
from tickwise.session import job_dir
from tickwise.sources import csv as CSV
from tickwise.sources import report_store as RS
from tickwise.sources.quotes_store import read_quotes_table, write_quotes_table
from tickwise.streaming import quotes as S
from tickwise.streaming import snapshots as SN
from tickwise.streaming.tables import table_files

# Industry shown by the single-industry report when none is named.
DEFAULT_INDUSTRY = "信息技术"

# Day before the stored history begins, for queries over all of it.
HISTORY_START = dt.date(2022, 12, 31)

# Day of the snapshot breadth report when none is given.
DEFAULT_SNAPSHOT_DAY = dt.date(2024, 12, 31)


def _window(start, end) -> tuple[dt.date, dt.date]:
    """The window's dates; a missing end is today, a missing start 30 days before the end."""
    return P.resolve_window(start, end)


# ---------------------------------------------------------------- consolidation


def quarantined_quote_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows that consolidation rejects, with the reason."""
    return C.quarantined_rows(Inputs(spark, base_dir).quote_rows)


def consolidated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated quotes computed in the plan, without storing them."""
    return Inputs(spark, base_dir).consolidated


# ---------------------------------------------------------------- breadth


def prepared_quotes(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Window quotes of allowed codes, turnover in 10^8 yuan."""
    s, e = _window(start, end)
    return P.prepared_quotes(Inputs(spark, base_dir).prepared(s, e))


def price_direction(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trading rows labelled up, down or flat."""
    s, e = _window(start, end)
    return P.price_direction(Inputs(spark, base_dir).prepared(s, e))


def market_breadth(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily up, down and flat counts and turnover of the market."""
    s, e = _window(start, end)
    return B.market_breadth(Inputs(spark, base_dir).prepared(s, e))


def breadth_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's breadth as it stood after every landing that changed it."""
    inp = Inputs(spark, base_dir)
    return V.breadth_revisions(inp.quote_rows, inp.allowed)


def breadth_indicators(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: advance-decline line, new yearly highs and lows, share of codes above their mean."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return N.breadth_indicators(inp.consolidated.filter(F.col("trade_date") <= F.lit(e)), inp.allowed, s)


def industry_index(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily price index per industry."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return N.industry_index(inp.prepared(s, e), inp.industry)


def index_breadth(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily breadth of index members."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return B.index_breadth(inp.prepared(s, e), inp.index_members)


def industry_breadth(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily breadth per industry."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return B.sector_breadth(inp.prepared(s, e), inp.industry)


def industry_totals(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Window totals of breadth and turnover per industry."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return B.sector_totals(inp.prepared(s, e), inp.industry)


def single_industry_breadth(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END, sector: str = DEFAULT_INDUSTRY
) -> DataFrame:
    """Daily breadth of one named industry."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return B.single_sector_breadth(inp.prepared(s, e), inp.industry, sector)


def board_breadth(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily breadth per listing board."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return B.sector_breadth(inp.prepared(s, e), inp.boards, scope="board")


def trading_days(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct days with market breadth in the window."""
    s, e = _window(start, end)
    return B.trading_days(Inputs(spark, base_dir).prepared(s, e))


def industry_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industries that have members, with member counts."""
    inp = Inputs(spark, base_dir)
    return M.industry_list(inp.constituents, inp.sector_labels)


def snapshot_breadth(spark: SparkSession, base_dir: str, day=DEFAULT_SNAPSHOT_DAY, codes: DataFrame | None = None) -> DataFrame:
    """Breadth and volume of one day from final intraday polls."""
    inp = Inputs(spark, base_dir)
    code_set = codes if codes is not None else inp.universe
    return B.snapshot_breadth(inp.table("snapshots"), code_set, as_date(day))


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final poll of each code on each day."""
    return B.last_polls(Inputs(spark, base_dir).table("snapshots"))


def quote_snapshot_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final polls whose change or status disagrees with the consolidated day."""
    inp = Inputs(spark, base_dir)
    snaps = inp.table("snapshots").withColumn("code", normalise_code("code"))
    polls = B.last_polls(snaps)
    # two dates, so that only the polled days are read and consolidated
    first, last = snaps.agg(F.min(utc_date("snap_ts")), F.max(utc_date("snap_ts"))).first()
    return A.quote_snapshot_mismatch(polls, inp.consolidated.filter(F.col("trade_date").between(F.lit(first), F.lit(last))))


# ---------------------------------------------------------------- membership


def special_treatment_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry codes the special-treatment rule removes, with why."""
    inp = Inputs(spark, base_dir)
    return M.special_treatment_codes(inp.constituents, inp.sector_labels)


def unlisted_quote_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated codes with no industry membership, and their row counts."""
    inp = Inputs(spark, base_dir)
    industry_codes = M.codes_of_kind(inp.constituents, inp.sector_labels, M.INDUSTRY)
    return (
        inp.consolidated.join(industry_codes, "code", "left_anti")
        .groupBy("code")
        .agg(F.count("*").alias("rows"))
    )


# ---------------------------------------------------------------- limits


def limit_up_rows(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Limit-up days of allowed codes with name and each industry of the code."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return L.limit_up_rows(inp.prepared(s, e), inp.industry)


def broken_limits(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Days a code touched its upper limit but closed below it."""
    s, e = _window(start, end)
    return L.broken_limits(Inputs(spark, base_dir).prepared(s, e))


def limit_ups_per_code(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Number of limit-up days of each code in the window."""
    s, e = _window(start, end)
    return L.limit_ups_per_code(Inputs(spark, base_dir).prepared(s, e))


def single_limit_ups(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Codes with exactly one limit-up day, with that day and each industry."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return L.single_limit_ups(inp.prepared(s, e), inp.industry)


def streak_rows(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every day inside a run of two or more consecutive limit-up rows."""
    s, e = _window(start, end)
    return L.streak_rows(L.limit_runs(Inputs(spark, base_dir).prepared(s, e)))


def limit_up_streaks(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per limit-up streak with its span, length and breaking day."""
    s, e = _window(start, end)
    return L.limit_up_streaks(L.limit_runs(Inputs(spark, base_dir).prepared(s, e)))


def streak_ladder(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, how many codes stand at each consecutive limit-up height."""
    s, e = _window(start, end)
    return L.streak_ladder(L.limit_runs(Inputs(spark, base_dir).prepared(s, e)))


def limit_up_follow_through(spark: SparkSession, base_dir: str, start=None, end=None, run_day=DEFAULT_END) -> DataFrame:
    """Per limit-up height, how often another limit-up followed and the mean return.

    A missing end is ``run_day``, a missing start 30 days before the end.
    """
    s, e = P.resolve_window(start, end, run_day)
    return L.limit_up_follow_through(Inputs(spark, base_dir).prepared(s, e))


def limit_up_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The limit-up report's counts for the 30 days up to every stored day."""
    inp = Inputs(spark, base_dir)
    rows = inp.consolidated.join(inp.allowed, "code", "left_semi")
    return H.limit_up_report_history(rows, inp.industry, inp.consolidated.select("trade_date"), n_rows=inp.quote_rows.count())


def shared_limit_ups(spark: SparkSession, base_dir: str, start=HISTORY_START, end=DEFAULT_END, least: int = 3) -> DataFrame:
    """Pairs of codes that reached their upper limit on the same days."""
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return H.shared_limit_ups(inp.prepared(s, e), inp.industry, least)


def daily_limit_summary(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: limit-ups, broken limits and the share of touches that held."""
    s, e = _window(start, end)
    return L.daily_limit_summary(Inputs(spark, base_dir).prepared(s, e))


def _limit_counts(spark: SparkSession, base_dir: str, start, end) -> DataFrame:
    s, e = _window(start, end)
    inp = Inputs(spark, base_dir)
    return L.limit_counts_per_industry(L.limit_runs(inp.prepared(s, e)), inp.industry)


def limit_ups_per_industry(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Limit-up code-days per industry."""
    return _limit_counts(spark, base_dir, start, end).select("sector", "limit_up_days")


def single_limit_ups_per_industry(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Single limit-up codes per industry."""
    counts = _limit_counts(spark, base_dir, start, end)
    return counts.filter(F.col("single_days") > 0).select("sector", "single_days")


def streak_days_per_industry(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Code-days inside limit-up streaks per industry."""
    counts = _limit_counts(spark, base_dir, start, end)
    return counts.filter(F.col("streak_days") > 0).select("sector", "streak_days")


# ---------------------------------------------------------------- stored outputs


def consolidate_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate and store the quote table; return the stored rows."""
    return J.consolidate_job(spark, base_dir, job_dir(spark, "consolidate_quotes", base_dir))


# ---------------------------------------------------------------- landing folder and refresh

# Window a refresh plans for when none is given.
DEFAULT_REFRESH_START = DEFAULT_START
DEFAULT_REFRESH_END = DEFAULT_END


def slice_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validly named slice files with their code and range."""
    return I.slice_manifest(Inputs(spark, base_dir).table("slice_files")).drop("size_bytes")


def stray_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed files that are not valid slices, or are empty."""
    return I.stray_files(Inputs(spark, base_dir).table("slice_files"))


def run_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested window of each refresh run."""
    return I.run_windows(Inputs(spark, base_dir).table("landing_runs"))


def _plan(inp: Inputs, start, end) -> DataFrame:
    s, e = _window(start, end)
    return I.refresh_plan(inp.universe, I.slice_manifest(inp.table("slice_files")), s, e)


def refresh_plan(spark: SparkSession, base_dir: str, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END) -> DataFrame:
    """Range each universe code must fetch for the requested window."""
    return _plan(Inputs(spark, base_dir), start, end)


def pending_slices(spark: SparkSession, base_dir: str, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END) -> DataFrame:
    """Planned slices whose exact file does not exist yet."""
    inp = Inputs(spark, base_dir)
    return I.pending_slices(_plan(inp, start, end), I.slice_manifest(inp.table("slice_files")))


def missing_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Universe codes with no stored slice."""
    inp = Inputs(spark, base_dir)
    return I.missing_codes(inp.universe, I.slice_manifest(inp.table("slice_files")))


def extracted_rows(spark: SparkSession, base_dir: str, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END) -> DataFrame:
    """Rows a fetch of each pending slice returns, computed without landing files."""
    inp = Inputs(spark, base_dir)
    pending = I.pending_slices(_plan(inp, start, end), I.slice_manifest(inp.table("slice_files")))
    return I.extract_slices(pending, inp.consolidated)


# ---------------------------------------------------------------- audits


def restated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code-days whose landed versions disagree."""
    return A.restated_quotes(Inputs(spark, base_dir).quote_rows)


def duplicate_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slices landed more than once, with the number of extra rows."""
    return A.duplicate_landings(Inputs(spark, base_dir).quote_rows)


def slice_code_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose code differs from their file name's code."""
    return A.slice_code_mismatches(Inputs(spark, base_dir).quote_rows)


def instrument_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code: first and last stored day and trading, halted, unlisted days."""
    return A.instrument_activity(Inputs(spark, base_dir).consolidated)


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market days missing inside each code's stored span."""
    inp = Inputs(spark, base_dir)
    return A.coverage_gaps(inp.consolidated, inp.quote_rows.count())


def suspension_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive non-trading rows per code."""
    inp = Inputs(spark, base_dir)
    return A.suspension_spells(inp.consolidated, inp.quote_rows.count())


def late_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slices landed after a slice of the same code that ends later."""
    return A.late_slices(Inputs(spark, base_dir).quote_rows)


def unloaded_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid slice files whose rows never reached the loaded table."""
    inp = Inputs(spark, base_dir)
    return A.unloaded_slices(inp.table("slice_files"), inp.quote_rows)


def superseded_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed slices that later fetches have fully replaced."""
    inp = Inputs(spark, base_dir)
    return A.superseded_slices(inp.quote_rows, inp.table("slice_files"))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per refresh run: slices, rows, codes and landing times."""
    inp = Inputs(spark, base_dir)
    return A.run_summary(inp.table("landing_runs"), inp.quote_rows)


def restart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stopped run: universe codes landed, missed, recovered by a restart."""
    inp = Inputs(spark, base_dir)
    return A.restart_summary(inp.table("landing_runs"), inp.quote_rows, inp.universe)


def run_plan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed slice against the range the refresh rule should have planned."""
    inp = Inputs(spark, base_dir)
    runs = inp.table("landing_runs")
    return A.run_plan_audit(runs, inp.quote_rows, I.run_windows(runs))


# ---------------------------------------------------------------- reports

# Window of the per-instrument interchange export when none is given.
DEFAULT_EXPORT_START = dt.date(2023, 1, 3)
DEFAULT_EXPORT_END = dt.date(2024, 12, 31)


def _report_rows(inp: Inputs, start, end) -> DataFrame:
    s, e = _window(start, end)
    scopes = R.scope_pairs(inp.allowed, inp.index_members, inp.industry)
    return R.breadth_report(inp.prepared(s, e), scopes)


def breadth_report(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Run the breadth report job: one table of every scope plus its CSV files."""
    s, e = _window(start, end)
    out = job_dir(spark, "breadth_report", base_dir)
    return J.breadth_report_job(Inputs(spark, base_dir), s, e, out)


def limit_up_report(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Run the limit-up report job: per-industry counts plus its CSV files."""
    s, e = _window(start, end)
    out = job_dir(spark, "limit_up_report", base_dir)
    return J.limit_up_report_job(Inputs(spark, base_dir), s, e, out)


def breadth_report_files(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Run the breadth report job and list the files it saved, with their row counts."""
    s, e = _window(start, end)
    breadth_report(spark, base_dir, s, e)
    return RS.saved_outputs(spark, J.window_folder(job_dir(spark, "breadth_report", base_dir), s, e))


def limit_up_report_files(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Run the limit-up report job and list the files it saved, with their row counts."""
    s, e = _window(start, end)
    limit_up_report(spark, base_dir, s, e)
    return RS.saved_outputs(spark, J.window_folder(job_dir(spark, "limit_up_report", base_dir), s, e))


def daily_report(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Run both report jobs of a window from one prepared table; return breadth rows."""
    s, e = _window(start, end)
    out = job_dir(spark, "daily_report", base_dir)
    return J.daily_report_job(Inputs(spark, base_dir), s, e, out)


def breadth_series(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Long breadth series of every scope, for charting."""
    return R.breadth_series(_report_rows(Inputs(spark, base_dir), start, end))


def series_summary(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean, maximum and minimum of each breadth series with their days."""
    return R.series_summary(R.breadth_series(_report_rows(Inputs(spark, base_dir), start, end)))


def turnover_share(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Industry totals with each industry's share of turnover."""
    return R.turnover_share(industry_totals(spark, base_dir, start, end))


def industry_breadth_share(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per industry and day, the share of trading members that rose."""
    return R.breadth_share(industry_breadth(spark, base_dir, start, end))


def industry_pivot(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END, measure: str = "amount"
) -> DataFrame:
    """Day x industry table of one breadth measure, missing cells 0."""
    inp = Inputs(spark, base_dir)
    sectors = M.sector_names(inp.sector_labels, M.INDUSTRY)
    return R.industry_pivot(industry_breadth(spark, base_dir, start, end), sectors, measure)


def quotes_preview(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The first five prepared rows in code and date order."""
    s, e = _window(start, end)
    return R.quotes_preview(Inputs(spark, base_dir).prepared(s, e))


# ---------------------------------------------------------------- stored membership and exports


def build_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the membership tables (one per kind); return all rows."""
    return J.build_membership_job(Inputs(spark, base_dir), job_dir(spark, "build_membership", base_dir))


def cached_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored membership, built and stored only when it does not exist."""
    path = job_dir(spark, "cached_membership", base_dir) + "/membership"
    return J.cached_membership_job(Inputs(spark, base_dir), path)


def export_quotes_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export consolidated quotes as header CSV; return them read back."""
    path = job_dir(spark, "quotes_csv", base_dir) + "/quotes"
    return J.export_quotes_csv_job(Inputs(spark, base_dir), path)


def read_quotes_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Read the quote CSV at ``path``, failing when it is missing.

    Without a path it is the export of ``base_dir``, made first if absent.
    """
    if path is not None:
        return CSV.read_quotes_csv(spark, path)
    path = job_dir(spark, "quotes_csv", base_dir) + "/quotes"
    return J.read_quotes_csv_job(Inputs(spark, base_dir), path)


def export_instrument_slices(
    spark: SparkSession, base_dir: str, start=DEFAULT_EXPORT_START, end=DEFAULT_EXPORT_END
) -> DataFrame:
    """Write one folder per code and range; return the rows read back."""
    s, e = _window(start, end)
    folder = job_dir(spark, "instrument_slices", base_dir, str(s), str(e))
    return J.export_instrument_slices_job(Inputs(spark, base_dir), s, e, folder)


def append_quotes_sql(
    spark: SparkSession, base_dir: str, url: str | None = None, table: str = "quotes", num_partitions: int | None = None
) -> DataFrame:
    """Append consolidated quotes of the universe to a SQL table.

    Without a ``url`` the rows go to an embedded Derby database in the job
    folder, which only the process running Spark can see; pass the URL of a
    shared database on a cluster.  An embedded database takes one writer at
    a time (concurrent writers only contend for its locks), so it gets one
    connection; a server gets eight unless told otherwise.
    """
    folder = job_dir(spark, "append_quotes_sql", base_dir)
    target = url or f"jdbc:derby:{folder}/quotes_db;create=true"
    writers = num_partitions or (1 if url is None else 8)
    return J.append_quotes_sql_job(
        Inputs(spark, base_dir), target, table, f"{folder}/_staged", num_partitions=writers
    )


def extract_slices(spark: SparkSession, base_dir: str, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END) -> DataFrame:
    """Land each pending slice as a named file; return the landed rows."""
    s, e = _window(start, end)
    landing = job_dir(spark, "extract_slices", base_dir, str(s), str(e)) + "/landing"
    return J.extract_slices_job(Inputs(spark, base_dir), s, e, landing)


def refresh_quotes(spark: SparkSession, base_dir: str, start=DEFAULT_REFRESH_START, end=DEFAULT_REFRESH_END) -> DataFrame:
    """Run a whole refresh and return the rebuilt consolidated table."""
    s, e = _window(start, end)
    out = job_dir(spark, "refresh_quotes", base_dir, str(s), str(e))
    return J.refresh_job(Inputs(spark, base_dir), s, e, out)


# ---------------------------------------------------------------- streams and merges

# Cut-off separating the stored table from newly landed rows in a merge.
DEFAULT_MERGE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


# Most files one micro-batch takes, so that a backlog is worked off in parts.
FILES_PER_BATCH = 500


def _quote_stream(spark: SparkSession, base_dir: str):
    return S.landed_stream(spark, *table_files(spark, base_dir, "quote_rows"), FILES_PER_BATCH)


def stream_consolidate_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate landed rows as a stream; return the table after all have arrived."""
    folder = job_dir(spark, "stream_consolidate_quotes", base_dir)
    S.consolidate_stream(_quote_stream(spark, base_dir), folder)
    return S.read_quotes(spark, f"{folder}/quotes")


def stream_market_breadth(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Market breadth maintained while landed rows stream in."""
    s, e = _window(start, end)
    folder = job_dir(spark, "stream_market_breadth", base_dir, str(s), str(e))
    S.breadth_stream(_quote_stream(spark, base_dir), Inputs(spark, base_dir).allowed, s, e, folder)
    return S.read_breadth(spark, folder)


def stream_limit_up_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per code and day, the first time its limit-up close lands."""
    folder = job_dir(spark, "stream_limit_up_alerts", base_dir)
    S.alert_stream(_quote_stream(spark, base_dir), Inputs(spark, base_dir).allowed, folder)
    return spark.read.parquet(f"{folder}/alerts").select("code", "trade_date", "source_path", "loaded_at")


def stream_run_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, slices and rows landed so far, from landed rows as a stream."""
    folder = job_dir(spark, "stream_run_monitor", base_dir)
    S.run_monitor_stream(_quote_stream(spark, base_dir), folder)
    return S.run_progress(spark, folder)


def stream_snapshot_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live breadth and volume per day from intraday polls as they arrive."""
    folder = job_dir(spark, "stream_snapshot_breadth", base_dir)
    SN.snapshot_breadth_stream(SN.poll_stream(spark, *table_files(spark, base_dir, "snapshots"), FILES_PER_BATCH), folder)
    return SN.live_breadth(spark, folder)


def merge_new_slices(spark: SparkSession, base_dir: str, cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Upsert rows landed at or after ``cutoff`` into a table of the rows before it.

    The stored table is rebuilt from rows landed before the cut-off, then
    the later rows are merged into it in place, rewriting only the trade
    months they touch.
    """
    folder = job_dir(spark, "merge_new_slices", base_dir, cutoff.isoformat())
    rows = Inputs(spark, base_dir).quote_rows
    table = f"{folder}/quotes"
    write_quotes_table(C.consolidate(rows.filter(F.col("loaded_at") < F.lit(cutoff))), table)
    S.merge_into_quotes(rows.filter(F.col("loaded_at") >= F.lit(cutoff)), table)
    return read_quotes_table(spark, table)
