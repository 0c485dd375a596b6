"""Jobs that write: consolidation, reports, exports, membership and refresh.

A job reads landed tables, writes its outputs under a folder it is given,
and returns its main result read back from storage, so what it returns is
exactly what it stored.  Outputs are overwritten, never appended (except the
JDBC append, which is an append by definition), so a rerun after a failure
leaves the same files as a clean run.  Intermediate results that several
outputs share are written once to the job folder and read back, which cuts
the lineage a lost executor would otherwise replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import breadth as B
from tickwise.operators import consolidate as C
from tickwise.operators import ingest as I
from tickwise.operators import limits as L
from tickwise.operators import membership as M
from tickwise.operators import reports as R
from tickwise.plans.inputs import Inputs
from tickwise.schemas import CONSOLIDATED_COLUMNS, QUOTE_ROWS
from tickwise.sources import csv as CSV
from tickwise.sources import jdbc as JDBC
from tickwise.sources import membership_store as MS
from tickwise.sources import report_store as RS
from tickwise.sources import slices as SL
from tickwise.sources.quotes_store import read_quotes_table, write_quotes_table, write_source
from tickwise.sources.tables import read_table


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def window_folder(out_dir: str, start: dt.date, end: dt.date) -> str:
    return f"{out_dir}/{start:%Y%m%d}_{end:%Y%m%d}"


# ---------------------------------------------------------------- consolidation


def consolidate_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Consolidate all landed rows of ``base_dir`` into ``out_dir``.

    Writes ``out_dir/quotes`` (partitioned by trade month) and
    ``out_dir/quarantine`` (rejected rows with their reason), replacing any
    earlier run, and returns the stored quotes.
    """
    rows = read_table(spark, base_dir, "quote_rows")
    C.quarantined_rows(rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    write_quotes_table(C.consolidate(rows), f"{out_dir}/quotes")
    write_source(spark, f"{out_dir}/quotes", base_dir)
    return read_quotes_table(spark, f"{out_dir}/quotes")


# ---------------------------------------------------------------- reports


def _report_inputs(inp: Inputs, start: dt.date, end: dt.date, folder: str) -> tuple[DataFrame, DataFrame]:
    """Prepared rows and industry pairs, written once and read back."""
    prepared = materialise(inp.prepared(start, end), f"{folder}/_prepared")
    industry = materialise(inp.industry, f"{folder}/_industry")
    return prepared, industry


def _limit_rows(prepared: DataFrame, industry: DataFrame, runs: DataFrame, report: RS.Report) -> None:
    """The rows behind the limit-up counts."""
    report.save("limit_up_rows", L.limit_up_rows(prepared, industry))
    report.save("single_limit_ups", L.single_limit_ups(prepared, industry))
    report.save("streak_rows", L.streak_rows(runs))


def _limit_counts(prepared: DataFrame, industry: DataFrame, report: RS.Report) -> tuple[DataFrame, DataFrame]:
    """Limit-up runs and the counts per industry, written once and read back."""
    runs = materialise(L.limit_runs(prepared), f"{report.folder}/_runs")
    return runs, materialise(L.limit_counts_per_industry(runs, industry), f"{report.folder}/_limit_counts")


def _breadth_outputs(inp: Inputs, prepared: DataFrame, industry: DataFrame, report: RS.Report) -> DataFrame:
    """Market, index and industry breadth and industry totals."""
    scopes = R.scope_pairs(inp.allowed, inp.index_members, industry)
    rows = materialise(R.breadth_report(prepared, scopes), f"{report.folder}/_breadth")
    scope = F.col("scope")
    index = rows.filter(scope == R.INDEX_SCOPE).drop("scope").withColumn("label", F.lit(B.INDEX_LABEL))
    sectors = rows.filter(~scope.isin(R.MARKET_SCOPE, R.INDEX_SCOPE)).withColumnRenamed("scope", "sector")
    report.save("market_breadth", rows.filter(scope == R.MARKET_SCOPE).drop("scope").orderBy("trade_date"), True)
    report.save("index_breadth", index.orderBy("trade_date"), True)
    report.save("industry_breadth", sectors.orderBy("sector", "trade_date"), True)
    report.save("industry_totals", B.sector_totals(prepared, industry).orderBy("sector"), True)
    return rows


def _count_outputs(counts: DataFrame, report: RS.Report) -> None:
    """One file for each of the limit-up counts, with the industries that have any."""
    for output, column in (("limit_ups_per_industry", "limit_up_days"), ("single_limit_ups_per_industry", "single_days"), ("streak_days_per_industry", "streak_days")):
        report.save(output, counts.filter(F.col(column) > 0).select("sector", column).orderBy("sector"), True)


def limit_up_report_job(inp: Inputs, start: dt.date, end: dt.date, out_dir: str) -> DataFrame:
    """Per-industry limit-up counts, with the row tables behind them saved as CSV.

    Saves ``limit_up_rows``, ``single_limit_ups``, ``streak_rows`` and the
    counts as ``limit_up_report`` under the window's folder and returns the
    counts.  ``report_store.saved_outputs`` lists what was saved.
    """
    with RS.saving(inp.spark, window_folder(out_dir, start, end), end) as report:
        prepared, industry = _report_inputs(inp, start, end, report.folder)
        runs, counts = _limit_counts(prepared, industry, report)
        _limit_rows(prepared, industry, runs, report)
        report.save("limit_up_report", counts.orderBy("sector"), True)
    return counts


def breadth_report_job(inp: Inputs, start: dt.date, end: dt.date, out_dir: str) -> DataFrame:
    """Market, index and per-industry breadth in one table, plus the report files.

    Saves under the window's folder, replacing earlier outputs of the same
    window: market, index and industry breadth, industry totals and the
    three limit-up counts per industry, each as a header CSV.  Returns the
    report rows (scope, trade_date, up, down, flat, amount).
    """
    with RS.saving(inp.spark, window_folder(out_dir, start, end), end) as report:
        prepared, industry = _report_inputs(inp, start, end, report.folder)
        rows = _breadth_outputs(inp, prepared, industry, report)
        _count_outputs(_limit_counts(prepared, industry, report)[1], report)
    return rows


def daily_report_job(inp: Inputs, start: dt.date, end: dt.date, out_dir: str) -> DataFrame:
    """Both reports of a window from one prepared table: every breadth and
    limit-up output of the two jobs above, written once.  Returns the breadth
    report rows."""
    with RS.saving(inp.spark, window_folder(out_dir, start, end), end) as report:
        prepared, industry = _report_inputs(inp, start, end, report.folder)
        rows = _breadth_outputs(inp, prepared, industry, report)
        runs, counts = _limit_counts(prepared, industry, report)
        _count_outputs(counts, report)
        _limit_rows(prepared, industry, runs, report)
        report.save("limit_up_report", counts.orderBy("sector"), True)
    return rows


# ---------------------------------------------------------------- membership


def build_membership_job(inp: Inputs, out_dir: str) -> DataFrame:
    """Store the labelled membership and one table per kind; return it."""
    MS.write_membership_tables(M.build_membership(inp.constituents, inp.sector_labels), out_dir)
    return inp.spark.read.parquet(f"{out_dir}/all")


def cached_membership_job(inp: Inputs, path: str) -> DataFrame:
    """The stored membership at ``path``, built and stored only when absent."""
    return MS.store_once(inp.spark, M.build_membership(inp.constituents, inp.sector_labels), path)


# ---------------------------------------------------------------- exports


def export_quotes_csv_job(inp: Inputs, path: str) -> DataFrame:
    """Write the consolidated quotes as header CSV and read them back strictly."""
    CSV.write_quotes_csv(inp.consolidated, path)
    return CSV.read_quotes_csv(inp.spark, path)


def read_quotes_csv_job(inp: Inputs, path: str) -> DataFrame:
    """Read the quote CSV at ``path``, exporting it first only when absent."""
    try:
        return CSV.read_quotes_csv(inp.spark, path)
    except CSV.MissingLocation:
        return export_quotes_csv_job(inp, path)


def export_instrument_slices_job(inp: Inputs, start: dt.date, end: dt.date, folder: str) -> DataFrame:
    """Write consolidated rows of [start, end] as one folder per code and range."""
    rows = inp.consolidated.filter(F.col("trade_date").between(F.lit(start), F.lit(end)))
    rows = rows.select(
        *[c for c in SL.SLICE_COLUMNS], F.lit(start).alias("start_date"), F.lit(end).alias("end_date")
    )
    SL.write_instrument_slices(rows, folder)
    back = SL.read_instrument_slices(inp.spark, folder)
    return back.select(
        "code", "start_date", "end_date", *[c for c in SL.SLICE_COLUMNS if c != "code"]
    )


def append_quotes_sql_job(
    inp: Inputs,
    url: str,
    table: str,
    staging: str,
    codes: DataFrame | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Append consolidated quotes of ``codes`` (default: the universe) to a SQL table.

    The rows are staged as Parquet first, so the returned rows are exactly
    the rows this run appended.
    """
    code_set = codes if codes is not None else inp.universe
    rows = inp.consolidated.join(code_set.select("code"), "code", "left_semi").select(
        *[c for c in CONSOLIDATED_COLUMNS if c != "source_path"]
    )
    staged = materialise(rows, staging)
    JDBC.append_rows(staged, url, table, num_partitions=num_partitions)
    return staged


def import_code_files_job(
    spark: SparkSession, folder: str, codes: DataFrame, url: str, table: str, staging: str, num_partitions: int = 8
) -> DataFrame:
    """Append the quotes in the files ``<code>.csv`` of ``folder`` to a SQL table, for the given codes.

    Only files of those codes are read.  The rows are staged as Parquet first,
    so the returned rows are exactly the rows this run appended.
    """
    staged = materialise(SL.read_code_files(spark, folder, codes), staging)
    JDBC.append_rows(staged, url, table, num_partitions=num_partitions)
    return staged


# ---------------------------------------------------------------- refresh


def extract_slices_job(inp: Inputs, start: dt.date, end: dt.date, landing: str) -> DataFrame:
    """Cut each pending slice out of the consolidated feed and land it as a named file.

    Returns the rows of the files this run landed, read back; files of
    earlier runs in the same folder are left alone and out of the result.
    """
    manifest = I.slice_manifest(inp.table("slice_files"))
    pending = I.pending_slices(I.refresh_plan(inp.universe, manifest, start, end), manifest)
    rows = I.extract_slices(pending, inp.consolidated)
    written = materialise(SL.land_slice_files(rows, landing), f"{landing.rstrip('/')}_written")
    names = written.select(F.substring_index("path", "/", -1).alias("name"))
    back = SL.read_slice_files(inp.spark, landing).withColumn("name", F.substring_index("source_path", "/", -1))
    back = back.join(names, "name", "left_semi")
    return back.select(
        "code",
        "plan_start",
        "plan_end",
        "trade_date",
        "amt",
        "chg",
        "high",
        "low",
        "close",
        "trade_status",
        "limit_up_price",
        "limit_flag",
    )


def refresh_job(inp: Inputs, start: dt.date, end: dt.date, out_dir: str) -> DataFrame:
    """A whole refresh: plan, skip stored slices, fetch, land, rebuild.

    The feed is the consolidated quote table of ``inp``.  Slices are landed
    under ``out_dir/landing/run_<id>``, where ``<id>`` follows the largest
    known run id; slices landed by an earlier refresh into ``out_dir`` count
    as stored, so a rerun fetches only what its new plan adds: a code whose
    last slice ended before the window is planned from a later end then.  The rebuilt consolidated
    table, over the landed rows and every new slice, is written to
    ``out_dir/quotes`` and returned.
    """
    spark = inp.spark
    landing = f"{out_dir}/landing"
    listing = inp.table("slice_files")
    try:
        listing = listing.unionByName(SL.list_files(spark, landing, "*.csv"))
    except AnalysisException:
        pass  # first refresh into this folder: nothing landed yet
    manifest = I.slice_manifest(listing)
    pending = I.pending_slices(I.refresh_plan(inp.universe, manifest, start, end), manifest)
    next_run = inp.table("landing_runs").agg(F.max("run_id")).first()[0]
    run_id = (next_run or 0) + 1
    rows = I.extract_slices(pending, inp.consolidated)
    SL.land_slice_files(rows, f"{landing}/run_{run_id}").write.format("noop").mode("overwrite").save()
    landed = SL.read_slice_files(spark, landing)
    new_rows = landed.select(
        "code",
        "trade_date",
        *[F.col(c) if c != "limit_flag" else F.col(c).cast("double").alias(c) for c in
          ["amt", "chg", "high", "low", "close", "trade_status", "limit_up_price", "limit_flag"]],
        F.concat(F.lit("landing/"), F.regexp_extract("source_path", r"(run_[0-9]+/[^/]+)$", 1)).alias("source_path"),
        F.regexp_extract("source_path", r"run_([0-9]+)/[^/]+$", 1).cast("long").alias("run_id"),
        "loaded_at",
    ).select(*[f.name for f in QUOTE_ROWS.fields])
    all_rows = inp.quote_rows.unionByName(new_rows)
    write_quotes_table(C.consolidate(all_rows), f"{out_dir}/quotes")
    return read_quotes_table(spark, f"{out_dir}/quotes")
