"""Sector membership: boards, indexes and industries of each instrument.

The vendor delivers ``constituents`` (code, sector id, short name) and the
``sector_labels`` dimension (id, name, kind), a table of a few rows.  No
join here forces a broadcast: the planner broadcasts the labels because
their measured size is tiny, and adaptive execution decides at run time for
everything keyed by code, so a side that turns out large is shuffled instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import is_special_treatment_name, normalise_code

BOARD = "board"
INDEX = "index"
INDUSTRY = "industry"

NULL_NAME = "null_name"
ST_NAME = "st_name"


def labelled_rows(constituents: DataFrame, sector_labels: DataFrame, kind: str | None = None) -> DataFrame:
    """Constituent rows with normalised code, sector name and kind.

    Rows whose sector id has no label are left out.  Repeated rows are kept;
    callers de-duplicate as their rule requires.
    """
    labels = sector_labels.select("sector_id", "sector_name", "sector_kind")
    if kind is not None:
        labels = labels.filter(F.col("sector_kind") == kind)
    return constituents.select(
        normalise_code("code").alias("code"), "sector_id", "sec_name", "as_of"
    ).join(labels, "sector_id")


def build_membership(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """One row per (code, sector id); a repeated pair keeps its latest row.

    Columns: code, sec_name, sector, kind.  Filtering ``kind`` gives the
    universe (boards), the index members and the industry tables.
    """
    rows = labelled_rows(constituents, sector_labels)
    latest = rows.groupBy("code", "sector_id").agg(
        F.max(F.struct("as_of", "sec_name", "sector_name", "sector_kind")).alias("m")
    )
    return latest.select(
        "code",
        F.col("m.sec_name").alias("sec_name"),
        F.col("m.sector_name").alias("sector"),
        F.col("m.sector_kind").alias("kind"),
    )


def codes_of_kind(constituents: DataFrame, sector_labels: DataFrame, kind: str) -> DataFrame:
    """Distinct normalised codes with at least one row of a sector kind."""
    return labelled_rows(constituents, sector_labels, kind).select("code").distinct()


def universe_codes(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Every listed instrument: codes on a board."""
    return codes_of_kind(constituents, sector_labels, BOARD)


def index_codes(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Members of either market index, each once."""
    return codes_of_kind(constituents, sector_labels, INDEX)


def sector_pairs(constituents: DataFrame, sector_labels: DataFrame, kind: str) -> DataFrame:
    """Distinct (code, sector) pairs of a kind, with one short name per pair."""
    return (
        labelled_rows(constituents, sector_labels, kind)
        .groupBy("code", F.col("sector_name").alias("sector"))
        .agg(F.max("sec_name").alias("sec_name"))
    )


def industry_pairs(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Distinct (code, industry) pairs; a code in two industries has two."""
    return sector_pairs(constituents, sector_labels, INDUSTRY)


def special_treatment_codes(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Industry codes removed from analysis, with the reason.

    ``null_name`` when some industry row of the code has no name, else
    ``st_name`` when some name carries the special-treatment marker.
    """
    rows = labelled_rows(constituents, sector_labels, INDUSTRY)
    flags = rows.groupBy("code").agg(
        F.bool_or(F.col("sec_name").isNull()).alias("null_name"),
        F.bool_or(F.coalesce(is_special_treatment_name("sec_name"), F.lit(False))).alias("st_name"),
    )
    return flags.filter(F.col("null_name") | F.col("st_name")).select(
        "code",
        F.when(F.col("null_name"), F.lit(NULL_NAME)).otherwise(F.lit(ST_NAME)).alias("reason"),
    )


def allowed_codes(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Codes analysis keeps: in an industry, never unnamed or special-treatment.

    This is an allow-list: a code absent from every industry is dropped too.
    """
    rows = labelled_rows(constituents, sector_labels, INDUSTRY)
    bad = F.col("sec_name").isNull() | is_special_treatment_name("sec_name")
    return (
        rows.groupBy("code")
        .agg(F.bool_or(bad).alias("excluded"))
        .filter(~F.col("excluded"))
        .select("code")
    )


def industry_list(constituents: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Industries that have members, with their number of distinct codes."""
    pairs = labelled_rows(constituents, sector_labels, INDUSTRY).select(
        F.col("sector_name").alias("sector"), "code"
    ).distinct()
    return pairs.groupBy("sector").agg(F.count("*").alias("members"))


def sector_names(sector_labels: DataFrame, kind: str) -> list[str]:
    """Names of the sectors of a kind, in name order.

    The labels are a fixed dimension of a few rows, so they are fetched to
    the driver, e.g. to name pivot columns.
    """
    rows = sector_labels.filter(F.col("sector_kind") == kind).select("sector_name").distinct().collect()
    return sorted(r[0] for r in rows)
