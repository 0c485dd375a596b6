"""Lazy access to the landed tables of one folder and to derived inputs.

``Inputs`` reads each table once per query plan and derives the shared
intermediate results (consolidated quotes, allow-list, memberships).  It
holds DataFrames, not data: until an action runs, landed rows are only counted.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import consolidate as C
from tickwise.operators import membership as M
from tickwise.operators import prepare as P
from tickwise.sources.quotes_store import is_made_of, read_quotes_table
from tickwise.sources.tables import read_table

# Window used by the standard daily reports when no other is given.
DEFAULT_START = dt.date(2024, 12, 1)
DEFAULT_END = dt.date(2024, 12, 31)


# Session setting naming a stored consolidated quote table (written by the
# consolidation job).  When set, analytics read it, with partition and
# column pruning, instead of consolidating the landed rows again.  Other
# landed folders than the one it was made of are still consolidated.
QUOTES_TABLE_KEY = "tickwise.quotes.table"


class Inputs:
    """The landed tables under ``base_dir`` and what is derived from them.

    ``quotes_table`` (or the session setting ``tickwise.quotes.table``)
    points at a stored consolidated table to read instead of consolidating
    ``quote_rows`` in the plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, quotes_table: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        stored = spark.conf.get(QUOTES_TABLE_KEY, None)
        if quotes_table is None and stored and is_made_of(spark, stored, base_dir):
            quotes_table = stored
        self.quotes_table = quotes_table

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def quote_rows(self) -> DataFrame:
        return self.table("quote_rows")

    @cached_property
    def constituents(self) -> DataFrame:
        return self.table("constituents")

    @cached_property
    def sector_labels(self) -> DataFrame:
        return self.table("sector_labels")

    @cached_property
    def consolidated(self) -> DataFrame:
        if self.quotes_table:
            return read_quotes_table(self.spark, self.quotes_table, with_month=True)
        return C.consolidate(self.quote_rows)

    @cached_property
    def allowed(self) -> DataFrame:
        return M.allowed_codes(self.constituents, self.sector_labels)

    @cached_property
    def industry(self) -> DataFrame:
        return M.industry_pairs(self.constituents, self.sector_labels)

    @cached_property
    def boards(self) -> DataFrame:
        return M.sector_pairs(self.constituents, self.sector_labels, M.BOARD)

    @cached_property
    def index_members(self) -> DataFrame:
        return M.index_codes(self.constituents, self.sector_labels)

    @cached_property
    def universe(self) -> DataFrame:
        return M.universe_codes(self.constituents, self.sector_labels)

    def prepared(self, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
        return P.prepared_rows(self.consolidated, self.allowed, start, end)
