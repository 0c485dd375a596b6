"""Fixed schemas of the landed tables and of the consolidated quote table.

Nothing is inferred: every reader applies one of these schemas so that a
changed upstream layout fails loudly instead of silently re-typing columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

QUOTE_MEASURES = [
    "amt",
    "chg",
    "high",
    "low",
    "close",
    "trade_status",
    "limit_up_price",
    "limit_flag",
]

DOUBLE_MEASURES = ["amt", "chg", "high", "low", "close", "limit_up_price"]

QUOTE_ROWS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("chg", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("trade_status", T.StringType()),
        T.StructField("limit_up_price", T.DoubleType()),
        T.StructField("limit_flag", T.DoubleType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CONSOLIDATED = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("chg", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("trade_status", T.StringType()),
        T.StructField("limit_up_price", T.DoubleType()),
        T.StructField("limit_flag", T.IntegerType()),
        T.StructField("source_path", T.StringType()),
    ]
)

CONSOLIDATED_COLUMNS = [f.name for f in CONSOLIDATED.fields]

LANDING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("start_arg", T.StringType()),
        T.StructField("end_arg", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("restart_of", T.LongType()),
    ]
)

SLICE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

CONSTITUENTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("sector_id", T.StringType()),
        T.StructField("sec_name", T.StringType()),
        T.StructField("as_of", T.DateType()),
    ]
)

SECTOR_LABELS = T.StructType(
    [
        T.StructField("sector_id", T.StringType()),
        T.StructField("sector_name", T.StringType()),
        T.StructField("sector_kind", T.StringType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("snap_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("snap_ts", T.TimestampType()),
        T.StructField("chg", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_status", T.StringType()),
    ]
)

TABLES = {
    "quote_rows": QUOTE_ROWS,
    "landing_runs": LANDING_RUNS,
    "slice_files": SLICE_FILES,
    "constituents": CONSTITUENTS,
    "sector_labels": SECTOR_LABELS,
    "snapshots": SNAPSHOTS,
}
