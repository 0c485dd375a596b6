"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tickwise.functions.codes import (
    file_code,
    file_name,
    is_special_treatment_name,
    normalise_code,
)
from tickwise.functions.dates import parse_day, utc_date, utc_midnight
from tickwise.functions.numbers import nan_to_null, turnover_cents
from tickwise.functions.slices import slice_end, slice_start, valid_slice_name

__all__ = [
    "file_code",
    "file_name",
    "is_special_treatment_name",
    "normalise_code",
    "parse_day",
    "utc_date",
    "utc_midnight",
    "nan_to_null",
    "turnover_cents",
    "slice_end",
    "slice_start",
    "valid_slice_name",
]
