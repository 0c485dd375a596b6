"""Slice file names: ``<code>_<start>_<end>.csv``.

A slice is one vendor fetch of one instrument over an inclusive date range.
Both dates are ``yyyyMMdd`` or both ``yyyy-MM-dd``.  The pieces of a name are
cut with plain string functions; the one regular expression checks the
strict form only where validity matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.codes import file_name
from tickwise.functions.dates import parse_day

# Strict name of a slice file: six digits, a dot, two upper-case letters,
# then two dates of one format, lower-case ".csv".
VALID_SLICE_NAME = (
    r"^[0-9]{6}\.[A-Z]{2}_"
    r"([0-9]{8}_[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"\.csv$"
)


def _name(path_or_name: Column | str, is_name: bool) -> Column:
    c = F.col(path_or_name) if isinstance(path_or_name, str) else path_or_name
    return c if is_name else file_name(c)


def slice_code_text(path: Column | str, is_name: bool = False) -> Column:
    """Text before the first '_' of the file name."""
    return F.substring_index(_name(path, is_name), "_", 1)


def slice_start_text(path: Column | str, is_name: bool = False) -> Column:
    """Text between the first and second '_' of the file name."""
    return F.substring_index(F.substring_index(_name(path, is_name), "_", 2), "_", -1)


def slice_end_text(path: Column | str, is_name: bool = False) -> Column:
    """Text after the last '_' of the file name, up to its extension."""
    return F.substring_index(F.substring_index(_name(path, is_name), "_", -1), ".", 1)


def slice_start(path: Column | str) -> Column:
    """Start date written in a slice file name, NULL when absent or invalid."""
    return parse_day(slice_start_text(path))


def slice_end(path: Column | str) -> Column:
    """End date written in a slice file name, NULL when absent or invalid."""
    return parse_day(slice_end_text(path))


def slice_end_key(path: Column | str) -> Column:
    """Sortable ``yyyyMMdd`` text of a slice's end date, NULL when malformed.

    Both date forms become eight digits once dashes are dropped, and eight
    digit dates sort as text in date order, so choosing the latest slice
    needs no date parsing per row.
    """
    digits = F.translate(slice_end_text(path), "-", "")
    return F.when(F.length(digits) == 8, digits)


def valid_slice_name(name: Column | str) -> Column:
    """True when a bare file name follows the strict slice-name form."""
    n = F.col(name) if isinstance(name, str) else name
    return n.rlike(VALID_SLICE_NAME)
