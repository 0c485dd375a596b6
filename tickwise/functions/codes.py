"""Instrument codes, file names and the special-treatment name rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a code before it is compared.
CODE_WHITESPACE = " \t\n\r\f\v"

# Marker that flags a special-treatment instrument in its short name.  The
# match is ASCII and case-sensitive, anywhere in the name ("*ST" included);
# the full-width form and lower-case "st" are not special treatment.
SPECIAL_TREATMENT_MARKER = "ST"


def normalise_code(col: Column | str) -> Column:
    """Code with surrounding white space removed and letters upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(CODE_WHITESPACE)))


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def file_code(path: Column | str) -> Column:
    """Code written in a slice file name: the part before the first '_'."""
    return F.substring_index(file_name(path), "_", 1)


def is_special_treatment_name(name: Column | str) -> Column:
    """True when a short name carries the special-treatment marker."""
    n = F.col(name) if isinstance(name, str) else name
    return n.contains(SPECIAL_TREATMENT_MARKER)
