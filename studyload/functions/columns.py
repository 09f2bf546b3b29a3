"""Column expressions shared by the loaders: text cleaning and typed parsing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer cells: optional sign and digits only, no spaces.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Decimal cells: optional sign, digits with an optional point or a leading
# point, optional exponent. 'NaN' and 'Inf' spellings do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Markers that mean "no value" in clinical files.
CLINICAL_MISSING = ("NA", "[Not Available]")
# Characters stripped from metadata lines, keys and values.
STRIP_CHARS = " \t\r"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_ws(c) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return F.trim(col(c), F.lit(STRIP_CHARS))


def is_int_text(c) -> Column:
    return col(c).rlike(INT_PATTERN)


def is_decimal_text(c) -> Column:
    return col(c).rlike(DECIMAL_PATTERN)


def to_int(c, type_name: str = "int") -> Column:
    """Integer of the text, NULL unless it matches the integer pattern and fits.

    A number that is written back as the same text needs no look at the pattern.
    """
    c = col(c)
    number = c.try_cast(type_name)
    return F.when(number.isNotNull() & ((number.cast("string") == c) | is_int_text(c)), number)


def to_decimal(c, type_name: str = "double") -> Column:
    """Floating-point value of the text, NULL unless it matches the decimal pattern."""
    c = col(c)
    return F.when(is_decimal_text(c), c.try_cast(type_name))


def bad_int(c, type_name: str = "int") -> Column:
    """True for a present cell (not '' or NULL) that is not a valid integer of the type."""
    c = col(c)
    return (c.isNotNull() & (c != "") & to_int(c, type_name).isNull())


def bad_decimal(c) -> Column:
    c = col(c)
    return c.isNotNull() & (c != "") & ~is_decimal_text(c)


def na_to_empty(c) -> Column:
    c = col(c)
    return F.when(c == "NA", F.lit("")).otherwise(c)


def normalise_header_name(c) -> Column:
    """Lower-case a record-file header name and turn '.' into '_'."""
    return F.translate(F.lower(col(c)), ".", "_")


def normalise_path(c) -> Column:
    """Collapse repeated '/', drop '.' segments and resolve '..' segments."""
    c = col(c)
    segments = F.filter(F.split(c, "/", -1), lambda s: (s != "") & (s != "."))
    resolved = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when((s == "..") & (F.size(acc) > 0), F.slice(acc, 1, F.size(acc) - 1))
        .when(s == "..", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    joined = F.array_join(resolved, "/")
    return F.when(c.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(joined)


def folder_of(c) -> Column:
    """Everything up to and including the last '/', or '' without one."""
    return F.regexp_extract(col(c), r"^(.*/)", 1)
