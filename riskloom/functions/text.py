"""Column helpers for the text rules the source systems follow.

The source databases compare text case-insensitively and ignore trailing
spaces; these helpers make that explicit so joins and groupings stay on
built-in expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col) -> Column:
    """Business key of a name: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_c(col)))


def is_blank(col) -> Column:
    """True for NULL, '' or only spaces."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def not_blank(col) -> Column:
    c = _c(col)
    return c.isNotNull() & (F.trim(c) != "")


def strip_crlf(col) -> Column:
    """Remove every CR and LF."""
    return F.regexp_replace(_c(col), "[\r\n]", "")


def collapse_crlf(col) -> Column:
    """Replace each run of CR/LF by one space and trim the ends."""
    return F.trim(F.regexp_replace(_c(col), "[\r\n]+", " "))


def trim_whitespace(col) -> Column:
    """Trim leading and trailing white space, CR, LF and tabs included."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def flag_yn(cond: Column) -> Column:
    """'Y' when ``cond`` is true, else 'N' (NULL counts as not true)."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def eq_blank(a, b) -> Column:
    """Equality that reads NULL as ''."""
    return F.coalesce(_c(a), F.lit("")) == F.coalesce(_c(b), F.lit(""))


def row_digest(*cols) -> Column:
    """128-bit digest of a whole row, NULLs included, for finding repeated
    rows: grouping by it shuffles 32 characters per row instead of every
    column.  Timestamps count to the microsecond."""
    stamp = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return F.md5(F.to_json(F.struct(*[_c(c) for c in cols]), {
        "ignoreNullFields": "false", "timestampFormat": stamp, "timestampNTZFormat": stamp}))
