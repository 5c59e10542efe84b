"""Date text rules: yyyyMMdd boundaries, birth dates, zone stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as the vendor feed writes them, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def yyyymmdd(col) -> Column:
    """Timestamp or date as yyyyMMdd text."""
    return F.date_format(_c(col), "yyyyMMdd")


def parse_yyyymmdd(col) -> Column:
    """yyyyMMdd text to a date; NULL for blanks, other shapes and impossible days."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def month_number(col) -> Column:
    """Month as 1-12 from a number or an English abbreviation (any case); else NULL."""
    c = F.trim(_c(col))
    by_name = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(c))
    return (F.when(c.rlike(r"^[0-9]{1,2}$"), c.cast("int"))
            .when(by_name > 0, by_name.cast("int")))


def with_birth_date(df, day, month, year, out: str = "dob"):
    """``df`` with a vendor birth-date column ``out`` (see ``birth_date_text``).

    Month and day numbers are projected once before they are combined, so
    each row parses them a single time.
    """
    staged = df.withColumns({"_bd_day": _c(day), "_bd_month": _c(month), "_bd_year": _c(year),
                             "_bd_mn": month_number(month)})
    return staged.withColumn(out, birth_date_text("_bd_day", "_bd_month", "_bd_year",
                                                  F.col("_bd_mn"))).drop(
        "_bd_day", "_bd_month", "_bd_year", "_bd_mn")


def birth_date_text(day, month, year, month_no=None) -> Column:
    """Vendor birth date: the year alone when day or month is missing, else
    yyyyMMdd, or NULL when the parts do not form a real date."""
    d, m, y = _c(day), _c(month), _c(year)
    mn = month_number(m) if month_no is None else month_no
    dn = F.when(F.trim(d).rlike(r"^[0-9]{1,2}$"), F.trim(d).cast("int"))
    full = F.when(
        F.trim(y).rlike(r"^[0-9]{4}$") & mn.between(1, 12) & dn.between(1, 31),
        F.concat(F.trim(y), F.lpad(mn.cast("string"), 2, "0"), F.lpad(dn.cast("string"), 2, "0")),
    )
    return F.when(d.isNull() | m.isNull(), y).otherwise(yyyymmdd(parse_yyyymmdd(full)))


def utc_to_local(col, zone: str) -> Column:
    """Shift a zone-less UTC timestamp to the wall-clock time of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col))
