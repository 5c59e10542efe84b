"""Project rows onto a fixed interface layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, layout: list[str], values: dict[str, Column]) -> DataFrame:
    """One ``select`` producing exactly ``layout``, in order: each field takes
    its expression from ``values``; fields the source does not fill are ''."""
    unknown = set(values) - set(layout)
    if unknown:
        raise ValueError(f"values for fields outside the layout: {sorted(unknown)}")
    return df.select(*[(values[name] if name in values else F.lit("")).alias(name)
                       for name in layout])


def pad_branch(col, width: int = 4) -> Column:
    """Left-pad a branch code with zeros; NULL when it is already longer
    (the interface rejects a cut code rather than a wrong one)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) <= width, F.lpad(c, width, "0"))


def processing_date(as_of: str) -> Column:
    """The feeds' processing date: the day before ``as_of``, as yyyyMMdd."""
    return F.date_format(F.date_sub(F.to_date(F.lit(as_of)), 1), "yyyyMMdd")
