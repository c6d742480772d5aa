"""Operators on typed traffic records ``(phone, up_flow, down_flow)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.fields import fail_when
from flowtally.functions.text import RECORD_LINE_FIELDS, record_line, total
from flowtally.operators.ordering import record_order

RECORD_KEY = ("phone", "up_flow", "down_flow")
TIE_MODES = ("distinct", "one_per_key", "keep_all")


def with_total(df: DataFrame, out: str = "total_flow") -> DataFrame:
    """Add ``total_flow = up_flow + down_flow``; an overflow raises."""
    return df.withColumn(out, total())


def format_lines(
    df: DataFrame, cols: tuple[str, ...] = RECORD_LINE_FIELDS, out: str = "value"
) -> DataFrame:
    """Add ``out``: the fields joined by TAB in plain decimal.

    A null field would silently shift the line, so it fails the query instead.
    """
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    checked = df.where(fail_when(any_null, "cannot format a traffic record with a null field"))
    return checked.withColumn(out, record_line(*cols))


def collapse_ties(
    df: DataFrame,
    ties: str = "distinct",
    key: tuple[str, ...] = ("total_flow",),
    order: list | None = None,
) -> DataFrame:
    """Collapse records that the sort comparator treats as equal.

    ``distinct``: one row per distinct record (a comparator over all fields).
    ``one_per_key``: one row per ``key``, the first in ``order`` (a comparator
    over ``key`` alone); the window's partial top-1 runs before the shuffle,
    so a hot key never gathers its rows in one task. ``keep_all``: identity.
    """
    if ties == "keep_all":
        return df
    if ties == "distinct":
        return df.distinct()
    if ties == "one_per_key":
        w = Window.partitionBy(*key).orderBy(*(order or record_order()))
        return (
            df.withColumn("_first", F.row_number().over(w))
            .where(F.col("_first") == 1)
            .drop("_first")
        )
    raise ValueError(f"ties must be one of {TIE_MODES}, not {ties!r}")


def duplicate_counts(df: DataFrame, key: list[str] | tuple[str, ...], min_copies: int = 2) -> DataFrame:
    """One row per distinct ``key`` occurring at least ``min_copies`` times,
    with ``n_copies``. Partial aggregation collapses hot keys map-side."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= min_copies)
    )
