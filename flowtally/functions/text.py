"""Column expressions that render typed traffic records as output text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.fields import TAB

# Fields of an output line, in order.
RECORD_LINE_FIELDS = ("phone", "up_flow", "down_flow", "total_flow")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_line(*cols: str | Column) -> Column:
    """The given fields joined by single TABs; numbers print in plain decimal.

    ``concat_ws`` skips nulls, which would shift later fields, so callers must
    reject null input first (see ``operators.records.format_lines``).
    """
    if not cols:
        cols = RECORD_LINE_FIELDS
    return F.concat_ws(TAB, *[_col(c).cast("string") for c in cols])


def total(up: str | Column = "up_flow", down: str | Column = "down_flow") -> Column:
    """Upload plus download; under ANSI mode an overflow raises."""
    return _col(up) + _col(down)
