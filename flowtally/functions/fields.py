"""Column expressions that turn a raw traffic line into typed fields.

A usage line is ``phone TAB up_flow TAB down_flow``, possibly followed by more
fields. The line is split on TAB and empty pieces are dropped, so a leading,
trailing or doubled TAB never produces a field and shifts later fields left.
Nothing is trimmed or unquoted. A volume is valid only when it is an optional
``+`` or ``-`` followed by ASCII digits and fits in a signed 64-bit integer;
everything else (spaces, fractions, exponents, units, full-width digits) is
invalid.

All functions here return built-in Spark expressions, so parsing stays inside
whole-stage code generation and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# An optional sign followed by one or more ASCII digits, and nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Reasons a line cannot be parsed, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_UP_FLOW = "bad_up_flow"
BAD_DOWN_FLOW = "bad_down_flow"
REASONS = (TOO_FEW_FIELDS, BAD_UP_FLOW, BAD_DOWN_FLOW)

# Positions (0-based) of the record's fields among the non-empty pieces.
PHONE_FIELD = 0
UP_FIELD = 1
DOWN_FIELD = 2
MIN_FIELDS = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: str | Column) -> Column:
    """The TAB-separated pieces of ``line`` with empty pieces removed."""
    return F.array_remove(F.split(_col(line), TAB), "")


def token(tokens: str | Column, index: int) -> Column:
    """Piece ``index`` (0-based) of a token array, null when the line is shorter."""
    return F.get(_col(tokens), index)


def strict_long(text: str | Column) -> Column:
    """``text`` as a signed 64-bit integer, or null unless it is a plain integer.

    The pattern guard rejects text that a bare cast would accept (surrounding
    spaces, ``1.0``); ``try_cast`` turns out-of-range values into null.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def record_fields(tokens: str | Column) -> dict[str, Column]:
    """``phone``, ``up_flow``, ``down_flow`` and ``reason`` from a line's
    token array; ``reason`` is null exactly when the record is valid."""
    toks = _col(tokens)
    return {
        "phone": token(toks, PHONE_FIELD),
        "up_flow": strict_long(token(toks, UP_FIELD)),
        "down_flow": strict_long(token(toks, DOWN_FIELD)),
        "reason": reject_reason(toks),
    }


def reject_reason(tokens: str | Column) -> Column:
    """Why a line with these tokens cannot be parsed, or null when it is valid."""
    toks = _col(tokens)
    return (
        F.when(toks.isNull() | (F.size(toks) < MIN_FIELDS), F.lit(TOO_FEW_FIELDS))
        .when(strict_long(token(toks, UP_FIELD)).isNull(), F.lit(BAD_UP_FLOW))
        .when(strict_long(token(toks, DOWN_FIELD)).isNull(), F.lit(BAD_DOWN_FLOW))
    )


def fail_when(condition: Column, message: str | Column) -> Column:
    """A predicate for ``DataFrame.where`` that keeps every row but raises when
    ``condition`` holds.

    The check lives in a filter rather than a projection so that the optimizer
    cannot prune it away, even under ``count()``.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(F.coalesce(condition, F.lit(False)), F.raise_error(msg)).isNull()
