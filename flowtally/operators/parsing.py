"""Parse raw usage lines into typed traffic records.

Every function takes a DataFrame with a line column (``value`` by default) and
keeps its other columns, so identifiers such as ``src_path`` and
``line_offset`` flow through to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.fields import (
    DOWN_FIELD,
    UP_FIELD,
    fail_when,
    record_fields,
    split_tokens,
    strict_long,
    token,
)

RECORD_COLUMNS = ("phone", "up_flow", "down_flow")
# Start of the error raised by strict parsing.
INVALID_LINE_MESSAGE = "invalid traffic line"


def split_fields(df: DataFrame, line: str = "value", out: str = "fields") -> DataFrame:
    """Add ``out``: the TAB-separated pieces of ``line``, empty pieces removed,
    and ``n_fields``, how many there are."""
    return df.withColumn(out, split_tokens(line)).withColumn(
        "n_fields", F.size(F.col(out)).cast("int")
    )


def cast_longs(df: DataFrame, line: str = "value") -> DataFrame:
    """Add ``up_flow`` and ``down_flow``: fields 2 and 3 as 64-bit integers,
    each null on its own when the field is missing or not a plain integer."""
    toks = split_tokens(line)
    return df.withColumns(
        {
            "up_flow": strict_long(token(toks, UP_FIELD)),
            "down_flow": strict_long(token(toks, DOWN_FIELD)),
        }
    )


def label_lines(df: DataFrame, line: str = "value") -> DataFrame:
    """Add the parsed record (``phone``, ``up_flow``, ``down_flow``) and
    ``reason``: null for a valid line, else why it cannot be parsed
    (``too_few_fields``, then ``bad_up_flow``, then ``bad_down_flow``).

    All four come from one projection, where Spark splits each line once and
    shares the token array between them."""
    return df.withColumns(record_fields(split_tokens(line)))


def labelled_once(df: DataFrame, line: str = "value", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, line, phone, up_flow, down_flow, reason)`` with each line split
    exactly once, even when the result is filtered.

    A filter on derived columns is normally pushed below the projection that
    derives them, with the expressions copied into the filter, so every line
    would be split again for the filter. Emitting the parsed fields through a
    one-row generator keeps the filter above them.
    """
    fields = record_fields(split_tokens(line))
    projected = df.select(*keep, line, *[c.alias(n) for n, c in fields.items()])
    pinned = F.struct(*[F.col(n) for n in fields])
    return projected.select(*keep, line, F.inline(F.array(pinned)))


def parse_flows(
    df: DataFrame,
    line: str = "value",
    on_error: str = "fail",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Typed records ``(*keep, phone, up_flow, down_flow)``, one per valid line.

    ``on_error="fail"`` raises on the first invalid line under any action,
    counting included; ``"drop"`` leaves invalid lines out.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    labelled = labelled_once(df, line, keep)
    reason = F.col("reason")
    if on_error == "fail":
        message = F.concat(
            F.lit(INVALID_LINE_MESSAGE + " ("), reason, F.lit("): "), F.col(line)
        )
        checked = labelled.where(fail_when(reason.isNotNull(), message))
    else:
        checked = labelled.where(reason.isNull())
    return checked.select(*keep, *RECORD_COLUMNS)


def reject_lines(df: DataFrame, line: str = "value", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Invalid lines only: ``(*keep, line, reason)``."""
    labelled = labelled_once(df, line, keep)
    return labelled.where(F.col("reason").isNotNull()).select(*keep, line, "reason")


def validate_flows(
    df: DataFrame, line: str = "value", keep: list[str] | tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(records, rejects)`` over one shared labelling plan.

    ``records`` is ``(*keep, phone, up_flow, down_flow)``; ``rejects`` is
    ``(*keep, line, reason)``. Together they hold every input line once.
    """
    labelled = labelled_once(df, line, keep)
    valid = labelled.where(F.col("reason").isNull()).select(*keep, *RECORD_COLUMNS)
    rejects = labelled.where(F.col("reason").isNotNull()).select(*keep, line, "reason")
    return valid, rejects


def first_invalid_line(df: DataFrame, line: str = "value") -> str | None:
    """Text of some invalid line, or None when every line parses.

    Stops at the first invalid line it finds, so a bad input fails fast; an
    all-valid input costs one scan of the line column.
    """
    bad = reject_lines(df.select(line), line).limit(1).collect()
    if not bad:
        return None
    return f"{bad[0]['reason']}: {bad[0][line]!r}"


def count_outcomes(df: DataFrame, line: str = "value") -> DataFrame:
    """One row reconciling a job's counters: ``input_rows``, ``rejected_rows``,
    ``valid_rows`` and ``output_rows`` (distinct records among valid lines).

    The distinct count is planned as an aggregation on the record first, so no
    single task sees all records."""
    labelled = label_lines(df, line)
    valid = F.col("reason").isNull()
    record = F.when(valid, F.struct(*RECORD_COLUMNS))
    return labelled.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(record).alias("output_rows"),
    )
