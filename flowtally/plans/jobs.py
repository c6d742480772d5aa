"""Whole jobs: from usage lines to written text output.

Every job takes its input either as a path (a file, folder or glob of usage
text files, read recursively) or as a DataFrame of lines with a ``value``
column (the ``flow_lines`` table, for instance), and an output path that must
not exist yet. Output is headerless text, one record per line::

    phone TAB up_flow TAB down_flow TAB total_flow

Sorted output is written as range-partitioned, sorted part files, so the part
files in name order hold the lines in order and no single task sorts
everything. ``read_numbered_lines`` reads such output back with positions.

The plans scan, parse and partially aggregate in one stage, shuffle once by
record (or phone) for the distinct/total step, and range-shuffle once for the
order; rows never enter a Python worker unless the input is read from text
files with byte offsets.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.areas import area_of_key
from flowtally.operators.aggregates import totals_by_phone
from flowtally.operators.areas import assign_area
from flowtally.operators.ordering import record_order, sort_within_area, spread_ties
from flowtally.operators.parsing import INVALID_LINE_MESSAGE, parse_flows, reject_lines
from flowtally.operators.records import collapse_ties, format_lines, with_total
from flowtally.sources.storage import (
    create_marker,
    cut_lineage,
    path_exists,
    publish_folder,
    read_marker,
    remove_own_folder,
    require_absent,
    staging_folder,
)
from flowtally.sources.text import read_lines, read_lines_with_offsets, write_lines

RECORD = ["phone", "up_flow", "down_flow"]
LINE_KEY = ["src_path", "line_offset"]
# Name of the file that marks a restartable job's output complete.
COMMIT_MARKER = "_COMMITTED"
ATTEMPTS = "attempts"


class InvalidLineError(ValueError):
    """Raised by strict jobs when an input line cannot be parsed."""


def as_lines(spark: SparkSession, source: str | DataFrame, offsets: bool = False) -> DataFrame:
    """Lines from a path of text files, or a DataFrame of lines as given."""
    if isinstance(source, DataFrame):
        return source
    return read_lines_with_offsets(spark, source) if offsets else read_lines(spark, source)


def _write_all_or_nothing(spark: SparkSession, out: DataFrame, dst: str, single_file: bool) -> None:
    """Write ``out`` to a staging folder this run creates, then publish it as
    ``dst``. If any line is invalid the strict filter stops the write; the
    run then removes its own staging folder and ``dst`` never appears."""
    staging = staging_folder(spark, dst)
    try:
        write_lines(out, staging, single_file=single_file)
    except Exception as exc:
        remove_own_folder(spark, staging)
        if INVALID_LINE_MESSAGE in str(exc):
            detail = str(exc).split(INVALID_LINE_MESSAGE, 1)[1].split("\n", 1)[0]
            detail = detail.split(" SQLSTATE", 1)[0]
            raise InvalidLineError(f"invalid traffic line, nothing written{detail}") from exc
        raise
    publish_folder(spark, staging, dst)


def sorted_records(records: DataFrame, ties: str = "distinct") -> DataFrame:
    """Records with totals, ties collapsed, in report order (range-partitioned)."""
    with_t = with_total(records.select(*RECORD))
    if ties == "keep_all":
        return spread_ties(with_t).orderBy(*record_order(), F.col("_tie").asc()).drop("_tie")
    return collapse_ties(with_t, ties).orderBy(*record_order())


def flow_sort(
    spark: SparkSession,
    source: str | DataFrame,
    dst: str,
    ties: str = "distinct",
    on_error: str = "fail",
    single_file: bool = False,
) -> None:
    """The sort job: parse every line, total it, collapse ties and write the
    records heaviest first as text.

    ``on_error="fail"`` raises ``InvalidLineError`` on the first invalid line
    and leaves no output (the run writes to its own staging folder and
    publishes it only when every line parsed);
    ``"drop"`` skips invalid lines. ``ties``: ``distinct`` (equal records
    become one line), ``one_per_key`` (one line per total) or ``keep_all``.
    ``single_file`` writes one ordered file.
    """
    require_absent(spark, dst)
    records = parse_flows(as_lines(spark, source), on_error=on_error)
    out = format_lines(sorted_records(records, ties))
    if on_error == "fail":
        _write_all_or_nothing(spark, out, dst, single_file)
    else:
        write_lines(out, dst, single_file=single_file)


def area_sort(spark: SparkSession, source: str | DataFrame, dst: str) -> None:
    """Route valid records by phone prefix and write each area's distinct
    records, heaviest first, under ``dst/area=N``.

    One range shuffle on ``(area, order)`` spreads even the largest area over
    many tasks; each area's part files read back in name order.
    """
    require_absent(spark, dst)
    records = parse_flows(as_lines(spark, source), on_error="drop")
    routed = assign_area(with_total(records.distinct()))
    write_lines(format_lines(sort_within_area(routed)), dst, partition_by=["area"])


def phone_totals(lines: DataFrame) -> DataFrame:
    """Per-phone sums over the valid lines: ``phone, up_flow, down_flow,
    total_flow, n_lines``."""
    records = parse_flows(lines, on_error="drop")
    return totals_by_phone(records, count_name="n_lines").select(
        *RECORD, "total_flow", "n_lines"
    )


def flow_count(
    spark: SparkSession, source: str | DataFrame, dst: str, keep_result: bool = False
) -> DataFrame:
    """Total traffic per phone over all valid lines, one text line per phone.

    Returns the per-phone totals (with ``n_lines`` and the written ``value``).
    With ``keep_result`` the totals are materialised once on shared storage,
    so writing them and using the returned DataFrame read the input once;
    otherwise the returned DataFrame recomputes them when used.
    """
    require_absent(spark, dst)
    totals = format_lines(phone_totals(as_lines(spark, source)))
    if keep_result:
        totals = cut_lineage(totals)
    write_lines(totals, dst)
    return totals


def flow_count_by_area(spark: SparkSession, source: str | DataFrame, dst: str) -> DataFrame:
    """Per-phone totals written to one folder per area (``dst/area=N``).

    Returns the totals with ``area`` and ``value``.
    """
    require_absent(spark, dst)
    totals = phone_totals(as_lines(spark, source))
    routed = format_lines(totals).withColumn("area", area_of_key("phone"))
    write_lines(routed, dst, partition_by=["area"])
    return routed


def flow_count_then_sort(
    spark: SparkSession, source: str | DataFrame, intermediate: str, dst: str
) -> None:
    """The two-step chain: per-phone totals as text at ``intermediate``, then
    that text read back, parsed strictly and written heaviest first to ``dst``."""
    require_absent(spark, dst)
    flow_count(spark, source, intermediate)
    flow_sort(spark, intermediate, dst, ties="keep_all", on_error="fail")


# --- restartable quarantining sort job -------------------------------------


def _attempt_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def committed_attempt(spark: SparkSession, dst: str) -> dict | None:
    """The commit record of a restartable job's output, or None if incomplete."""
    text = read_marker(spark, f"{dst}/{COMMIT_MARKER}")
    return json.loads(text) if text else None


def committed_paths(spark: SparkSession, dst: str) -> tuple[str, str]:
    """``(records, quarantine)`` folders of a completed restartable output."""
    record = committed_attempt(spark, dst)
    if record is None:
        raise FileNotFoundError(f"no completed output at {dst}")
    base = f"{dst}/{ATTEMPTS}/{record['attempt']}"
    return f"{base}/records", f"{base}/quarantine"


def stage_quarantine_sort(spark: SparkSession, source: str | DataFrame, dst: str) -> str:
    """Write one attempt of the quarantining sort job under ``dst`` and return
    its id, without marking it complete.

    Attempts live in ``dst/attempts/<id>/{quarantine,records}``; an attempt
    that a stopped run left behind is never read and never reused.
    """
    if committed_attempt(spark, dst) is not None:
        raise FileExistsError(f"output already complete: {dst}")
    attempt = _attempt_id()
    base = f"{dst}/{ATTEMPTS}/{attempt}"
    # quarantined lines need their byte offsets; the records pass does not,
    # so it reads the files with Spark's splittable line reader alone
    quarantine = reject_lines(as_lines(spark, source, offsets=True), keep=LINE_KEY)
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    records = parse_flows(as_lines(spark, source), on_error="drop")
    write_lines(format_lines(sorted_records(records, "distinct")), f"{base}/records")
    return attempt


def commit_quarantine_sort(spark: SparkSession, dst: str, attempt: str) -> None:
    """Mark ``attempt`` as the complete output of ``dst``.

    The marker is created atomically and only if absent: a second run can
    never replace a completed output.
    """
    base = f"{dst}/{ATTEMPTS}/{attempt}"
    for part in ("records", "quarantine"):
        if not path_exists(spark, f"{base}/{part}/_SUCCESS"):
            raise RuntimeError(f"attempt {attempt} is incomplete: {part} missing")
    record = json.dumps({"attempt": attempt})
    if not create_marker(spark, f"{dst}/{COMMIT_MARKER}", record):
        raise FileExistsError(f"output already complete: {dst}")


def quarantine_sort(spark: SparkSession, source: str | DataFrame, dst: str) -> tuple[str, str]:
    """The quarantining sort job, safe to stop and rerun.

    Invalid lines go to a quarantine (``src_path, line_offset, value,
    reason``); valid records are deduplicated and written heaviest first as
    text. The output is marked complete only after both parts are written; a
    rerun after a stop writes a fresh attempt and commits that one; a run
    against a completed output fails and leaves it unchanged. Returns the
    ``(records, quarantine)`` folders.
    """
    attempt = stage_quarantine_sort(spark, source, dst)
    commit_quarantine_sort(spark, dst, attempt)
    return committed_paths(spark, dst)

