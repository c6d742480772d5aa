"""Jobs run over the ``flow_lines`` / ``flow_records`` tables into fresh
output folders, with their written output read back as a DataFrame.

The output folders are new folders under the session's shared checkpoint
folder (``spark.checkpoint.dir``). Positions come from the written part files
in name order, so they show the order the job actually wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.fields import split_tokens, token
from flowtally.operators.areas import assign_area
from flowtally.operators.records import format_lines, with_total
from flowtally.plans import jobs
from flowtally.plans.lines import VALID_LINES_SQL
from flowtally.plans.records import AREA_CASE_SQL, FORMAT_LINES_SQL
from flowtally.sources.storage import fresh_folder
from flowtally.sources.tables import flow_lines, flow_records
from flowtally.sources.text import read_numbered_lines, write_lines


def _record_fields(value: str = "value") -> dict:
    toks = split_tokens(value)
    return {
        "phone": token(toks, 0),
        "up_flow": token(toks, 1).cast("long"),
        "down_flow": token(toks, 2).cast("long"),
        "total_flow": token(toks, 3).cast("long"),
    }


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Records written as text lines to a new folder and read back."""
    dst = fresh_folder(spark, "text-sink")
    write_lines(format_lines(with_total(flow_records(spark, folder))), dst)
    return spark.read.format("text").load(dst).select("value")


def area_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Records written as text under one folder per area and read back."""
    dst = fresh_folder(spark, "area-sink")
    routed = format_lines(with_total(assign_area(flow_records(spark, folder))))
    write_lines(routed, dst, partition_by=["area"])
    return spark.read.format("text").load(dst).select("value", F.col("area").cast("int"))


def area_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's distinct valid records, heaviest first, in its own folder."""
    dst = fresh_folder(spark, "area-sort")
    jobs.area_sort(spark, flow_lines(spark, folder), dst)
    out = read_numbered_lines(spark, dst, by=["area"])
    return out.select(F.col("area").cast("int"), "pos", "value")


def flow_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals over all valid lines, written one line per phone."""
    dst = fresh_folder(spark, "flow-count")
    totals = jobs.flow_count(spark, flow_lines(spark, folder), dst, keep_result=True)
    return totals.select("phone", "up_flow", "down_flow", "total_flow", "n_lines", "value")


def flow_count_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals written to one folder per area, read back."""
    dst = fresh_folder(spark, "flow-count-area")
    jobs.flow_count_by_area(spark, flow_lines(spark, folder), dst)
    back = spark.read.format("text").load(dst)
    return back.withColumns(_record_fields()).select(
        "phone", F.col("area").cast("int"), "up_flow", "down_flow", "total_flow", "value"
    )


def flow_count_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals as intermediate text, then sorted heaviest first."""
    base = fresh_folder(spark, "flow-count-sort")
    jobs.flow_count_then_sort(spark, flow_lines(spark, folder), f"{base}/totals", f"{base}/sorted")
    return read_numbered_lines(spark, f"{base}/sorted")


def flow_sort_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid records heaviest first, written as exactly one file."""
    dst = fresh_folder(spark, "flow-sort-single")
    jobs.flow_sort(spark, flow_lines(spark, folder), dst, on_error="drop", single_file=True)
    return read_numbered_lines(spark, dst)


def flow_sort_keep_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line's record, repeats included, heaviest first."""
    dst = fresh_folder(spark, "flow-sort-keep-all")
    jobs.flow_sort(spark, flow_lines(spark, folder), dst, ties="keep_all", on_error="drop")
    return read_numbered_lines(spark, dst)


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------

RECORD_LINE_SQL = "concat_ws(chr(9), phone, up_flow, down_flow, total_flow)"
VALID_RECORDS_SQL = f"""
SELECT phone, up_flow, down_flow, up_flow + down_flow AS total_flow FROM ({VALID_LINES_SQL})
"""
TEXT_SINK_SQL = FORMAT_LINES_SQL
AREA_SINK_SQL = f"""
SELECT concat_ws(chr(9), phone, up_flow, down_flow, up_flow + down_flow) AS value,
       {AREA_CASE_SQL} AS area FROM flow_records
"""
SORTED_DISTINCT_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS pos,
       {RECORD_LINE_SQL} AS value
FROM (SELECT DISTINCT * FROM ({VALID_RECORDS_SQL}))
"""
AREA_SORT_JOB_SQL = f"""
SELECT area, row_number() OVER (PARTITION BY area ORDER BY total_flow DESC, phone, up_flow) AS pos,
       {RECORD_LINE_SQL} AS value
FROM (SELECT DISTINCT *, {AREA_CASE_SQL} AS area FROM ({VALID_RECORDS_SQL}))
"""
PHONE_LINE_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow, count(*) AS n_lines
FROM ({VALID_LINES_SQL}) GROUP BY phone
"""
FLOW_COUNT_JOB_SQL = f"""
SELECT phone, up_flow, down_flow, total_flow, n_lines, {RECORD_LINE_SQL} AS value
FROM ({PHONE_LINE_TOTALS_SQL})
"""
FLOW_COUNT_AREA_JOB_SQL = f"""
SELECT phone, {AREA_CASE_SQL} AS area, up_flow, down_flow, total_flow, {RECORD_LINE_SQL} AS value
FROM ({PHONE_LINE_TOTALS_SQL})
"""
FLOW_COUNT_SORT_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS pos,
       {RECORD_LINE_SQL} AS value
FROM ({PHONE_LINE_TOTALS_SQL})
"""
FLOW_SORT_SINGLE_FILE_SQL = SORTED_DISTINCT_RECORDS_SQL
FLOW_SORT_KEEP_ALL_SQL = f"""
SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS pos,
       {RECORD_LINE_SQL} AS value
FROM ({VALID_RECORDS_SQL})
"""
