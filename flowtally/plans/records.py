"""Reports over the typed ``flow_records`` table.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.areas import area_of_prefix
from flowtally.operators.aggregates import (
    group_summary,
    phone_totals_with_area,
    rank_within_area,
    top_phones_per_area,
    totals_by_phone,
)
from flowtally.operators.aggregates import top_phones as top_phones_op
from flowtally.operators.areas import assign_area, join_dictionary, partition_by_area, with_prefix
from flowtally.operators.ordering import record_order, spread_ties, top_n, with_position
from flowtally.operators.ordering import sort_flows as sort_flows_op
from flowtally.operators.records import collapse_ties, duplicate_counts, format_lines as format_op, with_total
from flowtally.operators.sketches import approx_quantiles
from flowtally.sources.tables import flow_records, prefix_areas

RECORD = ["phone", "up_flow", "down_flow"]


def key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's phone with its three-character routing prefix."""
    return with_prefix(flow_records(spark, folder)).select("phone", "prefix")


def area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's phone with its area from the fixed four-prefix map."""
    return assign_area(flow_records(spark, folder)).select("phone", "area")


def area_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's phone with the area of the prefix dictionary table."""
    joined = join_dictionary(flow_records(spark, folder), prefix_areas(spark, folder))
    return joined.select("phone", "prefix", "area", "area_name", "matched")


def area_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Records placed in the partition numbered by their area (five partitions)."""
    routed = partition_by_area(assign_area(flow_records(spark, folder)))
    return routed.select("phone", F.spark_partition_id().alias("partition_id"))


def sort_within_area(spark: SparkSession, folder: str) -> DataFrame:
    """Records by area, heaviest first within an area, with a global position."""
    records = with_total(assign_area(spread_ties(flow_records(spark, folder))))
    order = [*record_order(), F.col("_tie").asc()]
    positioned = with_position(records, [F.col("area").asc(), *order])
    return positioned.select("pos", "area", "phone", "up_flow", "down_flow", "total_flow")


def area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct phones and volumes per area of the fixed map."""
    routed = assign_area(flow_records(spark, folder))
    return group_summary(routed, ["area"]).select(
        "area", "n_records", "n_phones", "up_flow", "down_flow", "total_flow"
    )


def prefix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, phones and traffic per exact phone prefix, with its area."""
    with_p = with_prefix(flow_records(spark, folder))
    summary = group_summary(with_p, ["prefix"])
    return summary.select(
        "prefix", area_of_prefix("prefix").alias("area"), "n_records", "n_phones", "total_flow"
    )


def table_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, phones and traffic per dictionary area; unmatched rows form
    the null area."""
    joined = join_dictionary(flow_records(spark, folder), prefix_areas(spark, folder))
    summary = group_summary(joined, ["area"])
    return summary.select("area", "n_records", "n_phones", "total_flow")


def top_phones_per_area_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten heaviest phones of each area."""
    ranked = top_phones_per_area(phone_totals_with_area(flow_records(spark, folder)), 10)
    return ranked.select("area", "rank", "phone", "n_records", "total_flow")


def phone_rank_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """Every phone ranked by total traffic within its area."""
    return rank_within_area(phone_totals_with_area(flow_records(spark, folder)))


def format_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each record rendered as its output line, total appended."""
    return format_op(with_total(flow_records(spark, folder))).select("value")


def total_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its total volume."""
    return with_total(flow_records(spark, folder)).select(*RECORD, "total_flow")


def flow_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record, with its total."""
    return with_total(collapse_ties(flow_records(spark, folder).select(*RECORD), "distinct"))


def flow_one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One record per total volume: the first in the report order."""
    records = with_total(flow_records(spark, folder).select(*RECORD))
    return collapse_ties(records, "one_per_key").select(*RECORD, "total_flow")


def sort_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, repeats kept, heaviest first with a global position."""
    records = with_total(flow_records(spark, folder))
    return sort_flows_op(records, position="pos").select("pos", *RECORD, "total_flow")


def totals_by_phone_query(spark: SparkSession, folder: str) -> DataFrame:
    """Upload, download and total traffic per phone."""
    return totals_by_phone(flow_records(spark, folder)).select(
        "phone", "n_records", "up_flow", "down_flow", "total_flow"
    )


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return duplicate_counts(flow_records(spark, folder), RECORD)


def top_records(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred heaviest distinct records in report order."""
    distinct = with_total(collapse_ties(flow_records(spark, folder).select(*RECORD), "distinct"))
    return top_n(distinct, 100, record_order()).select("pos", *RECORD, "total_flow")


def top_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty phones with the most total traffic."""
    ranked = top_phones_op(totals_by_phone(flow_records(spark, folder)), 20)
    return ranked.select("rank", "phone", "n_records", "up_flow", "down_flow", "total_flow")


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record totals per area."""
    routed = with_total(assign_area(flow_records(spark, folder)))
    return approx_quantiles(
        routed, "total_flow", ["area"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_name="n_records"
    )


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------
# Each constant states what the query of the same name returns; the tests run
# it and compare the rows.

AREA_CASE_SQL = (
    "CAST(CASE substring(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 "
    "WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS INTEGER)"
)
ROUTED_RECORDS_SQL = (
    f"SELECT phone, up_flow, down_flow, up_flow + down_flow AS total_flow, "
    f"{AREA_CASE_SQL} AS area FROM flow_records"
)
DICTIONARY_SQL = "SELECT DISTINCT prefix, area, area_name FROM prefix_areas"

KEY_PREFIX_SQL = "SELECT phone, substring(phone, 1, 3) AS prefix FROM flow_records"
AREA_LOOKUP_SQL = f"SELECT phone, {AREA_CASE_SQL} AS area FROM flow_records"
AREA_LOOKUP_TABLE_SQL = f"""
SELECT r.phone, substring(r.phone, 1, 3) AS prefix, d.area, d.area_name,
       d.prefix IS NOT NULL AS matched
FROM flow_records r LEFT JOIN ({DICTIONARY_SQL}) d ON substring(r.phone, 1, 3) = d.prefix
"""
AREA_PARTITION_SQL = f"SELECT phone, {AREA_CASE_SQL} AS partition_id FROM flow_records"
SORT_WITHIN_AREA_SQL = f"""
SELECT row_number() OVER (ORDER BY area, total_flow DESC, phone, up_flow) AS pos,
       area, phone, up_flow, down_flow, total_flow
FROM ({ROUTED_RECORDS_SQL})
"""
AREA_SUMMARY_SQL = f"""
SELECT area, count(*) AS n_records, count(DISTINCT phone) AS n_phones,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM ({ROUTED_RECORDS_SQL}) GROUP BY area
"""
PREFIX_COUNTS_SQL = """
SELECT prefix,
       CAST(CASE prefix WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
            WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS area,
       count(*) AS n_records, count(DISTINCT phone) AS n_phones,
       CAST(sum(up_flow + down_flow) AS BIGINT) AS total_flow
FROM (SELECT *, substring(phone, 1, 3) AS prefix FROM flow_records) GROUP BY prefix
"""
TABLE_AREA_SUMMARY_SQL = f"""
SELECT d.area, count(*) AS n_records, count(DISTINCT r.phone) AS n_phones,
       CAST(sum(r.up_flow + r.down_flow) AS BIGINT) AS total_flow
FROM flow_records r LEFT JOIN ({DICTIONARY_SQL}) d ON substring(r.phone, 1, 3) = d.prefix
GROUP BY d.area
"""
PHONE_TOTALS_SQL = f"""
SELECT phone, count(*) AS n_records, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow,
       {AREA_CASE_SQL} AS area
FROM flow_records GROUP BY phone
"""
TOP_PHONES_PER_AREA_SQL = f"""
SELECT area, CAST(rank AS INTEGER) AS rank, phone, n_records, total_flow FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_flow DESC, phone) AS rank
  FROM ({PHONE_TOTALS_SQL})) WHERE rank <= 10
"""
PHONE_RANK_IN_AREA_SQL = f"""
SELECT phone, area, total_flow,
       rank() OVER (PARTITION BY area ORDER BY total_flow DESC) AS rank,
       count(*) OVER (PARTITION BY area) AS n_phones_in_area
FROM ({PHONE_TOTALS_SQL})
"""
FORMAT_LINES_SQL = (
    "SELECT concat_ws(chr(9), phone, up_flow, down_flow, up_flow + down_flow) AS value "
    "FROM flow_records"
)
TOTAL_FLOW_SQL = (
    "SELECT phone, up_flow, down_flow, up_flow + down_flow AS total_flow FROM flow_records"
)
FLOW_DISTINCT_SQL = (
    "SELECT DISTINCT phone, up_flow, down_flow, up_flow + down_flow AS total_flow FROM flow_records"
)
FLOW_ONE_PER_KEY_SQL = f"""
SELECT phone, up_flow, down_flow, total_flow FROM ({FLOW_DISTINCT_SQL})
QUALIFY row_number() OVER (PARTITION BY total_flow ORDER BY phone, up_flow) = 1
"""
SORT_FLOWS_SQL = """
SELECT row_number() OVER (ORDER BY up_flow + down_flow DESC, phone, up_flow) AS pos,
       phone, up_flow, down_flow, up_flow + down_flow AS total_flow
FROM flow_records
"""
TOTALS_BY_PHONE_SQL = f"""
SELECT phone, n_records, up_flow, down_flow, total_flow FROM ({PHONE_TOTALS_SQL})
"""
DUPLICATE_RECORDS_SQL = """
SELECT phone, up_flow, down_flow, count(*) AS n_copies FROM flow_records
GROUP BY phone, up_flow, down_flow HAVING count(*) >= 2
"""
TOP_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS pos,
         phone, up_flow, down_flow, total_flow FROM ({FLOW_DISTINCT_SQL}))
WHERE pos <= 100
"""
TOP_PHONES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_flow DESC, phone) AS INTEGER) AS rank,
         phone, n_records, up_flow, down_flow, total_flow FROM ({PHONE_TOTALS_SQL}))
WHERE rank <= 20
"""
