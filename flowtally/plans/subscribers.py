"""Traffic per subscriber and per operator, from the rows of the typed traffic table.

Both reports write their totals as a table and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.areas import PREFIX_LENGTH
from flowtally.functions.numbers import subscriber_number
from flowtally.operators.areas import join_dictionary
from flowtally.operators.prefixes import longest_prefix
from flowtally.plans.daily_usage import with_sums
from flowtally.plans.flow_table import FLOW_TABLE_JOB_SQL, typed_rows
from flowtally.sources.storage import fresh_folder
from flowtally.sources.tables import flow_lines, load_table, prefix_areas

NUMBER_PLAN = "number_plan"


def subscriber_totals(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per subscriber number with its number of spellings, lines, traffic and area.

    ``rows`` are summed per spelling first, so each spelling is read once as a number,
    and a number on a large share of the lines is a few rows when numbers are
    grouped. The area comes from the ``dictionary`` row whose prefix equals the
    number's first three characters; it is null if none does or the number is shorter."""
    spellings = with_sums(rows, ["phone"], F.lit(1)).withColumn("number", subscriber_number("phone"))
    totals = spellings.groupBy("number").agg(
        F.count("*").alias("n_spellings"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    totals = totals.withColumns({
        "total_flow": F.col("up_flow") + F.col("down_flow"),
        "_key": F.when(F.char_length("number") >= PREFIX_LENGTH, F.col("number")),
    })
    found = join_dictionary(totals, dictionary, key="_key", on_short="default")
    return found.select(
        "number", "n_spellings", "n_lines", "up_flow", "down_flow", "total_flow", "area", "area_name"
    )


def operator_totals(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Traffic per operator and day, by the operator that held the number on that day.

    An entry of the number ``plan`` holds a number that starts with its prefix, from
    ``valid_from`` up to the day before ``valid_to``. The longest prefix counts, then the
    latest ``valid_from``. Rows are summed per number and day before entries are looked
    up. Numbers without an entry and rows without a day have the operator null."""
    spelled = with_sums(rows, ["day", "phone"], F.lit(1)).withColumn("number", subscriber_number("phone"))
    daily = with_sums(spelled, ["day", "number"], F.col("n_lines"))
    held = longest_prefix(daily, plan, "number", "day", "operator")
    totals = held.groupBy("operator", "day").agg(
        F.count("*").alias("n_numbers"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    return totals.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def _written(totals: DataFrame, label: str) -> DataFrame:
    spark = totals.sparkSession
    dst = fresh_folder(spark, label)
    totals.write.parquet(dst)
    return spark.read.schema(totals.schema).parquet(dst)


def subscriber_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber totals of ``flow_lines`` for billing, each delivered file counted once."""
    rows = typed_rows(flow_lines(spark, folder))
    return _written(subscriber_totals(rows, prefix_areas(spark, folder)), "subscriber-usage")


def operator_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Operator totals of ``flow_lines`` per day for settlement, each delivered file counted once."""
    rows = typed_rows(flow_lines(spark, folder))
    return _written(operator_totals(rows, load_table(spark, folder, NUMBER_PLAN)), "operator-settlement")


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------

_BARE_SQL = r"""regexp_replace(trim(translate(phone, '０１２３４５６７８９', '0123456789'), ' '), '^(\+86|0)', '')"""
NUMBER_SQL = f"CASE WHEN regexp_full_match({_BARE_SQL}, '1[0-9]{{10}}') THEN {_BARE_SQL} ELSE phone END"
NUMBERED_ROWS_SQL = f"SELECT *, {NUMBER_SQL} AS number FROM ({FLOW_TABLE_JOB_SQL})"
SUMS_SQL = """count(*) AS n_lines, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow"""
SUBSCRIBER_USAGE_JOB_SQL = f"""
SELECT t.*, area, area_name FROM (
  SELECT number, count(DISTINCT phone) AS n_spellings, {SUMS_SQL}
  FROM ({NUMBERED_ROWS_SQL}) GROUP BY number) t
LEFT JOIN (SELECT DISTINCT prefix, area, area_name FROM prefix_areas) d
  ON length(number) >= 3 AND substring(number, 1, 3) = prefix
"""
OPERATOR_SETTLEMENT_JOB_SQL = f"""
WITH rows AS ({NUMBERED_ROWS_SQL}),
held AS (
  SELECT number, day, arg_max(operator, (length(prefix), valid_from)) AS operator
  FROM (SELECT DISTINCT number, day FROM rows) r JOIN number_plan
    ON starts_with(number, prefix) AND valid_from <= day AND (valid_to IS NULL OR day < valid_to)
  GROUP BY number, day)
SELECT operator, rows.day, count(DISTINCT number) AS n_numbers, {SUMS_SQL}
FROM rows LEFT JOIN held USING (number, day) GROUP BY operator, rows.day
"""
