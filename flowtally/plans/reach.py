"""How many distinct phones each area had over any range of days, from stored daily sketches.

The lines are read once. What stays is one sketch of a few kilobytes per area and day,
from which the sketch of any range of days is put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.areas import area_of_key
from flowtally.operators.parsing import parse_flows
from flowtally.plans.deliveries import produced_day
from flowtally.sources.storage import fresh_folder
from flowtally.sources.tables import flow_lines

# Base-two logarithm of a sketch's size; 13 keeps the usual error below 1 %.
SKETCH_SIZE = 13
SKETCH_COLUMNS = "area int, day date, sketch binary"


def store_daily_reach(lines: DataFrame, dst: str) -> None:
    """Write one sketch of the phones per area and day of the valid ``lines`` to ``dst``.

    Repeated lines and resent copies change no sketch. Lines without a day are skipped.
    New days can be appended by another call with ``dst`` of its own; sketches of the same
    area and day are united when they are read."""
    records = parse_flows(lines, on_error="drop", keep=["src_path"])
    phones = records.select(area_of_key("phone").alias("area"), produced_day().alias("day"), "phone")
    daily = phones.where("day is not null").groupBy("area", "day").agg(
        F.hll_sketch_agg("phone", SKETCH_SIZE).alias("sketch")
    )
    daily.write.mode("errorifexists").parquet(dst)


def reach_by_range(daily: DataFrame) -> DataFrame:
    """``area, first_day, last_day, approx_phones`` for every range between two days of an area.

    ``daily`` has ``area, day, sketch``. Every range is the range before it united with one
    more day."""
    days = daily.groupBy("area", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = days.select("area", F.col("day").alias("first_day"))
    growing = Window.partitionBy("area", "first_day").orderBy("day")
    ranges = starts.join(days, "area").where(F.col("day") >= F.col("first_day"))
    united = F.hll_union_agg("sketch").over(growing.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranges.select(
        "area", "first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(united).alias("approx_phones")
    )


def phone_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sketches of ``flow_lines`` and estimate the phones of every range of days."""
    dst = fresh_folder(spark, "daily-reach")
    store_daily_reach(flow_lines(spark, folder), dst)
    return reach_by_range(spark.read.schema(SKETCH_COLUMNS).parquet(dst))
