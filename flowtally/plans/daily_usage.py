"""Published daily usage per phone, kept right when files land late or again.

Each run takes the files that no earlier run had. What every file adds per phone is
stored once, under its produced day. A day with new files is summed anew from these
stored sums, without the copies that a later delivery replaced; other days stay as
they were published.

Folders below the output: ``files`` (which run took which file), ``sums`` (what each
file adds per phone) and ``usage`` (the published rows), each split by run and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.parsing import parse_flows
from flowtally.plans.deliveries import produced_day
from flowtally.plans.flow_table import FLOW_TABLE_JOB_SQL, superseded, without_files
from flowtally.plans.jobs import as_lines
from flowtally.sources.runs import next_run, publish_run, published_runs, run_number
from flowtally.sources.storage import cut_lineage

FILE = ["src_path", "file_mtime"]
SPLIT = "run string, day date"
FILE_COLUMNS = f"src_path string, file_mtime timestamp_ntz, {SPLIT}"
SUM_COLUMNS = f"src_path string, file_mtime timestamp_ntz, phone string, n_lines long, up_flow long, down_flow long, {SPLIT}"
USAGE_COLUMNS = f"phone string, n_lines long, up_flow long, down_flow long, total_flow long, {SPLIT}"


def day_in(days: list[dt.date | None]) -> Column:
    """Whether ``day`` is one of ``days``, null being a day of its own.

    A condition on constants, so Spark opens the folders of these days only."""
    known = F.coalesce(F.col("day").isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col("day").isNull() if None in days else known


def with_sums(rows: DataFrame, by: list[str], n_lines: Column) -> DataFrame:
    """``n_lines``, ``up_flow`` and ``down_flow`` summed per ``by``."""
    return rows.groupBy(*by).agg(
        F.sum(n_lines).alias("n_lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    )


def _read(spark: SparkSession, dst: str, table: str, columns: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{dst}/{table}").where(F.col("run").isin(runs))


def update_daily_usage(spark: SparkSession, source: str | DataFrame, dst: str) -> list[dt.date | None]:
    """Take in the files of ``source`` (a path or lines with ``file_mtime``) that are new to ``dst``.

    Returns the produced days that were published anew; none if every file was known,
    so running again with the same files changes nothing. Files without a produced
    day share a day of their own, null. The copy of a delivery that landed last
    counts, whichever run brought it."""
    lines = as_lines(spark, source)
    published = published_runs(spark, dst)
    earlier = [note["run"] for note in published]
    taken = _read(spark, dst, "files", FILE_COLUMNS, earlier)
    landed = lines.groupBy("src_path").agg(F.max("file_mtime").alias("file_mtime"))
    new = cut_lineage(landed.join(taken, FILE, "left_anti").withColumn("day", produced_day()))
    days = [row.day for row in new.select("day").distinct().collect()]  # calendar days, so few
    if not days:
        return []
    run = next_run(published)
    new.write.partitionBy("day").parquet(f"{dst}/files/run={run}")

    known = cut_lineage(lines.select("src_path").distinct().join(new, "src_path", "left_anti"))
    records = parse_flows(without_files(lines, known, ["src_path"]), on_error="drop", keep=FILE)
    sums = with_sums(records, [*FILE, "phone"], F.lit(1)).withColumn("day", produced_day())
    sums.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{dst}/sums/run={run}")

    runs = [*earlier, run]
    files = _read(spark, dst, "files", FILE_COLUMNS, runs).where(day_in(days))
    sums = _read(spark, dst, "sums", SUM_COLUMNS, runs).where(day_in(days))
    usage = with_sums(without_files(sums, superseded(files), FILE), ["day", "phone"], F.col("n_lines"))
    usage = usage.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    usage.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{dst}/usage/run={run}")
    publish_run(spark, dst, run, days=[d and d.isoformat() for d in days])
    return days


def read_daily_usage(spark: SparkSession, dst: str) -> DataFrame:
    """``day, phone, n_lines, up_flow, down_flow, total_flow, last_run``: every day as last published.

    ``last_run`` is the number of the run that published the day."""
    last: dict[str | None, str] = {}
    for note in published_runs(spark, dst):
        last |= {day: note["run"] for day in note["days"]}
    current = F.lit(False)
    number = F.lit(None)
    for run in sorted(set(last.values())):
        days = [day and dt.date.fromisoformat(day) for day in last if last[day] == run]
        current = current | ((F.col("run") == run) & day_in(days))
        number = F.when(F.col("run") == run, run_number(run)).otherwise(number)
    rows = _read(spark, dst, "usage", USAGE_COLUMNS, sorted(set(last.values()))).where(current)
    return rows.select(
        "day", "phone", "n_lines", "up_flow", "down_flow", "total_flow", number.cast("int").alias("last_run")
    )


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------

DAILY_USAGE_SQL = f"""
SELECT day, phone, count(*) AS n_lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM ({FLOW_TABLE_JOB_SQL}) GROUP BY day, phone
"""
