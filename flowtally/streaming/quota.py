"""Alert once when a subscriber's traffic of a month reaches the data limit, as files land.

Files are taken in the order in which they landed; the first copy of a delivery counts.
Within a batch, traffic is added up per file first. Only one small row per subscriber
and file then goes into the sums over files, so a subscriber with very many lines is
spread over tasks. Lines are put in order only in files in which the limit may be reached.

The stream's checkpoint folder holds Spark's own progress (``stream``), the deliveries
seen, and the traffic of each batch per subscriber and month. Every ``FULL_EVERY`` batches
a batch writes its months' whole sums, so that later ones need not read what came before.
A batch that is repeated after a stop writes the same rows again; readers take them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.numbers import subscriber_number
from flowtally.operators.parsing import labelled_once
from flowtally.sources.storage import cut_lineage
from flowtally.streaming.days import append_batch, first_copies, landed_files, read_state
from flowtally.streaming.jobs import LINE_KEY, landing_lines, start

KEY = ["number", "month"]
SUM = "decimal(38,0)"  # holds sums of 64-bit volumes exactly
STATE_COLUMNS = f"number string, flow {SUM}, reached boolean, month date, whole boolean, batch_id long"
ALERT_COLUMNS = "number string, src_path string, line_offset long, total_flow long, month date, batch_id long"
LEAST, MOST = -(2**63), 2**63 - 1
FULL_EVERY = 24


def _earlier_sums(spark: SparkSession, state: str, months: list[dt.date], batch_id: int) -> DataFrame:
    """Traffic of ``months`` before this batch, ``number, month, before, reached``: each
    month's last whole sums and the batches after them."""
    rows = read_state(spark, state, STATE_COLUMNS).where(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
    last = {r.month: r.last for r in rows.where("whole").groupBy("month").agg(F.max("batch_id").alias("last")).collect()}
    needed = F.lit(False)
    for month in months:  # calendar months, so few
        needed |= (F.col("month") == F.lit(month)) & (F.col("batch_id") >= last.get(month, 0))
    sums = rows.where(needed).distinct().groupBy(*KEY)
    return sums.agg(F.sum("flow").cast(SUM).alias("before"), F.max("reached").alias("reached"))


def _decides(low: Column, high: Column, limit: int) -> Column:
    """Whether sums between ``low`` and ``high`` reach the limit or leave 64 bits."""
    return (high >= F.lit(limit)) | (low < F.lit(LEAST).cast(SUM))


def _file_sums(lines: DataFrame, earlier: DataFrame, limit: int) -> DataFrame:
    """One row per subscriber, month and file, with the traffic ``before`` the file, whether
    the limit was ``reached`` in an earlier batch, and whether it ``may`` be in this file."""
    zero = F.lit(0).cast(SUM)
    files = lines.groupBy(*KEY, "src_path").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.sum("flow").cast(SUM).alias("flow"),
        # no running sum in the file lies outside these two
        F.sum(F.least("flow", F.lit(0))).cast(SUM).alias("low"),
        F.sum(F.greatest("flow", F.lit(0))).cast(SUM).alias("high"),
    )
    previous = Window.partitionBy(*KEY).orderBy("file_mtime", "src_path").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce("before", zero) + F.coalesce(F.sum("flow").over(previous), zero)
    found = files.join(earlier, KEY, "left").withColumns({
        "before": before.cast(SUM), "reached": F.coalesce("reached", F.lit(False)),
    })
    # a sum that decides before the file was decided by an earlier line
    open_before = ~F.col("reached") & ~_decides(F.col("before"), F.col("before"), limit)
    within = _decides(F.col("before") + F.col("low"), F.col("before") + F.col("high"), limit)
    return found.withColumn("may", open_before & within)


def _alerts(lines: DataFrame, files: DataFrame, limit: int) -> DataFrame:
    """The first line of each subscriber and month whose sum reaches the limit.

    Only lines of files in which that may happen are put in order."""
    near = lines.drop("file_mtime").join(files.where("may").select(*KEY, "src_path", "file_mtime", "before"), [*KEY, "src_path"])
    in_file = Window.partitionBy(*KEY, "src_path").orderBy("line_offset").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("before") + F.sum("flow").over(in_file)).cast(SUM)
    reached = near.withColumn("total", total).where(_decides(F.col("total"), F.col("total"), limit))
    line = reached.groupBy(*KEY).agg(F.min(F.struct("file_mtime", *LINE_KEY, "total")).alias("line"))
    total = F.col("line.total")
    fits = total.between(F.lit(LEAST).cast(SUM), F.lit(MOST).cast(SUM))
    failure = F.raise_error(F.concat(F.lit("monthly traffic outside 64 bits: "), "number")).cast("long")
    return line.select(
        *KEY, "line.src_path", "line.line_offset", F.when(fits, total.cast("long")).otherwise(failure).alias("total_flow")
    )


def _watch(checkpoint: str, output: str, limit: int):
    def take_batch(batch: DataFrame, batch_id: int) -> None:
        """Add up the batch's traffic and publish the alerts that its lines bring."""
        spark = batch.sparkSession
        labelled = labelled_once(batch, keep=[*LINE_KEY, "file_mtime"]).select(
            *LINE_KEY, "file_mtime", subscriber_number("phone").alias("number"), "up_flow", "down_flow", "reason"
        ).persist()
        try:
            used = first_copies(landed_files(labelled), f"{checkpoint}/deliveries", batch_id)
            used = used.where("day is not null").select("src_path", F.trunc("day", "month").alias("month"))
            months = [row.month for row in used.select("month").distinct().collect()]
            if not months:
                return
            flow = F.col("up_flow").cast("decimal(20,0)") + F.col("down_flow").cast("decimal(20,0)")
            lines = labelled.where("reason is null").join(used, "src_path").select(
                *LINE_KEY, "file_mtime", *KEY, flow.alias("flow")
            )
            earlier = _earlier_sums(spark, f"{checkpoint}/sums", months, batch_id)
            files = cut_lineage(_file_sums(lines, earlier, limit))
            alerts = cut_lineage(_alerts(lines, files, limit))
            append_batch(alerts, output, batch_id, "month")
            hits = alerts.select(*KEY, F.lit(True).alias("hit"))
            sums = files.join(hits, KEY, "left").select(
                *KEY, "flow", (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")
            )
            whole = batch_id % FULL_EVERY == 0
            if whole:
                sums = sums.unionByName(earlier.withColumnRenamed("before", "flow"))
            sums = sums.groupBy(*KEY).agg(F.sum("flow").cast(SUM).alias("flow"), F.max("reached").alias("reached"))
            append_batch(sums.withColumn("whole", F.lit(whole)), f"{checkpoint}/sums", batch_id, "month", "whole")
        finally:
            labelled.unpersist()

    return take_batch


def quota_alert_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str, limit: int,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish an alert for each subscriber number and month whose traffic reaches ``limit`` bytes.

    The alert comes in the batch that brings the line with which the sum, over valid
    lines in order of arrival, is first at least the limit. A later fall below it changes
    nothing. Lines without a produced day are ignored. A sum outside 64 bits before the
    alert stops the stream with an error. Read the alerts with ``quota_alerts``."""
    if limit <= 0:
        raise ValueError("the data limit must be positive")
    lines = landing_lines(spark, landing, max_files_per_trigger, options)
    return start(lines.writeStream.foreachBatch(_watch(checkpoint, output, limit)), f"{checkpoint}/stream", trigger)


def quota_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The published alerts: ``number, month, src_path, line_offset, total_flow``."""
    alerts = read_state(spark, output, ALERT_COLUMNS)
    return alerts.select(*KEY, *LINE_KEY, "total_flow").distinct()
