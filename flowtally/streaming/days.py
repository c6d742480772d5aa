"""Close each produced day's traffic totals when the day ends, as files land.

Files are taken in the order in which they landed. The first copy of a delivery counts,
later copies are ignored. A file is on time if it landed before the end of its produced
day; its valid lines count for that day. Valid lines of other files go to a late output.
Once a file shows that a day is over, the day's totals are published and never change.
All this is settled for whole files, so only lines that are counted or set aside are read.

The stream's checkpoint folder holds Spark's own progress (``stream``), the deliveries
seen and the sums per phone of every batch, both split by day, so that a batch reads the
state of its own days only. Everything written carries its batch number. A batch that is
repeated after a stop writes the same rows again, and readers take them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.operators.parsing import parse_flows
from flowtally.plans.daily_usage import day_in, with_sums
from flowtally.plans.deliveries import produced_day
from flowtally.plans.flow_table import delivery_of, file_names
from flowtally.sources.storage import cut_lineage, list_names, path_exists
from flowtally.sources.text import cut_files
from flowtally.streaming.jobs import LINE_KEY, RECORD, landing_files, start

DELIVERY_COLUMNS = "delivery string, src_path string, file_mtime timestamp_ntz, day date, batch_id long"
SUM_COLUMNS = "phone string, n_lines long, up_flow long, down_flow long, day date, batch_id long"
DAY_COLUMNS = "day date, n_phones long, n_lines long, up_flow long, down_flow long, total_flow long, batch_id long"
LATE_COLUMNS = "src_path string, line_offset long, day date, phone string, up_flow long, down_flow long, batch_id long"
# Batch number of the days that are closed after the last file; comes before every batch.
AT_THE_END = -1


def read_state(spark: SparkSession, path: str, columns: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def append_batch(rows: DataFrame, path: str, batch_id: int, *split: str) -> None:
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("append").partitionBy(*split, "batch_id").parquet(path)


def landed_files(lines: DataFrame) -> DataFrame:
    """The files of a batch of lines or files, ``src_path, file_mtime, day``, fixed for several uses."""
    files = lines.groupBy("src_path").agg(F.max("file_mtime").alias("file_mtime"))
    return cut_lineage(files.withColumn("day", produced_day()))


def first_copies(files: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Those of a batch's ``files`` whose delivery had not arrived before, first copies only.

    Remembers their deliveries under ``state``. Returns ``src_path, day`` for a join."""
    arrived = files.groupBy("day", delivery_of("src_path").alias("delivery")).agg(
        F.min(F.struct("file_mtime", "src_path")).alias("file")
    ).select("delivery", "file.src_path", "file.file_mtime", "day")
    days = [row.day for row in files.select("day").distinct().collect()]  # calendar days, so few
    seen = read_state(files.sparkSession, state, DELIVERY_COLUMNS).where(day_in(days) & (F.col("batch_id") < batch_id))
    new = file_names(arrived.join(seen.select("delivery"), "delivery", "left_anti"), arrived.columns)
    append_batch(new, state, batch_id, "day")
    return new.select("src_path", "day")


def _closed(spark: SparkSession, output: str, batch_id: int) -> list[dt.date]:
    published = read_state(spark, f"{output}/days", DAY_COLUMNS).where(F.col("batch_id") < batch_id)
    return [row.day for row in published.select("day").distinct().collect()]  # one row per calendar day


def day_totals(sums: DataFrame) -> DataFrame:
    """One row per day from the sums per phone of all batches, of which some may be there twice."""
    # rows that are alike and rows of one phone lie together, so they move once for both steps
    together = sums.repartition("day", "phone").distinct()
    return with_sums(together, ["day", "phone"], F.col("n_lines")).groupBy("day").agg(
        F.count("*").alias("n_phones"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )


def _publish(spark: SparkSession, checkpoint: str, output: str, days: list[dt.date], batch_id: int) -> None:
    """Sum up ``days`` over all batches so far and append them to the published days."""
    if not days:
        return
    totals = day_totals(read_state(spark, f"{checkpoint}/sums", SUM_COLUMNS).where(day_in(days)))
    append_batch(totals.withColumn("total_flow", F.col("up_flow") + F.col("down_flow")), f"{output}/days", batch_id)


def _open_days(spark: SparkSession, checkpoint: str, closed: list[dt.date]) -> list[dt.date]:
    folders = [name.partition("=")[2] for name in list_names(spark, f"{checkpoint}/sums") if name.startswith("day=")]
    return [day for day in map(dt.date.fromisoformat, folders) if day not in closed]


def _close_days(checkpoint: str, output: str):
    def take_batch(batch: DataFrame, batch_id: int) -> None:
        """Count the batch's files, set late lines aside and publish the days that are over."""
        spark = batch.sparkSession
        landed = landed_files(batch)
        latest = landed.agg(F.max("file_mtime")).first()[0]
        if latest is None:
            return
        closed = _closed(spark, output, batch_id)
        files = batch.join(first_copies(landed, f"{checkpoint}/deliveries", batch_id), "src_path")
        on_time = F.col("file_mtime") < F.date_add("day", 1).cast("timestamp_ntz")
        on_time = F.coalesce(on_time, F.lit(False)) & ~day_in(closed)
        late = parse_flows(cut_files(files.where(~on_time)), on_error="drop", keep=[*LINE_KEY, "day"])
        append_batch(late.select(*LINE_KEY, "day", *RECORD), f"{output}/late", batch_id)
        counted = parse_flows(cut_files(files.where(on_time).select("day", "_content")), on_error="drop", keep=["day"])
        append_batch(with_sums(counted, ["day", "phone"], F.lit(1)), f"{checkpoint}/sums", batch_id, "day")
        over = [day for day in _open_days(spark, checkpoint, closed) if day < latest.date()]
        _publish(spark, checkpoint, output, over, batch_id)

    return take_batch


def day_close_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Publish each produced day's totals once, when a file shows that the day is over.

    Read them with ``closed_days``, and with ``late_lines`` the valid lines that came too
    late for their day or have none. A file that was on time but is read only after its
    day was published is late too. ``close_remaining_days`` ends the input."""
    files = landing_files(spark, landing, max_files_per_trigger, options)
    return start(files.writeStream.foreachBatch(_close_days(checkpoint, output)), f"{checkpoint}/stream", trigger)


def close_remaining_days(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Publish the days that are still open, after the stream has ended and no file will follow."""
    closed = [row.day for row in closed_days(spark, output).select("day").collect()]
    _publish(spark, checkpoint, output, _open_days(spark, checkpoint, closed), AT_THE_END)


def closed_days(spark: SparkSession, output: str) -> DataFrame:
    """The published days: ``day, n_phones, n_lines, up_flow, down_flow, total_flow``."""
    return read_state(spark, f"{output}/days", DAY_COLUMNS).drop("batch_id").distinct()


def late_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines set aside: ``src_path, line_offset, day, phone, up_flow, down_flow``."""
    return read_state(spark, f"{output}/late", LATE_COLUMNS).drop("batch_id").distinct()
