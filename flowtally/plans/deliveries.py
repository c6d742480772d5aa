"""Delivery checks over the ``flow_lines`` table: files that landed later than
the day they were produced, and files delivered a second time.

Usage files live under a ``dt=YYYY-MM-DD`` folder naming the day they were
produced; a file delivered again carries ``-resend`` before its extension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.areas import area_of_key
from flowtally.operators.parsing import parse_flows, reject_lines
from flowtally.plans.lines import FLOW_REJECTS_SQL, VALID_LINES_SQL
from flowtally.plans.records import AREA_CASE_SQL
from flowtally.sources.tables import flow_lines

# The produced day inside a path, e.g. /landing/flows/dt=2026-10-14/edge07/f.txt.
PRODUCED_DAY = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
# A second delivery: "-resend" right before the file extension.
RESEND_SUFFIX = r"-resend(\.[^./]*)?$"
# The delivery edge: the folder right below the dt= folder, e.g. edge07.
EDGE = r"/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)/"
# Largest number of resent files whose names are broadcast to pick their originals.
MAX_BROADCAST_RESENDS = 1_000_000


def produced_day() -> Column:
    """Day in the path's first ``dt=`` folder; null without one or for an impossible date."""
    day = F.regexp_extract("src_path", PRODUCED_DAY, 1)
    return F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date")


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: ``src_path, file_mtime, n_lines``."""
    return lines.groupBy("src_path").agg(
        F.max("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("n_lines")
    )


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed one or more days after the day in their ``dt=`` folder:
    ``src_path, produced_date, file_mtime, days_late, resent, n_lines``."""
    files = file_summary(flow_lines(spark, folder))
    produced = produced_day()
    late = files.select(
        "src_path",
        produced.alias("produced_date"),
        "file_mtime",
        F.datediff(F.to_date("file_mtime"), produced).alias("days_late"),
        F.col("src_path").rlike(RESEND_SUFFIX).alias("resent"),
        "n_lines",
    )
    return late.where(F.col("days_late") >= 1)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each resent file with its original: both landing times, the delay in
    hours, both line counts, and whether they hold the same lines at the same
    offsets (``same_lines``). A resent file whose original never landed keeps
    null original columns and ``same_lines = false``."""
    lines = flow_lines(spark, folder).select("src_path", "line_offset", "file_mtime", "value")
    is_resend = F.col("src_path").rlike(RESEND_SUFFIX)
    resends = lines.where(is_resend).withColumn(
        "original", F.regexp_replace("src_path", RESEND_SUFFIX, "$1")
    )
    pairs = resends.select(F.col("src_path").alias("resend_path"), "original").distinct()
    names = pairs.select(F.col("original").alias("src_path"))
    if names.count() <= MAX_BROADCAST_RESENDS:
        names = F.broadcast(names)
    originals = lines.where(~is_resend).join(names, "src_path", "left_semi")
    same = (
        resends.alias("r")
        .join(
            originals.alias("o"),
            (F.col("r.original") == F.col("o.src_path"))
            & (F.col("r.line_offset") == F.col("o.line_offset"))
            & (F.col("r.value") == F.col("o.value")),
        )
        .groupBy(F.col("r.src_path").alias("resend_path"))
        .agg(F.count(F.lit(1)).alias("n_same"))
    )
    resend_files = file_summary(resends).select(
        F.col("src_path").alias("resend_path"),
        F.col("file_mtime").alias("resend_mtime"),
        F.col("n_lines").alias("n_resend_lines"),
    )
    original_files = file_summary(originals).select(
        F.col("src_path").alias("original"),
        F.col("file_mtime").alias("original_mtime"),
        F.col("n_lines").alias("n_lines"),
    )
    out = (
        pairs.join(resend_files, "resend_path")
        .join(original_files, "original", "left")
        .join(same, "resend_path", "left")
    )
    # landing times carry no time zone, so their difference needs none either
    delay = F.timestamp_diff("MICROSECOND", F.col("original_mtime"), F.col("resend_mtime")) / F.lit(3_600_000_000)
    same_lines = (
        F.col("n_lines").isNotNull()
        & (F.coalesce(F.col("n_same"), F.lit(0)) == F.col("n_lines"))
        & (F.col("n_resend_lines") == F.col("n_lines"))
    )
    return out.select(
        F.col("original").alias("src_path"),
        "resend_path",
        "original_mtime",
        "resend_mtime",
        delay.cast("double").alias("delay_hours"),
        "n_lines",
        "n_resend_lines",
        same_lines.alias("same_lines"),
    )


def late_lines_by_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery edge and produced day: files, lines, lines in files that
    landed a day or more late, lines in resent copies, and the most days late.

    Lines are first counted per file (one row per file leaves each task),
    then files are summed per edge and day."""
    files = file_summary(flow_lines(spark, folder))
    produced = produced_day()
    edge = F.regexp_extract("src_path", EDGE, 1)
    per_file = files.select(
        F.when(edge != "", edge).alias("edge"),
        produced.alias("produced_date"),
        "n_lines",
        F.datediff(F.to_date("file_mtime"), produced).alias("days_late"),
        F.col("src_path").rlike(RESEND_SUFFIX).alias("resent"),
    )
    return per_file.groupBy("edge", "produced_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.col("days_late") >= 1, F.col("n_lines")).otherwise(F.lit(0))).alias("late_lines"),
        F.sum(F.when(F.col("resent"), F.col("n_lines")).otherwise(F.lit(0))).alias("resent_lines"),
        F.max("days_late").alias("max_days_late"),
    )


def duplicate_lines_by_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery edge: files, lines, distinct line texts, and repeated lines
    (lines whose exact text the same edge already delivered), resent copies
    included.

    Files and texts are counted apart, each from its own distinct rows, so no
    line is copied for a second distinct count and a text repeated millions of
    times is one row per task before the shuffle."""
    lines = flow_lines(spark, folder)
    name = F.regexp_extract("src_path", EDGE, 1)
    edge = F.when(name != "", name).alias("edge")
    files = file_summary(lines).groupBy(edge).agg(F.count("src_path").alias("n_files"), F.sum("n_lines").alias("n_lines"))
    texts = lines.select(edge, "value").distinct().groupBy(F.col("edge").alias("text_edge"))
    counted = files.join(
        texts.agg(F.count("value").alias("n_distinct_lines")), F.col("edge").eqNullSafe(F.col("text_edge"))
    ).drop("text_edge")
    return counted.withColumn("repeated_lines", F.col("n_lines") - F.col("n_distinct_lines"))


def reject_reasons_by_edge(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery edge and reason: invalid lines and the files they sit in,
    to trace bad lines to the edge that produced them."""
    rejects = reject_lines(flow_lines(spark, folder), keep=["src_path"])
    edge = F.regexp_extract("src_path", EDGE, 1)
    tagged = rejects.withColumn("edge", F.when(edge != "", edge))
    return tagged.groupBy("edge", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("src_path").alias("n_files")
    )


def area_totals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and produced day (the ``dt=`` folder): valid lines and their
    upload, download and total volumes. Late files count on the day they
    were produced; resent copies count again, as every valid line does."""
    records = parse_flows(flow_lines(spark, folder), on_error="drop", keep=["src_path"])
    dated = records.select(
        area_of_key("phone").alias("area"),
        produced_day().alias("produced_date"),
        "up_flow",
        "down_flow",
    )
    totals = dated.groupBy("area", "produced_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    return totals.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))



def phone_days_active(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone with valid lines: ``phone, days_active, first_day, last_day``.

    Counts the produced days with traffic, to separate steady subscribers from
    one-off ones. Repeated lines and resent files change nothing; a phone whose
    lines have no produced day has 0 days."""
    records = parse_flows(flow_lines(spark, folder), on_error="drop", keep=["src_path"])
    days = records.select("phone", produced_day().alias("day")).distinct()
    return days.groupBy("phone").agg(
        F.count("day").alias("days_active"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------

LATE_FILES_SQL = r"""
SELECT src_path, produced_date, file_mtime,
       CAST(date_diff('day', produced_date, CAST(file_mtime AS DATE)) AS INTEGER) AS days_late,
       regexp_matches(src_path, '-resend(\.[^./]*)?$') AS resent, n_lines
FROM (
  SELECT src_path, max(file_mtime) AS file_mtime, count(*) AS n_lines,
         TRY_CAST(nullif(regexp_extract(src_path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS produced_date
  FROM flow_lines GROUP BY src_path)
WHERE date_diff('day', produced_date, CAST(file_mtime AS DATE)) >= 1
"""
RESENT_FILES_SQL = r"""
WITH r AS (
  SELECT *, regexp_replace(src_path, '-resend(\.[^./]*)?$', '\1') AS original
  FROM flow_lines WHERE regexp_matches(src_path, '-resend(\.[^./]*)?$')),
o AS (
  SELECT * FROM flow_lines WHERE NOT regexp_matches(src_path, '-resend(\.[^./]*)?$')),
rf AS (SELECT src_path AS resend_path, any_value(original) AS original,
              max(file_mtime) AS resend_mtime, count(*) AS n_resend_lines FROM r GROUP BY src_path),
of AS (SELECT src_path AS original, max(file_mtime) AS original_mtime, count(*) AS n_lines
       FROM o WHERE src_path IN (SELECT original FROM r) GROUP BY src_path),
s AS (SELECT r.src_path AS resend_path, count(*) AS n_same FROM r JOIN o
        ON r.original = o.src_path AND r.line_offset = o.line_offset AND r.value = o.value
      GROUP BY r.src_path)
SELECT rf.original AS src_path, rf.resend_path, of.original_mtime, rf.resend_mtime,
       CAST(epoch_us(rf.resend_mtime) - epoch_us(of.original_mtime) AS DOUBLE) / 3600000000 AS delay_hours,
       of.n_lines, rf.n_resend_lines,
       (of.n_lines IS NOT NULL AND coalesce(s.n_same, 0) = of.n_lines AND rf.n_resend_lines = of.n_lines) AS same_lines
FROM rf LEFT JOIN of USING (original) LEFT JOIN s USING (resend_path)
"""
LATE_LINES_BY_EDGE_SQL = r"""
SELECT edge, produced_date, count(*) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN days_late >= 1 THEN n_lines ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(sum(CASE WHEN resent THEN n_lines ELSE 0 END) AS BIGINT) AS resent_lines,
       max(days_late) AS max_days_late
FROM (
  SELECT nullif(regexp_extract(src_path, '/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)/', 1), '') AS edge,
         produced_date, n_lines,
         CAST(date_diff('day', produced_date, CAST(file_mtime AS DATE)) AS INTEGER) AS days_late,
         regexp_matches(src_path, '-resend(\.[^./]*)?$') AS resent
  FROM (
    SELECT src_path, max(file_mtime) AS file_mtime, count(*) AS n_lines,
           TRY_CAST(nullif(regexp_extract(src_path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS produced_date
    FROM flow_lines GROUP BY src_path))
GROUP BY edge, produced_date
"""
DUPLICATE_LINES_BY_EDGE_SQL = r"""
SELECT edge, count(DISTINCT src_path) AS n_files, count(*) AS n_lines,
       count(DISTINCT value) AS n_distinct_lines, count(*) - count(DISTINCT value) AS repeated_lines
FROM (SELECT nullif(regexp_extract(src_path, '/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)/', 1), '') AS edge,
             src_path, value FROM flow_lines)
GROUP BY edge
"""
REJECT_REASONS_BY_EDGE_SQL = f"""
SELECT nullif(regexp_extract(src_path, '/dt=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/([^/]+)/', 1), '') AS edge,
       reason, count(*) AS n_lines, count(DISTINCT src_path) AS n_files
FROM ({FLOW_REJECTS_SQL}) GROUP BY 1, 2
"""
AREA_TOTALS_BY_DAY_SQL = f"""
SELECT area, produced_date, count(*) AS n_lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS total_flow
FROM (SELECT {AREA_CASE_SQL} AS area, up_flow, down_flow,
             TRY_CAST(nullif(regexp_extract(src_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS produced_date
      FROM ({VALID_LINES_SQL}))
GROUP BY area, produced_date
"""
PHONE_DAYS_ACTIVE_SQL = f"""
SELECT phone, count(DISTINCT day) AS days_active, min(day) AS first_day, max(day) AS last_day
FROM (SELECT phone, TRY_CAST(nullif(regexp_extract(src_path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS day
      FROM ({VALID_LINES_SQL}))
GROUP BY phone
"""
