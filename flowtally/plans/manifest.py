"""Compare the files that landed with what the edges announced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.flow_table import DELIVERY_SQL, delivery_of
from flowtally.sources.tables import load_table

EDGE_LINES = "edge_lines"
EDGE_MANIFEST = "edge_manifest"


def check_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per delivery that landed or was announced: ``delivery, n_files, status, complete_at``.

    A landed file is whole if it has the announced numbers of lines and bytes (one byte
    is added per line for its ending). A delivery is ``complete`` if any of its copies is
    whole, from the time ``complete_at`` at which the first such copy landed, else
    ``incomplete``; ``missing`` if no copy landed; ``unannounced`` if the manifest lacks it."""
    files = lines.groupBy("src_path").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.max("file_mtime").alias("landed"),
    ).withColumn("delivery", delivery_of("src_path"))
    announced = manifest.select("delivery", "n_lines", "n_bytes").distinct().withColumn("announced", F.lit(True))
    whole = (F.col("lines") == F.col("n_lines")) & (F.col("bytes") == F.col("n_bytes"))
    compared = files.join(announced, "delivery", "full").groupBy("delivery").agg(
        F.count("src_path").alias("n_files"),
        F.max("announced").alias("announced"),
        F.min(F.when(whole, F.col("landed"))).alias("complete_at"),
    )
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(F.col("n_files") == 0, "missing")
        .when(F.col("complete_at").isNotNull(), "complete")
        .otherwise("incomplete")
    )
    return compared.select("delivery", "n_files", status.alias("status"), "complete_at")


def delivery_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which deliveries of the small edges are complete, damaged, missing or unannounced."""
    return check_deliveries(load_table(spark, folder, EDGE_LINES), load_table(spark, folder, EDGE_MANIFEST))


# --- expected-rows SQL (DuckDB) over views named like the tables -----------------

DELIVERY_CHECK_JOB_SQL = f"""
WITH files AS (
  SELECT {DELIVERY_SQL} AS delivery, count(*) AS lines, sum(strlen(value) + 1) AS bytes, max(file_mtime) AS landed
  FROM edge_lines GROUP BY src_path),
announced AS (SELECT DISTINCT delivery, n_lines, n_bytes FROM edge_manifest)
SELECT delivery, (SELECT count(*) FROM files f WHERE f.delivery = d.delivery) AS n_files,
       CASE WHEN delivery NOT IN (SELECT delivery FROM announced) THEN 'unannounced'
            WHEN delivery NOT IN (SELECT delivery FROM files) THEN 'missing'
            WHEN complete_at IS NOT NULL THEN 'complete' ELSE 'incomplete' END AS status, complete_at
FROM (SELECT delivery FROM files UNION SELECT delivery FROM announced) d
LEFT JOIN (SELECT delivery, min(landed) AS complete_at FROM files JOIN announced USING (delivery)
           WHERE lines = n_lines AND bytes = n_bytes GROUP BY delivery) USING (delivery)
"""
