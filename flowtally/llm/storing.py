"""Intermediate results on shared storage, and joins that broadcast only when small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.sources.storage import fresh_folder

# Most rows of a few numbers each that a join sends whole to every executor.
BROADCAST_ROWS = 500_000

# Bytes of rows that Spark hands to Python at once; bounds a task's memory for long texts.
BATCH_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

# Bytes of a Parquet row group; a task holds one in memory when it writes, and one column of it when it reads.
ROW_GROUP = 16 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hold Arrow batches at ``BATCH_BYTES`` for the actions inside; then restore the setting."""
    before = spark.conf.get(BATCH_KEY)
    spark.conf.set(BATCH_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_KEY, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and return it as read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation."""
    folder = fresh_folder(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows, else as it is.

    ``df`` should hold a few numeric columns and be cheap to count."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
