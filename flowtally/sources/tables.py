"""Parquet tables of usage data kept in one folder.

``flow_lines``
    One row per line of the landed usage files: ``src_path``, ``line_offset``
    (byte offset in the file), ``file_mtime`` and the raw ``value``.
``flow_records``
    Typed records ``phone, up_flow, down_flow`` as the sort job keys them.
``prefix_areas``
    Dictionary ``prefix -> area, area_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_LINES = "flow_lines"
FLOW_RECORDS = "flow_records"
PREFIX_AREAS = "prefix_areas"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines table: ``src_path, line_offset, file_mtime, value``."""
    return load_table(spark, folder, FLOW_LINES)


def flow_records(spark: SparkSession, folder: str) -> DataFrame:
    """The typed records table: ``phone, up_flow, down_flow``."""
    return load_table(spark, folder, FLOW_RECORDS)


def prefix_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix dictionary: ``prefix, area, area_name``."""
    return load_table(spark, folder, PREFIX_AREAS)
