"""flowtally: batch and streaming analysis of mobile traffic usage files on Spark.

Layers:

``flowtally.functions``
    Built-in column expressions: line splitting, strict integer parsing,
    prefix routing, output text.
``flowtally.operators``
    DataFrame -> DataFrame operators: parsing and validation, totals,
    tie collapsing, parallel ordering with positions, area routing,
    summaries, rankings and sketches.
``flowtally.sources``
    Text sources and sinks for usage files, parquet tables, shared storage.
``flowtally.plans``
    Whole jobs (sort, count, route, quarantine) and the reports over the
    usage tables.
``flowtally.streaming``
    The same jobs kept current as usage files land.
"""

__version__ = "0.1.0"
