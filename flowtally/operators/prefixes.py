"""Look numbers up in a plan whose prefixes have different lengths and times of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.sources.storage import cut_lineage

# A plan with more entries than this is joined by shuffle, not broadcast.
MAX_BROADCAST_ENTRIES = 1_000_000


def _valid(entry: Column, day: Column) -> Column:
    return (entry["valid_from"] <= day) & (entry["valid_to"].isNull() | (day < entry["valid_to"]))


def longest_prefix(df: DataFrame, plan: DataFrame, number: str, day: str, value: str) -> DataFrame:
    """Add ``value`` of the ``plan`` entry with the longest prefix of ``number`` valid on ``day``.

    ``plan`` has ``prefix``, ``valid_from``, ``valid_to`` (the first day after it, null for
    no end) and ``value``. Of equally long prefixes the latest ``valid_from`` counts. Null
    if no entry fits. ``df`` must have one row per ``number`` and ``day``; its rows stay one
    each.

    The entries of a prefix are brought together in one row. Each length that prefixes
    have is then one join on equal keys that keeps the rows as they are, so rows are
    neither multiplied nor grouped again."""
    entries = plan.groupBy("prefix", "valid_from").agg(F.max(F.struct("valid_to", value)).alias("_e")).select(
        "prefix", F.struct("valid_from", "_e.valid_to", F.col(f"_e.{value}").alias("value")).alias("_entry")
    )
    prefixes = cut_lineage(entries.groupBy("prefix").agg(F.collect_list("_entry").alias("_entries")))
    length = F.char_length("prefix")
    # as many rows as prefixes have lengths
    sizes = prefixes.groupBy(length.alias("length")).agg(F.sum(F.size("_entries")).alias("entries")).orderBy(F.desc("length"))
    held = []
    for n, size in sizes.where("length is not null").collect():
        starts = prefixes.where(length == n).select(F.col("prefix").alias("_start"), F.col("_entries").alias(f"_held{n}"))
        if size <= MAX_BROADCAST_ENTRIES:
            starts = F.broadcast(starts)
        df = df.join(starts, F.substring(number, 1, n) == F.col("_start"), "left").drop("_start")
        held.append(f"_held{n}")
    found = [F.array_max(F.filter(entries, lambda e: _valid(e, F.col(day)))) for entries in held]
    last = F.coalesce(*found)["value"] if found else F.lit(None).cast(plan.schema[value].dataType)
    return df.withColumn(value, last).drop(*held)
