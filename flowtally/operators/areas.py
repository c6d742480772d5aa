"""Route traffic records to service areas by phone prefix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.areas import (
    AREA_BY_PREFIX,
    DEFAULT_AREA,
    N_AREAS,
    PREFIX_LENGTH,
    area_of_prefix,
    is_short_key,
    key_prefix,
)
from flowtally.functions.fields import fail_when

# A dictionary with more rows than this is joined by shuffle, not broadcast.
MAX_BROADCAST_DICTIONARY_ROWS = 1_000_000
ON_SHORT = ("fail", "default")


def with_prefix(
    df: DataFrame,
    key: str = "phone",
    out: str = "prefix",
    length: int = PREFIX_LENGTH,
    on_short: str = "fail",
) -> DataFrame:
    """Add ``out``, the first ``length`` characters of the key's string form.

    A null key or one shorter than ``length`` fails the query
    (``on_short="fail"``), or keeps its shorter prefix (``"default"``).
    """
    if on_short not in ON_SHORT:
        raise ValueError(f"on_short must be one of {ON_SHORT}, not {on_short!r}")
    if on_short == "fail":
        message = F.concat(
            F.lit(f"routing key shorter than {length} characters: "),
            F.coalesce(F.col(key).cast("string"), F.lit("NULL")),
        )
        df = df.where(fail_when(is_short_key(key, length), message))
    return df.withColumn(out, key_prefix(key, length))


def assign_area(
    df: DataFrame,
    key: str = "phone",
    out: str = "area",
    mapping: Mapping[str, int] = AREA_BY_PREFIX,
    default: int = DEFAULT_AREA,
    on_short: str = "fail",
    keep_prefix: bool = False,
) -> DataFrame:
    """Add ``out``: the area of the key's prefix in the fixed map, else ``default``.

    A literal CASE chain; no join and no shuffle.
    """
    with_p = with_prefix(df, key, "_prefix", on_short=on_short)
    out_df = with_p.withColumn(out, area_of_prefix("_prefix", mapping, default))
    if keep_prefix:
        return out_df.withColumnRenamed("_prefix", "prefix")
    return out_df.drop("_prefix")


def unique_dictionary(table: DataFrame, key: str = "prefix") -> DataFrame:
    """Drop repeated identical dictionary rows and check that each key maps to
    one row, as a lookup map requires; otherwise a join would multiply rows."""
    distinct = table.distinct()
    checked = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return checked.where(
        fail_when(F.col("_n") > 1, F.concat(F.lit("dictionary maps a key twice: "), F.col(key)))
    ).drop("_n")


def join_dictionary(
    df: DataFrame,
    table: DataFrame,
    key: str = "phone",
    prefix_col: str = "prefix",
    value_cols: tuple[str, ...] = ("area", "area_name"),
    on_short: str = "fail",
    max_broadcast_rows: int = MAX_BROADCAST_DICTIONARY_ROWS,
) -> DataFrame:
    """Left-join each row to the dictionary row whose prefix equals the key's
    prefix exactly; adds ``prefix``, ``value_cols`` and ``matched``.

    The dictionary is deduplicated first. It is broadcast only after its
    row count is checked against ``max_broadcast_rows``; a larger one is
    joined by shuffle, where adaptive execution splits skewed prefixes.
    """
    with_p = with_prefix(df, key, "prefix", on_short=on_short)
    dictionary = unique_dictionary(table.select(prefix_col, *value_cols), prefix_col)
    dictionary = dictionary.withColumnRenamed(prefix_col, "prefix").withColumn(
        "matched", F.lit(True)
    )
    if dictionary.count() <= max_broadcast_rows:
        dictionary = F.broadcast(dictionary)
    joined = with_p.join(dictionary, "prefix", "left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def partition_by_area(df: DataFrame, area: str = "area", n: int = N_AREAS) -> DataFrame:
    """Place each row in the partition numbered by its area.

    ``repartitionById`` sends area k to partition k directly (hashing would
    make areas collide); ``n`` must cover every area number, because ids
    wrap modulo ``n``.
    """
    checked = df.where(
        fail_when(
            (F.col(area) < 0) | (F.col(area) >= n),
            F.concat(F.lit(f"area outside 0..{n - 1}: "), F.col(area).cast("string")),
        )
    )
    return checked.repartitionById(n, F.col(area))
