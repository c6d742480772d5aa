"""Total orders over traffic records, with positions computed in parallel.

The report order is heaviest first: ``total_flow`` descending, then ``phone``
ascending (code-point order; Spark compares strings as UTF-8 bytes, which
orders code points the same way), then ``up_flow`` ascending. Distinct records
are totally ordered by it, since ``down_flow = total_flow - up_flow``.

A global ``row_number()`` runs in a single task. ``with_position`` instead
range-partitions and sorts in parallel, materialises the sorted partitions
once on reliable storage (the sampled range bounds are then fixed), counts
rows per partition, and adds each partition's running offset to the row's
index within its partition. Only one small row per partition (and per group)
leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.sources.storage import cut_lineage

# Bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def record_order(prefix: list[str | Column] | None = None) -> list[Column]:
    """The report order, optionally preceded by grouping columns (ascending)."""
    lead = [F.col(c).asc() if isinstance(c, str) else c for c in (prefix or [])]
    return [*lead, F.col("total_flow").desc(), F.col("phone").asc(), F.col("up_flow").asc()]


def spread_ties(df: DataFrame, name: str = "_tie") -> DataFrame:
    """Add a tie-breaker that differs between identical rows.

    Range partitioning puts equal sort keys in one partition; appending this
    column to a sort key lets a heavily repeated record spread over several
    tasks. Taken right after the scan, its values are the same on every
    recomputation of the scan.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def with_position(
    df: DataFrame,
    order: list[Column],
    within: list[str] | None = None,
    name: str = "pos",
) -> DataFrame:
    """Sort ``df`` by ``within`` (ascending) then ``order`` and add the 1-based
    position ``name``, counted per ``within`` group (over everything if None).

    ``within`` must have few distinct values (areas, say): one small row per
    partition and group goes into the broadcast offset table. Rows keep the
    sorted partitions' order.
    """
    within = list(within or [])
    keys = [*(F.col(c).asc() for c in within), *order]
    sorted_df = cut_lineage(df.orderBy(*keys))
    indexed = sorted_df.withColumns(
        {
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    per_part = indexed.groupBy("_part", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    running = Window.partitionBy(*within).orderBy("_part") if within else Window.orderBy("_part")
    offsets = per_part.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", *within, "_before", "_first")
    # one row per (partition, group): bounded by partitions x groups
    positioned = indexed.join(F.broadcast(offsets), ["_part", *within])
    # the broadcast join streams the sorted partitions in order, so no re-sort
    return positioned.select(
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias(name), *df.columns
    )


def top_n(df: DataFrame, n: int, order: list[Column], name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Each task keeps only its own best ``n`` rows before anything is shuffled
    (TakeOrderedAndProject), so the final step sees at most ``n`` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(
    df: DataFrame, n: int, group: list[str], order: list[Column], name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank.

    The row-number filter becomes a partial per-task top-n before the shuffle
    (WindowGroupLimit), so a group's rows never gather in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def sort_flows(
    df: DataFrame, order: list[Column] | None = None, position: str | None = None
) -> DataFrame:
    """Records (with ``total_flow``) in report order, or ``order``.

    Without ``position`` this is a plain parallel sort (range partitions,
    each sorted). With ``position`` a 1-based column of that name is added;
    repeated rows get consecutive positions.
    """
    keys = list(order or record_order())
    if position is None:
        return df.orderBy(*keys)
    spread = spread_ties(df, "_tie")
    out = with_position(spread, [*keys, F.col("_tie").asc()], name=position)
    return out.drop("_tie")


def sort_within_area(df: DataFrame, order: list[Column] | None = None, area: str = "area") -> DataFrame:
    """Records ordered by ``area`` and, within an area, by report order.

    Range partitioning on ``(area, order)`` spreads a large area over many
    tasks; each task's rows are sorted, so part files written in name order
    hold each area's rows in order.
    """
    keys = [F.col(area).asc(), *(order or record_order())]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
