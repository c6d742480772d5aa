"""Aggregations over traffic records: per-phone totals, per-area and
per-prefix summaries, rankings and hot keys.

All sums use 64-bit integers; under ANSI mode a sum that leaves that range
fails the query instead of wrapping. Every aggregation here is algebraic, so
Spark combines rows inside each task before the shuffle and a phone that
holds a large share of the lines reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.areas import area_of_key, is_short_key
from flowtally.functions.fields import fail_when
from flowtally.operators.ordering import top_n, top_n_per_group, with_position


def _one() -> F.Column:
    return F.lit(1)


def totals_by_phone(records: DataFrame, count_name: str = "n_records") -> DataFrame:
    """One row per phone (compared exactly): ``count_name``, ``up_flow``,
    ``down_flow`` and ``total_flow``."""
    return (
        records.groupBy("phone")
        .agg(
            F.count(_one()).alias(count_name),
            F.sum("up_flow").alias("up_flow"),
            F.sum("down_flow").alias("down_flow"),
        )
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )


def group_summary(
    records: DataFrame,
    by: list[str],
    count_name: str = "n_records",
    phones: bool = True,
    volumes: bool = True,
) -> DataFrame:
    """Per ``by`` group: row count, distinct phones, and volume sums.

    The distinct-phone count is planned as a two-level aggregation, on
    ``(by, phone)`` first, so a group with few keys (five areas, say) is
    never counted in a single task.
    """
    per_phone = records.groupBy(*by, "phone").agg(
        F.count(_one()).alias("_n"),
        F.sum("up_flow").alias("_up"),
        F.sum("down_flow").alias("_down"),
    )
    aggs = [F.sum("_n").cast("long").alias(count_name)]
    if phones:
        aggs.append(F.count(_one()).alias("n_phones"))
    if volumes:
        aggs += [F.sum("_up").alias("up_flow"), F.sum("_down").alias("down_flow")]
    out = per_phone.groupBy(*by).agg(*aggs)
    if volumes:
        out = out.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    return out


def phone_totals_with_area(records: DataFrame) -> DataFrame:
    """Per-phone totals plus the phone's area (a phone's text fixes its area)."""
    totals = totals_by_phone(records)
    checked = totals.where(
        fail_when(is_short_key("phone"), F.concat(F.lit("phone shorter than the area prefix: "), F.col("phone")))
    )
    return checked.withColumn("area", area_of_key("phone"))


def top_phones(totals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` phones with the largest ``total_flow`` (ties by phone), with ``rank``."""
    order = [F.col("total_flow").desc(), F.col("phone").asc()]
    return top_n(totals, n, order, name="rank").withColumn("rank", F.col("rank").cast("int"))


def top_phones_per_area(totals_with_area: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest phones of each area with their 1-based ``rank``."""
    order = [F.col("total_flow").desc(), F.col("phone").asc()]
    return top_n_per_group(totals_with_area, n, ["area"], order, name="rank")


def rank_within_area(totals_with_area: DataFrame) -> DataFrame:
    """Every phone's competition rank by ``total_flow`` within its area, and
    the number of phones in the area.

    ``rank = 1 + phones of the area with a strictly larger total``. Positions
    come from a parallel sort (``with_position``); a tie group's rank is its
    smallest position, found by a partial aggregation and joined back on
    ``(area, total_flow)``, so neither a big area nor a big tie group is
    ranked inside one task.
    """
    order = [F.col("total_flow").desc(), F.col("phone").asc()]
    positioned = with_position(totals_with_area, order, within=["area"], name="_pos")
    firsts = positioned.groupBy("area", "total_flow").agg(F.min("_pos").alias("rank"))
    sizes = positioned.groupBy("area").agg(F.count(_one()).alias("n_phones_in_area"))
    # at most one row per area value: five with the fixed map
    ranked = positioned.join(firsts, ["area", "total_flow"]).join(F.broadcast(sizes), "area")
    return ranked.select("phone", "area", "total_flow", "rank", "n_phones_in_area")


def hot_keys(df: DataFrame, key: str, one_in: int = 100, count_name: str = "n_lines") -> DataFrame:
    """Keys that hold at least ``1/one_in`` of all rows, with their count and
    ``share``. The grand total is a scalar subquery (one partial count per
    task), so no row is paired with another; the threshold is compared in
    exact integers."""
    counts = df.groupBy(key).agg(F.count(_one()).alias(count_name))
    # the grand total comes from the aggregated counts, so the subquery shares
    # the counts' shuffle instead of scanning the input again
    grand = counts.agg(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) * F.lit(one_in) >= grand).select(
        key, count_name, (F.col(count_name) / grand).cast("double").alias("share")
    )
