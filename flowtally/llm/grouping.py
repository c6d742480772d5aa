"""Linking rows inside groups that are spread over tasks, and connected components.

Groups reach the tasks by a shuffle on numeric group columns and are processed
one after the other from sorted rows. A group above a size limit is cut into
blocks, and every pair of blocks goes to a task of its own, so that no task holds
an unbounded group and no pair of rows is left out. A task returns a spanning
forest (fewer links than rows), never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.storing import stored


def in_block_pairs(rows: DataFrame, blocks: Column, by: Column) -> DataFrame:
    """Give each row the pairs of blocks (``_low``, ``_high``) in which it is compared.

    ``blocks`` is the number of blocks of the row's group, ``by`` the hash that
    picks the row's own block. One block gives one pair."""
    mine = F.pmod(by, blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(mine, other).alias("_low"), F.greatest(mine, other).alias("_high")),
    )
    return rows.withColumn("_pair", F.explode(pairs)).select("*", "_pair._low", "_pair._high").drop("_pair")


def by_group(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Bring the rows of each group into one task, in order within the group."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, order)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []

    def changes(table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            column = np.asarray(table.column(key))
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    def grouped(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        return table, np.concatenate([[0], changes(table), [table.num_rows]])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield grouped(held)
            held = []
        starts = changes(batch)
        if starts.size:  # the last group may go on in the next batch
            last = int(starts[-1])
            yield grouped([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield grouped(held)


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each item's connected component.

    ``near(i, others)`` tells which of the ``others`` link with item ``i``. Items
    already reached are not compared again, so a group of close copies costs few
    passes; items without links are compared with all others."""
    label, rest = np.arange(n), np.arange(n)
    while rest.size:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and rest.size:
            linked = near(queue.pop(), rest)
            found = rest[linked]
            if found.size:
                label[found] = root
                queue.extend(found.tolist())
                rest = rest[~linked]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (``a``, ``b``, both long).

    Returns ``id`` and ``component``. Alternates two steps until the links no
    longer change: every node's larger neighbours move to its smallest one, then
    its smaller neighbours do. Each step is a partial minimum and a join, and
    leaves at most as many links as there were."""
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = stored(
            smaller.select("a", F.col("low").alias("b"))
            .unionByName(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
