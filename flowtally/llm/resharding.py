"""Resharding a table with the least data moved, as a minimum-cost flow.

The old shards are the table's data files. Bytes flow from old shards to new ones;
a byte that stays (old shard ``i`` to new shard ``i``) costs nothing, a moved one
costs one. In this network every augmenting path has a single paid edge, so the
optimum is found in one pass: each shard keeps what fits, and what is left over
fills the gaps in order, over at most (old + new) transfers.

Rows travel in blocks (a hash of the id within the old shard), which are dealt to
the transfers largest first, each transfer taking its own bytes. Only files that take part in a transfer are rewritten.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storing import small_side, stored

BLOCKS = 20_000  # blocks over all old shards, at least
OVERHEAD = 16  # bytes of a row besides its text


def equal_capacities(total: int, shards: int) -> list[int]:
    """``total`` bytes over ``shards`` shards, at most one byte apart."""
    return [total * (j + 1) // shards - total * j // shards for j in range(shards)]


def transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, with the fewest bytes moved.

    The capacities must hold all bytes together."""
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards cannot hold all bytes")
    flow = {(i, i): min(size, capacities[i]) for i, size in enumerate(sizes) if i < len(capacities) and size}
    room = [(j, c - flow.get((j, j), 0)) for j, c in enumerate(capacities)]
    gaps = iter([(j, free) for j, free in room if free > 0])
    target, free = next(gaps, (0, 0))
    for i, size in enumerate(sizes):
        left = size - flow.get((i, i), 0)
        while left:
            if not free:
                target, free = next(gaps)
            moved = min(left, free)
            flow[i, target] = moved
            left, free = left - moved, free - moved
    return flow


def deal_blocks(blocks: list[tuple[int, int, int]], flow: dict[tuple[int, int], int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block, bytes).

    The largest blocks go first. A block stays if the bytes that stay still have room
    for it, else it takes its old shard's transfer with the most bytes left. The few
    blocks that fit no transfer whole go last, to the shards with the most room, so
    that sizes stay near equal."""
    staying, leaving = {}, {}
    for (i, j), size in flow.items():
        if i == j:
            staying[i] = size
        else:
            leaving.setdefault(i, []).append((-size, j))
    for heap in leaving.values():
        heapq.heapify(heap)
    room, place, rest = list(capacities), {}, []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        left, j = leaving[old][0] if old in leaving else (0, 0)
        if staying.get(old, 0) >= size:
            staying[old] -= size
            j = old
        elif -left >= size:
            heapq.heapreplace(leaving[old], (left + size, j))
        else:
            rest.append((old, block, size))
            continue
        room[j] -= size
        place[old, block] = j
    roomiest = [(-free, j) for j, free in enumerate(room)]
    heapq.heapify(roomiest)
    for old, block, size in rest:
        used, j = roomiest[0]
        heapq.heapreplace(roomiest, (used + size, j))
        place[old, block] = j
    return place


def row_bytes() -> F.Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD


def reshard(spark: SparkSession, path: str, shards: int, folder: str) -> DataFrame:
    """Move the rows of the Parquet table at ``path`` to ``shards`` shards of near equal bytes.

    A row counts its text's UTF-8 bytes (none if null) plus ``OVERHEAD``. Old files
    that keep all their rows and get no others stay where they are; the rows of all
    others are written under ``folder``, one ``shard=N`` folder for each new shard.

    Returns the table's columns with ``_shard`` and ``_slot``, the row's place in
    its shard, gapless from 0. Rows with the same id stay together if they come from
    one file. An empty table gives no rows.
    """
    docs = spark.read.parquet(path)
    names = docs.columns
    files = max(1, len(docs.inputFiles()))
    split = math.ceil(BLOCKS / files)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(split)).cast("int")
    # the table's own columns stay in one struct, so that no name can clash
    rows = docs.select(
        F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place"), block.alias("block"), row_bytes().alias("bytes"),
    )
    sizes = rows.groupBy("file", "block").agg(F.sum("bytes").alias("bytes"))
    counted = sizes.collect()
    old = {name: i for i, name in enumerate(sorted({r["file"] for r in counted}))}
    blocks = [(old[r["file"]], r["block"], r["bytes"]) for r in counted]
    totals = [0] * len(old)
    for i, _, size in blocks:
        totals[i] += size
    capacities = equal_capacities(sum(totals), shards)
    flow = transfers(totals, capacities)
    place = deal_blocks(blocks, flow, capacities)
    paths = {(i, j) for (i, _), j in place.items() if i != j}
    moving = {i for i, _ in paths} | {j for _, j in paths}
    plan = spark.createDataFrame(
        [(name, b, place[i, b], i in moving) for name, i in old.items() for b in range(split) if (i, b) in place],
        "file string, block int, shard int, moved boolean",
    )
    placed = rows.join(small_side(plan), ["file", "block"])
    placed.where("moved").select("row", "shard").write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(placed.select("row", "shard").schema).parquet(folder).select(
        "row", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    ) if any(i in moving for i in range(len(old))) else placed.where("false").select("row", "shard", "file", "place")
    counts = written.groupBy("shard", "file").count().orderBy("shard", "file").collect()
    before, offsets = {}, []
    for shard, file, count in counts:
        offsets.append((file, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + count
    offsets = small_side(spark.createDataFrame(offsets, "file string, before long"))
    moved = written.join(offsets, "file").select("row.*", F.col("shard").alias("_shard"), (F.col("before") + F.col("place")).alias("_slot"))
    if len(moving & set(old.values())) == len(old):
        return moved
    return moved.unionByName(placed.where("not moved").select("row.*", F.col("shard").alias("_shard"), F.col("place").alias("_slot")))
