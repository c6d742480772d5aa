"""Prefix trie of conversations, built as a burst trie.

A conversation is the path of its turns' ids. Paths start in one container under the root.
A container with too many turns bursts: its paths move to containers under a longer head,
one for each next turn. Containers are then sorted and swept into nodes, each in one task.
What their top nodes hold is summed up along their heads, which gives the few nodes above.

Equal conversations are one path with a number of members, so a conversation that occurs
a million times is no larger than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.storing import small_side, stored

TURNS_IN_CONTAINER = 50_000
ID_BYTES = 16  # of a turn's id, an MD5 digest
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = """head binary, top boolean, last long, conv_id long, depth long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"""


def _depth(path: str | Column = "path") -> Column:
    return F.floor(F.octet_length(path) / ID_BYTES)


def _start(path: str, turns: str | Column | int) -> Column:
    """The first ``turns`` ids of ``path``."""
    return F.substring(path, F.lit(1), (F.lit(turns) if isinstance(turns, int) else turns) * ID_BYTES)


def share_openings(conversations: DataFrame) -> DataFrame:
    """Turns of every conversation once its opening is that of its hundred: ``conv_id, turns``.

    The first h turns come from the conversation with the number ``conv_id - conv_id % 100``
    (none if there is no such one), the others are its own; h is the CRC-32 of the number
    modulo 6. Turns with equal numbers are ordered by role, then in a fixed order; ``turns``
    holds their ids and the lengths of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), turn_id.alias("id"), F.char_length(text).cast("long").alias("size")).alias("turn"),
    )
    own = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    own = stored(own.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["size"])).alias("turns")), "turns")
    openings = own.where(F.col("conv_id") % 100 == 0).select(
        F.col("conv_id").alias("base"), F.slice("turns", 1, 5).alias("opening")
    )
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    joined = own.withColumns({"h": h.cast("int"), "base": F.col("conv_id") - F.col("conv_id") % 100}).join(
        small_side(openings), "base", "left"
    )
    opening = F.coalesce(F.slice("opening", F.lit(1), F.col("h")), F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))


def _hash_of_ids(batches) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the numbers of each group, joined by commas; keeps one digest at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if k != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(str(number).encode())
            else:
                digest.update(b",%d" % number)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())], names=["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], names=["key", "ends"])


def _paths(conversations: DataFrame) -> DataFrame:
    """Distinct paths with their members: number, smallest id and the digest of all ids."""
    paths = conversations.select(
        "conv_id",
        F.unhex(F.array_join("turns.id", "")).alias("path"),
        F.col("turns.size").alias("sizes"),
    ).withColumn("key", F.md5("path"))
    paths = stored(paths, "paths")
    distinct = paths.groupBy("key").agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("first")
    )
    # a digest over all members in order can only be taken in sequence, so their ids alone go to one task
    members = paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return distinct.join(members.mapInArrow(_hash_of_ids, "key string, ends string"), "key").drop("key")


def _burst(paths: DataFrame, most: int) -> tuple[DataFrame, int]:
    """Heads of the containers that burst, and how deep they reach.

    Level by level, only paths under a head that burst are looked at again."""
    heads, depth = None, 0
    under = paths
    while True:
        head = _start("path", depth)
        sizes = under.where(_depth() >= depth).groupBy(head.alias("head")).agg(
            F.count("*").alias("n"), F.sum(_depth() - depth).alias("turns")
        )
        large = stored(sizes.where((F.col("turns") > most) & (F.col("n") > 1)).select("head"), "large-containers")
        if large.isEmpty():
            return (large if heads is None else heads), depth
        heads = large if heads is None else heads.unionByName(large)
        under = paths.join(small_side(large), _start("path", depth) == F.col("head"), "left_semi")
        depth += 1


def _sweep(batches) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers from their sorted paths."""
    fields = [f.split()[0] for f in NODES.split(",")]
    types = pa.schema([
        ("head", pa.binary()), ("top", pa.bool_()), ("last", pa.int64()), ("conv_id", pa.int64()),
        ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
        ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ])
    head, nodes, stack, before = None, [], [], b""

    def finished() -> pa.RecordBatch:
        # a node: parent, depth, size of its last turn, smallest id, members, children, leaves, saved, ends
        for node in reversed(nodes):
            node[6] = node[6] or 1
            node[7] += (node[4] - 1) * node[2]
            if node[0] is not None:
                parent = nodes[node[0]]
                parent[5] += 1
                parent[6] += node[6]
                parent[7] += node[7]
        rows = [
            (head if i == 0 else None, i == 0, node[2], node[3], node[1], None if i == 0 else nodes[node[0]][3], *node[4:9])
            for i, node in enumerate(nodes)
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, types.field(f).type) for c, f in zip(zip(*rows), fields)], schema=types)

    for batch in batches:
        for new_head, path, sizes, n, first, ends in zip(*(batch.column(c).to_pylist() for c in range(6))):
            top, depth = len(new_head) // ID_BYTES, len(path) // ID_BYTES
            if new_head != head:
                if nodes:
                    yield finished()
                head, before = new_head, new_head
                nodes = [[None, top, sizes[top - 1] if top else 0, first, 0, 0, 0, 0, NO_ENDS]]
                stack = [0]
            common, both = top, min(len(before) // ID_BYTES, depth)
            while common < both and before[common * ID_BYTES : (common + 1) * ID_BYTES] == path[common * ID_BYTES : (common + 1) * ID_BYTES]:
                common += 1
            del stack[common - top + 1 :]
            for d in range(common, depth):
                nodes.append([stack[-1], d + 1, sizes[d], first, 0, 0, 0, 0, NO_ENDS])
                stack.append(len(nodes) - 1)
            for at in stack:
                nodes[at][3] = min(nodes[at][3], first)
                nodes[at][4] += n
            nodes[stack[-1]][8] = ends
            before = path
    if nodes:
        yield finished()


def conversation_trie(conversations: DataFrame, most: int = TURNS_IN_CONTAINER) -> DataFrame:
    """Every node of the prefix trie of ``conversations`` (``conv_id, turns``, see ``share_openings``).

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need not be read
    again if every node of the subtree is read once) and ``ends_sha256`` (of the ids that end
    in the node, ascending and joined by commas). Without conversations there is no node.
    ``most`` is the number of turns above which a container bursts."""
    paths = stored(_paths(conversations), "distinct-paths")
    heads, levels = _burst(paths, most)
    keyed = paths.withColumn("key", F.md5("path"))
    reach = F.least(_depth(), F.lit(levels))
    cut = keyed.select("key", F.explode(F.sequence(F.lit(0).cast("long"), reach)).alias("d"), "path").select(
        "key", "d", _start("path", F.col("d").cast("int")).alias("head")
    )
    cut = cut.join(small_side(heads), "head").groupBy("key").agg((F.max("d") + 1).alias("cut"))
    placed = keyed.join(cut, "key", "left").withColumn("cut", F.coalesce("cut", F.lit(0)).cast("int")).drop("key")
    placed = stored(placed, "placed-paths")
    inside = placed.where(_depth() >= F.col("cut")).select(_start("path", F.col("cut")).alias("head"), "path", "sizes", "n", "first", "ends")
    swept = stored(inside.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, NODES), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if levels == 0:
        return swept.select(columns)

    # the nodes above: what the containers' top nodes and the paths that end above them add up to
    tops = swept.where("top").select(
        "head", "depth", F.col("last").alias("size"), F.col("conv_id").alias("first"), F.col("n_convs").alias("n"),
        F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends"),
    )
    ended = placed.where(_depth() < F.col("cut")).select(
        F.col("path").alias("head"), _depth().alias("depth"), F.lit(0).cast("long").alias("size"), "first", "n",
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), "ends",
    )
    last = F.when(F.col("ends").isNull(), F.col("depth") - 1).otherwise(F.col("depth"))
    parts = tops.unionByName(ended).withColumn("d", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    above = _start("head", F.col("d").cast("int"))
    child = F.when(F.col("d") < F.col("depth"), _start("head", (F.col("d") + 1).cast("int")))
    upper = parts.withColumns({"node": above, "child": child, "end": F.when(F.col("d") == F.col("depth"), F.col("ends"))})
    upper = upper.groupBy("node", "child").agg(*_sums(), F.max("end").alias("end")).groupBy("node").agg(
        *_sums(), F.max("end").alias("end"), F.count("child").alias("n_children")
    )
    # the last turn's length comes from any path through the node
    depth = _depth("node")
    lengths = placed.select("path", "sizes", F.explode(F.sequence(F.lit(0).cast("long"), F.least(_depth(), F.lit(levels)))).alias("d"))
    lengths = lengths.groupBy(_start("path", F.col("d").cast("int")).alias("node")).agg(
        F.first(F.when(F.col("d") > 0, F.get("sizes", (F.col("d") - 1).cast("int"))).otherwise(0)).alias("size")
    )
    upper = stored(upper.join(small_side(heads.withColumnRenamed("head", "node")), "node", "left_semi").join(lengths, "node"), "upper-nodes")
    own = ((F.col("n") - 1) * F.col("size")).alias("own")
    own = upper.select(F.explode(F.transform(F.sequence(F.lit(0).cast("long"), depth), lambda d: _start("node", d.cast("int")))).alias("node"), own)
    upper = upper.join(own.groupBy("node").agg(F.sum("own").alias("own")), "node")
    parent = upper.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    upper = upper.withColumn("parent", F.when(depth > 0, _start("node", (depth - 1).cast("int")))).join(parent, "parent", "left").select(
        F.col("first").alias("conv_id"), depth.alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
        F.col("leaves").alias("n_leaves"), (F.col("saved") + F.col("own")).alias("saved_tokens"), F.coalesce("end", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    tops = swept.where("top").drop("parent_conv_id").withColumn("parent", _start("head", (F.col("depth") - 1).cast("int")))
    tops = tops.join(parent, "parent", "left")
    return swept.where(~F.col("top")).select(columns).unionByName(tops.select(columns)).unionByName(upper)


def _sums() -> list[Column]:
    return [F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
