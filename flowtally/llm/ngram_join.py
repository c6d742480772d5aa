"""Similarity join of documents over their word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes. The order is cut into
fragments, and so is every document's set. The steps:

1. Documents with equal sets form a class, and one document of each goes on.
2. Two similar sets differ in few n-grams. Cut into more fragments than that, they have a
   fragment in common, n-gram for n-gram. Documents that share one are candidates.
3. Each candidate is compared with the first document that shares its fragment. Every
   fragment of the order is counted by tasks of its own; the partial overlaps are added
   up per pair, and the sum tells whether the two are linked. A group of near copies
   thus costs one pair per copy.
4. Candidates that step 3 has left apart are compared with all others of their group,
   block by block, unless they are connected by then.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.grouping import by_group, connected_components, whole_groups
from flowtally.llm.storing import small_side, stored
from flowtally.llm.words import WordHasher, mix, shingle_sets, slices, space_separated, text_buffers

FRAGMENTS = 8  # parts of the global order that are counted apart
ROWS_IN_BLOCK = 5_000  # documents compared in one task
NGRAMS_IN_BLOCK = 1_000_000  # n-grams of the sets compared in one task
GROWTH = 1.25  # upper by lower end of a class of set sizes

Positions = "array<struct<head: long, block: long, need: long>>"


class SharedFragments:
    """Keys that two sets have in common if ``percent`` % of their n-grams are."""

    def __init__(self, percent: int):
        self.percent = percent
        self.sizes = [1]

    def _size_class(self, n: int) -> int:
        while self.sizes[-1] <= n:
            self.sizes.append(max(self.sizes[-1] + 1, int(self.sizes[-1] * GROWTH)))
        return bisect_right(self.sizes, n) - 1

    def _differences(self, size_class: int) -> int:
        """Most n-grams in which two linked sets differ, the smaller one being of this class."""
        self._size_class(self.sizes[size_class])
        n = self.sizes[size_class + 1] - 1
        return (n + 100 * n // self.percent) * (100 - self.percent) // (100 + self.percent)

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        """Keys of a sorted set: one per filled fragment, for its own size class and that of smaller partners.

        There are two fragments more than differences. Empty fragments give keys only if
        so few are filled that a common one might be empty."""
        keys = []
        n = ngrams.size
        for size_class in range(self._size_class(max(1, -(-self.percent * n // 100))), self._size_class(n) + 1):
            most = self._differences(size_class)
            if most == 0:  # equal sets only, which are one class already
                continue
            place = (ngrams >> np.uint64(32)) * np.uint64(most + 2) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            filled = place[first]
            salt = np.uint64(size_class + 1 << 40)
            keys.append(mix(np.add.reduceat(ngrams, first) ^ mix(filled + salt)))
            if filled.size <= most:
                empty = np.setdiff1d(np.arange(most + 2, dtype=np.uint64), filled)
                keys.append(mix(mix(empty + salt)))
        return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _shingled(batch: pa.RecordBatch, hasher: WordHasher, words: int):
    """The n-gram set of each text of a batch, in order."""
    data, bounds = text_buffers(batch.column(batch.schema.get_field_index("text")))
    for first, last in slices(bounds, 1 << 20):
        part = bounds[first : last + 1]
        hashes, _, _, rows = hasher(data[part[0] : part[-1]], part - part[0])
        yield from shingle_sets(hashes, rows, words)


def _lists(arrays: list[np.ndarray], dtype) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([a.size for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype), *arrays]).astype(dtype)))


def _sets(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Size, digest and fragment keys of every document's set."""

    def describe(batches):
        hasher, shared = WordHasher(space_separated()), SharedFragments(percent)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for ngrams in _shingled(batch, hasher, words):
                sizes.append(ngrams.size)
                digests.append(np.frombuffer(hashlib.blake2b(ngrams, digest_size=16).digest(), np.int64))
                keys.append(shared(ngrams).view(np.int64))
            low, high = np.array(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low), pa.array(high), _lists(keys, np.int64)],
                names=["id", "n", "low", "high", "keys"],
            )

    return docs.select("id", "text").mapInArrow(describe, "id long, n long, low long, high long, keys array<long>")


def _fragments(texts: DataFrame, words: int, fragments: int) -> DataFrame:
    """Every text's set cut into ``fragments`` of the global order: ``id, places, fragment, ngrams``."""

    def cut(batches):
        hasher = WordHasher(space_separated())
        edges = np.array([(i << 64) // fragments for i in range(1, fragments)], np.uint64)
        for batch in batches:
            rows, parts, ngrams = [], [], []
            for row, whole in enumerate(_shingled(batch, hasher, words)):
                for part, held in enumerate(np.split(whole, np.searchsorted(whole, edges))):
                    if held.size:
                        rows.append(row)
                        parts.append(part)
                        ngrams.append(held.tobytes())
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(parts, pa.int64()), pa.array(ngrams, pa.binary())],
                names=["id", "places", "fragment", "ngrams"],
            )

    places = texts.schema["places"].dataType.simpleString()
    return texts.select("id", "places", "text").mapInArrow(cut, f"id long, places {places}, fragment long, ngrams binary")


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all rows of a table and the place where each row's begin."""
    column = table.column("ngrams").combine_chunks()
    column = (column.chunk(0) if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint64, (bounds[-1] - bounds[0]) // 8, bounds[0]), (bounds - bounds[0]) // 8


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def _first_links(docs: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of ``pairs`` (``head, head_n, id, n``) that are linked, by partial overlaps of all fragments."""
    both = F.col("head_n") + F.col("n")
    need = F.ceil(F.lit(percent) * both / (100 + percent))
    need = F.when((need - 1) * (100 + percent) >= F.lit(percent) * both, need - 1).otherwise(need).cast("long")
    crowded = pairs.groupBy("head").agg(F.ceil(F.count("*") / ROWS_IN_BLOCK).alias("blocks"))
    wide = stored(crowded.where("blocks > 1"), "crowded")
    members = pairs.join(small_side(wide), "head", "left").select(
        "id", "head", _block(F.coalesce("blocks", F.lit(1).cast("long"))).alias("block"), need.alias("need")
    )
    heads = crowded.select(
        F.col("head").alias("id"), "head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(None).cast("long").alias("need"),
    )
    places = members.unionByName(heads).groupBy("id").agg(F.collect_list(F.struct("head", "block", "need")).alias("places"))
    places = stored(places, "places")

    def count(batches):
        for table, bounds in whole_groups(batches, ["head", "block", "fragment"]):
            ngrams, starts = _flat(table)
            ids, heads, needs = (table.column(c).to_numpy() for c in ("id", "head", "need"))
            pairs, common = [], []
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                head = first + np.flatnonzero(ids[first:last] == heads[first])
                if head.size and last - first > 1:
                    own = ngrams[starts[head[0]] : starts[head[0] + 1]]
                    others = ngrams[starts[first] : starts[last]]
                    found = own[np.minimum(np.searchsorted(own, others), own.size - 1)] == others
                    overlap = np.add.reduceat(found, starts[first:last] - starts[first], dtype=np.int64)
                    overlap[head[0] - first] = 0
                    pairs.append(first + np.flatnonzero(overlap))
                    common.append(overlap[overlap > 0])
            if pairs:
                at = np.concatenate(pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[at]), pa.array(ids[at]), pa.array(needs[at].astype(np.int64)), pa.array(np.concatenate(common))],
                    names=["a", "b", "need", "common"],
                )

    parts = _fragments(docs.join(small_side(places), "id"), words, FRAGMENTS)
    parts = parts.select("id", "fragment", "ngrams", F.explode("places").alias("place")).select("place.*", "fragment", "id", "ngrams")
    counted = by_group(parts, ["head", "block", "fragment"], "id").mapInArrow(count, "a long, b long, need long, common long")
    return counted.groupBy("a", "b", "need").agg(F.sum("common").alias("common")).where("common >= need").select("a", "b")


def _last_links(docs: DataFrame, groups: DataFrame, percent: int, words: int) -> DataFrame:
    """Links that connect documents of a group: ``groups`` has ``id, group, label, apart, blocks``.

    Documents with equal labels are connected already. Those ``apart`` are compared with
    all others, each of which lies in one block."""
    own = _block(F.col("blocks"))
    blocks = F.when(F.col("apart"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    groups = groups.withColumn("places", F.transform(blocks, lambda b: F.struct(
        F.col("group"), b.alias("block"), F.col("label"), F.col("apart"), (b == own).alias("own"))))

    def link(batches):
        for table, bounds in whole_groups(batches, ["group", "block"]):
            ids, labels, apart, own = (table.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "apart", "own"))
            found = []
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                ngrams, starts = _flat(table.slice(first, last - first))
                sizes = np.diff(starts)
                codes = np.unique(ngrams, return_inverse=True)[1]
                marked = np.zeros(codes.size, dtype=bool)
                label, member = labels[first:last].copy(), own[first:last]
                for i in np.flatnonzero(apart[first:last]).tolist():
                    most = np.maximum(sizes, sizes[i]) * percent <= np.minimum(sizes, sizes[i]) * 100
                    if not (most & member & (label != label[i])).any():
                        continue
                    mine = codes[starts[i] : starts[i + 1]]
                    marked[mine] = True
                    common = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)
                    marked[mine] = False
                    near = member & (label != label[i]) & (100 * common >= percent * (sizes + sizes[i] - common))
                    reached, at = np.unique(label[near], return_index=True)
                    found += [(int(ids[first + i]), int(ids[first + j])) for j in np.flatnonzero(near)[at].tolist()]
                    label[np.isin(label, reached)] = label[i]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    parts = _fragments(docs.join(small_side(groups.select("id", "places")), "id"), words, 1)
    parts = parts.select("id", "ngrams", F.explode("places").alias("place")).select("place.*", "id", "ngrams")
    return by_group(parts, ["group", "block"], "id").mapInArrow(link, "a long, b long")


def _components(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``id, n, component`` for ``docs`` with unique ids."""
    sets = stored(_sets(docs, percent, words), "sets")
    filled = sets.where("n > 0")
    equal = filled.groupBy("low", "high").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    equal = small_side(stored(equal.where("copies > 1").drop("copies"), "equal-sets"))
    named = filled.join(equal, ["low", "high"], "left").select("id", "n", F.coalesce("first", "id").alias("first"), "keys")
    postings = named.where("id = first").select("id", "n", F.explode("keys").alias("key"))
    common = postings.groupBy("key").agg(F.min(F.struct("id", "n")).alias("head"), F.count("*").alias("size"))
    common = stored(common.where("size > 1").select("key", F.col("head.id").alias("head"), F.col("head.n").alias("head_n"), "size"), "common-keys")
    shared = stored(postings.join(small_side(common), "key"), "shared-keys")
    possible = F.least("n", "head_n") * 100 >= F.greatest("n", "head_n") * percent
    pairs = stored(shared.where(possible & (F.col("id") != F.col("head"))).select("head", "head_n", "id", "n").distinct(), "pairs")
    links = stored(_first_links(docs, pairs, percent, words), "links")
    found = connected_components(links)

    # groups of three or more that are not connected yet
    label = small_side(stored(found, "labels"))
    rest = shared.where("size > 2").join(label, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    heads = label.select(F.col("id").alias("head"), F.col("component").alias("head_label"))
    rest = rest.join(heads, "head", "left").withColumn("apart", F.col("label") != F.coalesce("head_label", "head"))
    rest = stored(rest.select("key", "head", "id", "n", "label", "apart"), "open-groups")
    open_keys = small_side(stored(rest.where("apart").select("key").distinct(), "open-keys"))
    rest = stored(rest.join(open_keys, "key", "left_semi"), "open-groups")
    groups = connected_components(rest.select(F.col("id").alias("a"), F.col("head").alias("b")))
    ids = rest.groupBy("id").agg(F.max("n").alias("n"), F.max("label").alias("label"), F.max("apart").alias("apart"))
    ids = stored(ids.join(groups, "id").withColumnRenamed("component", "group"), "open-ids")
    sizes = ids.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / ROWS_IN_BLOCK, F.sum("n") / NGRAMS_IN_BLOCK)).alias("blocks")
    )
    later = stored(_last_links(docs, stored(ids.join(sizes, "group"), "open-ids"), percent, words), "links")
    found = connected_components(links.unionByName(later)).select(F.col("id").alias("first"), "component")
    component = named.drop("keys").join(small_side(stored(found, "components")), "first", "left")
    component = component.select("id", F.coalesce("component", "first").alias("component"))
    return sets.select("id", "n").join(component, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def ngram_components(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Connect documents whose sets of ``words``-word n-grams are ``percent`` % alike (Jaccard).

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are split at white
    space (space, 0x09-0x0D) with A-Z read as a-z. A text of fewer words is one n-gram; a
    null, empty or blank text has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest doc_id that links lead to, its own included. Every row
    is a document of its own, also if ids repeat or are null; ``component_id`` is null only
    if no document of the component has an id."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    doubtful = source.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if doubtful.isEmpty():
        found = _components(source.withColumnRenamed("doc_id", "id"), percent, words)
        return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
    rows = stored(source.withColumn("id", F.monotonically_increasing_id()), "rows")
    found = stored(_components(rows.select("id", "text"), percent, words), "found").join(rows.select("id", "doc_id"), "id")
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
