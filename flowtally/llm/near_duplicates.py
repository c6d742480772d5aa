"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Two documents are linked when their sets of word shingles have at least a given
Jaccard similarity. The steps:

1. Each text becomes the set of its distinct shingles and a signature of
   ``b``-bit MinHash values. Documents with equal sets form one class, and only
   the class's smallest id goes on.
2. The signature is split into chunks. If two signatures differ in fewer
   positions than there are chunks times (allowed errors + 1), some chunk has at
   most the allowed errors. Every way to leave out that many positions of a chunk
   gives a key, so such a pair meets under at least one key.
3. Rows that meet and whose signatures are close form families (connected
   components). A family holds every possible partner of its members.
4. Inside a family, links are confirmed on the full shingle sets. Components of
   the confirmed links are the result.

Groups above a size limit are compared block by block, so no pair is dropped and
no task holds an unbounded group.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.grouping import by_group, connected_components, in_block_pairs, spread, whole_groups
from flowtally.llm.storing import small_side, stored
from flowtally.llm.words import WordHasher, mix, shingle_sets, slices, space_separated, text_buffers

CHUNK = 5  # signature positions in a chunk
ERRORS = 1  # differing positions allowed in a chunk
MISSED = 3e-5  # share of pairs just at the threshold that may share no key
ROWS_IN_BLOCK = 10_000  # signatures compared in one task
SHINGLES_IN_BLOCK = 1_000_000  # shingles of the sets compared in one task


def chunks_for(similarity: float, missed: float = MISSED) -> int:
    """Chunks needed so that a pair at ``similarity`` shares no key with probability ``missed``."""
    found = sum(
        len(list(combinations(range(CHUNK), e))) * (1 - similarity) ** e * similarity ** (CHUNK - e)
        for e in range(ERRORS + 1)
    )
    return max(1, int(np.ceil(np.log(missed) / np.log(max(1 - found, 1e-12)))))


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a non-empty shingle set."""
    least = np.full(multipliers.size, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, shingles.size, 1 << 15):
        np.minimum(least, (multipliers[:, None] * shingles[None, at : at + (1 << 15)]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per chunk and choice of left-out positions, for each signature (row)."""
    values = signatures.astype(np.uint64)
    keys = []
    for first in range(0, signatures.shape[1], CHUNK):
        for kept in combinations(range(CHUNK), CHUNK - ERRORS):
            key = np.full(len(values), len(keys) + 1, np.uint64)
            for k in kept:
                key = mix(key) + values[:, first + k]
            keys.append(mix(key))
    return np.stack(keys, axis=1)


def _sketches(docs: DataFrame, shingle_words: int, positions: int) -> DataFrame:
    def sketch(batches):
        hasher = WordHasher(space_separated())
        multipliers = np.random.default_rng(7).integers(1, 1 << 63, positions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            sizes, low, high, signatures = [], [], [], []
            for first, last in slices(bounds, 1 << 20):
                part = bounds[first : last + 1]
                hashes, _, _, rows = hasher(data[part[0] : part[-1]], part - part[0])
                for shingles in shingle_sets(hashes, rows, shingle_words):
                    digest = np.frombuffer(hashlib.blake2b(shingles, digest_size=16).digest(), np.int64)
                    sizes.append(shingles.size)
                    low.append(digest[0])
                    high.append(digest[1])
                    signatures.append(signature(shingles, multipliers).tobytes() if shingles.size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "low", "high", "signature"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, low long, high long, signature binary")


def _signature_links(classes: DataFrame, positions: int) -> DataFrame:
    """Spanning links between classes that share a key and have close signatures."""

    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                found = signature_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, positions))
                ends = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "signature", "keys"])

    def link(batches):
        for table, bounds in whole_groups(batches, ["key", "_low", "_high"]):
            sizes = np.diff(bounds)
            ids = table.column("id").to_numpy()
            signatures = table.column("signature")
            low, high = [], []
            for group in np.flatnonzero(sizes > 1).tolist():
                first, last = int(bounds[group]), int(bounds[group + 1])
                own = np.frombuffer(b"".join(signatures.slice(first, last - first).to_pylist()), np.uint16).reshape(-1, positions)
                label = spread(last - first, lambda i, rest: (own[rest] != own[i]).sum(axis=1) * 2 <= positions)
                moved = np.flatnonzero(label != np.arange(last - first))
                high.append(ids[first + moved])
                low.append(ids[first + label[moved]])
            if high:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(high)), pa.array(np.concatenate(low))], names=["a", "b"])

    postings = classes.mapInArrow(keys, "id long, signature binary, keys array<long>").select(
        "id", "signature", F.explode("keys").alias("key")
    )
    crowded = (
        postings.groupBy("key").count().where(F.col("count") > ROWS_IN_BLOCK)
        .select("key", F.ceil(F.col("count") / ROWS_IN_BLOCK).alias("blocks"))
    )
    crowded = small_side(stored(crowded, "crowded-keys"))
    postings = postings.join(crowded, "key", "left")
    postings = in_block_pairs(postings, F.coalesce("blocks", F.lit(1).cast("long")), F.xxhash64("id"))
    grouped = by_group(postings.select("key", "_low", "_high", "id", "signature"), ["key", "_low", "_high"], "id")
    return grouped.mapInArrow(link, "a long, b long")


class _Sets:
    """Shingle sets of a group, compared one against many."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([s.size for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(codes.max() + 1, dtype=bool)
        self._hold(np.arange(len(sets)))

    def _hold(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.flat = np.concatenate([self.codes[i] for i in rows.tolist()])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[rows])[:-1]])

    def near(self, i: int, rest: np.ndarray) -> np.ndarray:
        if rest.size * 2 < self.rows.size:
            self._hold(rest)
        self.marked[self.codes[i]] = True
        common = np.add.reduceat(self.marked[self.flat], self.starts, dtype=np.int64)[np.searchsorted(self.rows, rest)]
        self.marked[self.codes[i]] = False
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[rest] - common)


def _confirmed_links(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Spanning links between documents of a family whose full sets are similar enough."""

    def link(batches):
        hasher = WordHasher(space_separated())
        for table, bounds in whole_groups(batches, ["family", "_low", "_high"]):
            ids = table.column("id").to_numpy()
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                sets: list[np.ndarray] = []
                for batch in table.slice(first, last - first).to_batches():
                    data, ends = text_buffers(batch.column(batch.schema.get_field_index("text")))
                    for low, high in slices(ends, 1 << 20):
                        part = ends[low : high + 1]
                        hashes, _, _, rows = hasher(data[part[0] : part[-1]], part - part[0])
                        sets += shingle_sets(hashes, rows, shingle_words)
                label = spread(len(sets), _Sets(sets, percent).near)
                moved = np.flatnonzero(label != np.arange(len(sets)))
                if moved.size:
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first + moved]), pa.array(ids[first + label[moved]])], names=["a", "b"])

    return by_group(texts, ["family", "_low", "_high"], "id").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Words
    are split at white space (space, 0x09-0x0D) with A-Z read as a-z.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (whether the document is that smallest one). A null, empty or blank
    text has an empty set and is linked with nothing. Texts shorter than
    ``shingle_words`` have one shingle, the whole sequence. Rows with the same
    doc_id count as one document. A null doc_id is linked with nothing and kept.
    """
    positions = CHUNK * chunks_for(percent / 100)
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = stored(_sketches(source, shingle_words, positions), "sketches")
    filled = sketches.where("n_shingles > 0 and id is not null")
    smallest = filled.groupBy("low", "high").agg(F.min("id").alias("rep"))
    members = stored(filled.join(smallest, ["low", "high"]).select("id", "rep", "n_shingles", "signature"), "classes")
    classes = members.where("id = rep").dropDuplicates(["id"])
    families = connected_components(_signature_links(classes.select("id", "signature"), positions))
    families = stored(families.join(classes.select("id", "n_shingles"), "id"), "families")
    blocks = families.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count("*") / ROWS_IN_BLOCK, F.sum("n_shingles") / SHINGLES_IN_BLOCK)
        ).alias("blocks")
    )
    families = stored(
        families.join(blocks, "component").select("id", F.col("component").alias("family"), "blocks"), "families"
    )
    texts = source.join(small_side(families), "id").dropDuplicates(["id"])
    texts = in_block_pairs(texts, F.col("blocks"), F.xxhash64("id")).select("family", "_low", "_high", "id", "text")
    found = connected_components(_confirmed_links(texts, percent, shingle_words))
    component = found.select(F.col("id").alias("rep"), "component")
    named = members.join(component, "rep", "left").select("id", F.coalesce("component", "rep").alias("component")).distinct()
    out = sketches.select("id", "n_shingles").join(named, "id", "left")
    return out.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays, one without an id only if no row of
    its group has one. Ids may repeat or be null; rows are then told apart by a key of their own."""
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("id")).count()
    if ids.where("count > 1 or id is null").isEmpty():  # the ids tell the rows apart, so no copy of the rows is needed
        groups = near_duplicates(docs, percent, shingle_words)
        dropped = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id")), "dropped")
        return docs.join(small_side(dropped), F.col("doc_id").cast("long") == F.col("_dropped_id"), "left_anti")
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*(F.col(f"`{n}`") for n in docs.columns)).alias("row"))
    keyed = stored(keyed, "rows")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), percent, shingle_words)
    others = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("key"), "component_id"), "others")
    members = others.unionByName(others.select(F.col("component_id").alias("key"), "component_id").distinct())
    named = keyed.select("key", F.col("row.doc_id").alias("id")).join(small_side(members), "key")
    named = stored(named, "members")
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    staying = named.groupBy("component_id").agg(first.alias("first")).select("first.key")
    dropped = stored(named.join(small_side(staying), "key", "left_anti").select("key"), "dropped")
    return keyed.join(small_side(dropped), "key", "left_anti").select("row.*")
