"""Finding benchmark items inside documents, small edits included.

1. Items and documents become sequences of word hashes. An item of ``n`` words may
   be found with up to ``k`` edited words. ``k`` edits touch at most ``3k`` of its
   runs of three words, so of any ``3k + 1`` runs one survives: each item is looked
   up by its ``3k + 1`` rarest runs, and a hit places an item-sized window.
2. Window and item are embedded by the CGK random walk: a pointer moves over the
   words, and at each step a random bit that depends on the step and the word says
   whether it advances. Equal runs of words bring two walks back together after an
   edit, so a small edit distance becomes a small Hamming distance.
3. Each repetition uses a new walk and samples some of its positions. A window goes
   on if all sampled positions agree in any repetition; the number of repetitions
   follows from the recall wanted.
4. The exact word edit distance decides.

Items of a few words are found only as they are: by the hash of their whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.words import WordHasher, alphanumeric, character_kinds, mix, run_hashes, slices, text_buffers

RUN = 3  # words in a run that places a window
LEAST_WORDS = 8  # an edit makes another phrase of a shorter item, so it is looked for word for word
SAMPLED = 2  # positions of a walk that must agree
ITEMS_IN_BLOCK = 20_000  # items sent to the tasks at once
MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, edits int, n_words int"


def edits_allowed(words: int, share: float) -> int:
    """Edited words that an item of ``words`` words may have."""
    return max(0, min(int(share * words), (words - RUN) // RUN))


def repetitions(share: float, recall: float) -> int:
    """Walks needed to reach ``recall`` for windows with a ``share`` of edited words.

    After an edit two walks differ for a few steps on average; about three
    positions in a hundred differ for each hundredth of edited words."""
    agree = max(0.05, 1 - 3 * share) ** SAMPLED
    return max(1, int(np.ceil(np.log(1 - recall) / np.log(1 - agree)))) if agree < 1 else 1


def walk_samples(words: np.ndarray, first: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the sampled positions of the CGK walk over each window of ``words``.

    The walk over ``n`` words has ``2n`` steps; past the end it reads a blank.
    The sampled steps depend on ``n`` and the seed alone."""
    place = np.zeros(first.size, np.int64)
    result = np.zeros(first.size, np.uint64)
    steps = 2 * length
    chosen = [mix(length.astype(np.uint64) + np.uint64(977 * seed + k)) % np.maximum(steps, 1).astype(np.uint64) for k in range(SAMPLED)]
    padded = np.append(words, np.uint64(0))
    last = int(max((c.max() for c in chosen if c.size), default=-1)) + 1
    odd = mix(np.arange(last, dtype=np.uint64) + np.uint64(1_000_003 * (seed + 1))) | np.uint64(1)
    for step in range(last):
        inside = place < length
        word = np.where(inside, padded[np.minimum(first + place, words.size)], np.uint64(0))
        for c in chosen:
            here = c == step
            result[here] = mix(result[here] * np.uint64(31) + word[here])
        # word hashes are evenly spread, so the top bit of a product with an odd number is random
        place += ((word * odd[step]) >> np.uint64(63)).astype(np.int64)
    return result


def window_edits(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and that part's bounds."""
    cost = np.zeros(region.size + 1, np.int64)
    begin = np.arange(region.size + 1)
    for i, word in enumerate(item.tolist(), 1):
        swap, drop = cost[:-1] + (region != word), cost[1:] + 1
        best = np.concatenate([[i], np.minimum(swap, drop)])
        origin = np.concatenate([[0], np.where(swap <= drop, begin[:-1], begin[1:])])
        # words added inside the region cost one each: a running minimum of cost - position
        slope = best - np.arange(best.size)
        lowest = np.minimum.accumulate(slope)
        source = np.maximum.accumulate(np.where(slope == lowest, np.arange(best.size), 0))
        cost, begin = lowest + np.arange(best.size), origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def entries(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of equal hashes, as places in ``wanted`` and in the sorted ``known``."""
    low, high = np.searchsorted(known, wanted, "left"), np.searchsorted(known, wanted, "right")
    times = high - low
    before = np.cumsum(times) - times
    return np.repeat(np.arange(wanted.size), times), np.repeat(low - before, times) + np.arange(times.sum())


@dataclass
class ItemIndex:
    """Benchmark items as word hashes, with the runs that place them and their sampled walks."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    allowed: np.ndarray
    runs: np.ndarray  # sorted run hashes, with the item and the place in the item of each
    run_item: np.ndarray
    run_place: np.ndarray
    walks: list[np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted sequence hashes, and their items

    @staticmethod
    def build(ids: list[int], texts: list[str], share: float, recall: float) -> ItemIndex:
        hashes, _, _, rows = WordHasher(alphanumeric(), character_kinds())(*text_buffers(pa.array(texts, pa.large_string())))
        length = np.diff(rows)
        runs = run_hashes(hashes, RUN)
        kinds, code, count = np.unique(runs, return_inverse=True, return_counts=True)
        found, item, place = [], [], []
        for i in np.flatnonzero(length >= LEAST_WORDS).tolist():
            own = np.arange(rows[i], rows[i + 1] - RUN + 1)
            own = own[np.argsort(count[code[own]], kind="stable")][: RUN * edits_allowed(length[i], share) + 1]
            found.append(runs[own])
            item.append(np.full(own.size, i))
            place.append(own - rows[i])
        joined = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((found, np.uint64), (item, int), (place, int))]
        order = np.argsort(joined[0], kind="stable")
        walks = [walk_samples(hashes, rows[:-1], length, seed) for seed in range(repetitions(share, recall))]
        allowed = np.array([edits_allowed(n, share) for n in length.tolist()], dtype=int)
        short = {}
        for n in range(1, LEAST_WORDS):
            own = np.flatnonzero(length == n)
            if own.size:
                whole = run_hashes(hashes, n)[rows[own]]
                by_hash = np.argsort(whole, kind="stable")
                short[n] = whole[by_hash], own[by_hash]
        return ItemIndex(np.array(ids), hashes, rows[:-1], length, allowed, *(x[order] for x in joined), walks, short)


class Matcher:
    """Finds the items of an index in buffers of texts."""

    def __init__(self, index: ItemIndex):
        self.index = index
        self.hasher = WordHasher(alphanumeric(), character_kinds())
        self.filter = np.zeros(1 << 22, dtype=bool)
        for hashes in (index.runs, *(whole for whole, _ in index.short.values())):
            self.filter[hashes >> np.uint64(42)] = True

    def windows(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first word of each window placed by a run that the item has too."""
        index, runs = self.index, run_hashes(words, RUN)
        at = np.flatnonzero(self.filter[runs >> np.uint64(42)])
        hit, entry = entries(index.runs, runs[at])
        at = at[hit]
        item, start = index.run_item[entry], at - index.run_place[entry]
        row = np.searchsorted(rows, at, "right") - 1
        inside = (at + RUN <= rows[row + 1])
        start = np.maximum(start, rows[row])
        pairs = np.unique(np.stack([start[inside], item[inside]], axis=1), axis=0)
        return pairs[:, 1], pairs[:, 0]

    def short_items(self, words: np.ndarray, rows: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """First place of each short item in each row, as edits (none) and bounds by (row, item)."""
        found = {}
        for n, (whole, items) in self.index.short.items():
            runs = run_hashes(words, n)
            at = np.flatnonzero(self.filter[runs >> np.uint64(42)])
            hit, entry = entries(whole, runs[at])
            at, item = at[hit], items[entry]
            row = np.searchsorted(rows, at, "right") - 1
            inside = at + n <= rows[row + 1]
            at, item, row = at[inside], item[inside], row[inside]
            first = np.unique(row * self.index.ids.size + item, return_index=True)[1]
            for r, i, a in zip(row[first].tolist(), item[first].tolist(), at[first].tolist()):
                found[r, i] = 0, a, a + n
        return found

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
        """(row, item, first byte, end byte, edits, words) of each item found in each row."""
        index = self.index
        words, firsts, ends, rows = self.hasher(data, bounds)
        item, start = self.windows(words, rows)
        row = np.searchsorted(rows, start, "right") - 1
        length = np.minimum(index.length[item], rows[row + 1] - start)
        near = np.zeros(item.size, dtype=bool)
        for seed, walks in enumerate(index.walks):
            # the sampled steps follow the item's length, also where the text ends early
            own = np.flatnonzero(~near & (length == index.length[item]))
            near[own] = walk_samples(words, start[own], length[own], seed) == walks[item[own]]
        near |= length < index.length[item]
        best = self.short_items(words, rows)
        for i in np.flatnonzero(near).tolist():
            key = int(row[i]), int(item[i])
            if best.get(key, (1,))[0] == 0:
                continue
            n, k = int(index.length[item[i]]), int(index.allowed[item[i]])
            own = index.words[index.first[item[i]] : index.first[item[i]] + n]
            low, high = max(int(rows[key[0]]), int(start[i]) - k), min(int(rows[key[0] + 1]), int(start[i]) + n + k)
            if high - low < n - k:
                continue
            edits, a, b = window_edits(own, words[low:high])
            if edits <= k and edits < best.get(key, (k + 1,))[0]:
                best[key] = edits, low + a, low + b
        return [
            (r, i, int(firsts[a]), int(ends[b - 1]), edits, int(index.length[i]))
            for (r, i), (edits, a, b) in sorted(best.items())
        ]


def _blocks(benchmark: DataFrame):
    ids, texts = [], []
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_IN_BLOCK:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = 0.99) -> DataFrame:
    """Benchmark items that occur in documents with at most a ``share`` of their words edited.

    Words are runs of letters and digits, A-Z read as a-z, so layout, punctuation
    and case do not hide an item. In scripts written without spaces, such as Chinese
    or Thai, each character is a word. The items are a stated query set: they are held
    against every document in blocks of ``ITEMS_IN_BLOCK``.

    Returns one row per document and item found: ``doc_id``, ``item_id``, ``start``
    and ``end`` (code points, end exclusive), ``edits`` and ``n_words`` (the item's).
    Items with fewer than ``LEAST_WORDS`` words are found only without edits, at their
    first place in a document. Items without words are not looked for;
    null and empty documents have no match. An item id that repeats is looked for
    with each of its texts.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for ids, texts in _blocks(benchmark):
        index = ItemIndex.build(ids, texts, share, recall)

        def search(batches, index=index):
            matcher = Matcher(index)
            for batch in batches:
                data, bounds = text_buffers(batch.column(1))
                keys, out = batch.column(0).to_pylist(), []
                for first, last in slices(bounds, 1 << 20):
                    part = bounds[first : last + 1]
                    own, part = data[part[0] : part[-1]], part - part[0]
                    for row, item, a, b, edits, words in matcher.matches(own, part):
                        point = lambda end: int(((own[part[row] : end] & 0xC0) != 0x80).sum())
                        out.append((keys[first + row], int(index.ids[item]), point(a), point(b), edits, words))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.int32()] * 2)],
                        names=["doc_id", "item_id", "start", "end", "edits", "n_words"],
                    )

        found = found.unionByName(source.mapInArrow(search, MATCH_SCHEMA))
    return found


def _clean(text: Column, index: ItemIndex) -> Column:
    """Whether each text holds no item of ``index``."""

    @F.arrow_udf("boolean")
    def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(index)
        for column in columns:
            data, bounds = text_buffers(column)
            kept = np.ones(len(column), dtype=bool)
            for first, last in slices(bounds, 1 << 20):
                part = bounds[first : last + 1]
                found = matcher.matches(data[part[0] : part[-1]], part - part[0])
                kept[[first + match[0] for match in found]] = False
            yield pa.array(kept)

    return clean(text)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = 0.99) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns kept.

    Items are found as in ``find_benchmark_items``. Each row is judged by its own
    text, whatever its ``doc_id``."""
    for ids, texts in _blocks(benchmark):
        docs = docs.where(_clean(F.col("text"), ItemIndex.build(ids, texts, share, recall)))
    return docs
