"""Word collocations of each language by the stripes pattern.

A stripe belongs to a prefix of up to three words and counts the words that follow it.
Tasks build the stripes of their texts and cut them by next word, so that the stripe of a
frequent prefix is shared out; parts of the same stripe are merged elementwise. The stripe
of the empty prefix counts the words themselves. Merged stripes give everything: how often
a phrase occurs (the entry of its last word), the number of all words (the total of the
empty prefix) and the longer phrases that a phrase may be a mere part of.

A phrase is at least as frequent as any phrase around it. So two passes over the texts do:
the first counts words and pairs, the second longer phrases whose pairs are all frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.grouping import by_group
from flowtally.llm.storing import small_side, stored
from flowtally.llm.words import WordHasher, mix, slices, text_buffers

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORDS_IN_STRIPES = 700_000  # words of which a task builds stripes at once
ENTRIES_HELD = 1_500_000  # stripe entries that a task gathers before it merges them
BYTES_IN_GROUP = 8 << 20  # text per group of stripes; its merged entries fit in a task
PARTS = 16  # parts of a stripe, by next word
FILTER_BITS = 26  # the filter of frequent pairs has 2**26 bits, 8 MB, for any corpus

STRIPES = "group long, prefixes array<long>, sizes array<long>, nexts array<long>, counts array<long>"
ENTRIES = "prefix long, next long, id long, n long"


def _extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Id of the phrase ``prefix word``; its two lowest bits hold its length, 0 for four words."""
    length = prefix + np.uint64(1) & np.uint64(3)
    return mix(prefix * np.uint64(31) + word) & ~np.uint64(3) | length


def _words(batches) -> Iterator[tuple]:
    """Words of the texts, about a megabyte at a time: hashes, language ids, whether the
    next word follows in the same piece, text bytes in lower case, first and end bytes."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    ends = np.zeros(256, dtype=bool)
    ends[list(PIECE_ENDS)] = True
    inside = lower.copy()
    inside[0] = 32  # the value of the space, which is part of no word
    inside[[9, 32, *PIECE_ENDS]] = 0
    hasher = WordHasher(inside)
    for batch in batches:
        data, bounds = text_buffers(batch.column(1))
        languages = batch.column(0).to_numpy().view(np.uint64)
        for low, high in slices(bounds, 1 << 20):
            part = bounds[low : high + 1]
            text = data[part[0] : part[-1]]
            hashes, first, end, rows = hasher(text, part - part[0])
            if not hashes.size:
                continue
            pieces = np.concatenate([[0], np.cumsum(ends[text], dtype=np.int64)])
            joined = np.zeros(hashes.size, dtype=bool)
            joined[:-1] = pieces[end[:-1]] == pieces[first[1:]]
            joined[rows[1:][rows[1:] > 0] - 1] = False
            language = np.repeat(languages[low:high], np.diff(rows))
            yield hashes, language, joined, lower[text], first, end


def _packed(prefix: np.ndarray, word: np.ndarray, groups: int) -> pa.RecordBatch:
    """The stripes of these pairs, one row per group of stripes."""
    _, at, counts = np.unique(_extend(prefix, word), return_index=True, return_counts=True)
    prefix, word = prefix[at], word[at]
    part = word >> np.uint64(60)
    group = (mix(prefix) % np.uint64(groups) + part % np.uint64(PARTS) * np.uint64(max(1, groups // PARTS))) % np.uint64(groups)
    order = np.lexsort((prefix, group))
    prefix, word, counts, group = prefix[order], word[order], counts[order], group[order]
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    stripe = np.flatnonzero(new_group | np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    sizes = np.diff(np.append(stripe, prefix.size))
    row = np.flatnonzero(new_group)
    by_entry = pa.array(np.append(row, prefix.size).astype(np.int32))
    by_stripe = pa.array(np.append(np.searchsorted(stripe, row), stripe.size).astype(np.int32))
    lists = [(by_stripe, prefix[stripe]), (by_stripe, sizes), (by_entry, word), (by_entry, counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[row].view(np.int64)), *(pa.ListArray.from_arrays(ends, pa.array(a.view(np.int64))) for ends, a in lists)],
        names=["group", "prefixes", "sizes", "nexts", "counts"],
    )


def _merged(texts: DataFrame, pairs, groups: int, least: int) -> DataFrame:
    """Entries of the merged stripes that occur ``least`` times, and the totals of the empty prefixes.

    ``pairs`` turns words into pairs of prefix and next word. A total has the next word 0."""

    def build(batches):
        held, n = [], 0
        for words in _words(batches):
            held += pairs(*words[:3])
            n += words[0].size
            if n >= WORDS_IN_STRIPES:
                yield _packed(*(np.concatenate(a) for a in zip(*held)), groups)
                held, n = [], 0
        if held and sum(p.size for p, _ in held):
            yield _packed(*(np.concatenate(a) for a in zip(*held)), groups)

    def compact(parts):
        prefix, word, counts = (np.concatenate(a) for a in zip(*parts))
        ids = _extend(prefix, word)
        order = np.argsort(ids)
        first = np.flatnonzero(np.concatenate([[True], ids[order][1:] != ids[order][:-1]]))
        return prefix[order[first]], word[order[first]], np.add.reduceat(counts[order], first)

    def entries(parts):
        prefix, word, counts = compact(parts)
        empty = prefix & np.uint64(3) == 0
        languages, at = np.unique(prefix[empty], return_inverse=True)
        totals = np.zeros(languages.size, np.int64)
        np.add.at(totals, at, counts[empty])
        often = counts >= least
        prefix, word, counts = prefix[often], word[often], counts[often]
        zeros = np.zeros(languages.size, np.uint64)
        columns = [(prefix, languages), (word, zeros), (_extend(prefix, word), zeros), (counts, totals)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a.view(np.int64), b.view(np.int64)])) for a, b in columns], names=["prefix", "next", "id", "n"]
        )

    def merge(batches):
        group, held, size, compacted = None, [], 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                number = batch.column(0)[row].as_py()
                if held and number != group:
                    yield entries(held)
                    held, size, compacted = [], 0, 0
                group = number
                prefixes, sizes, nexts, counts = (np.asarray(batch.column(c)[row].values) for c in range(1, 5))
                held.append((np.repeat(prefixes, sizes).view(np.uint64), nexts.view(np.uint64), counts))
                size += nexts.size
                if size >= compacted + ENTRIES_HELD:
                    held = [compact(held)]
                    size = compacted = held[0][0].size
        if held:
            yield entries(held)

    return by_group(texts.mapInArrow(build, STRIPES), ["group"], "group").mapInArrow(merge, ENTRIES)


def _words_and_pairs(hashes, languages, joined):
    follows = np.flatnonzero(joined)
    return [(languages, hashes), (_extend(languages[follows], hashes[follows]), hashes[follows + 1])]


def _slot(ids: np.ndarray) -> np.ndarray:
    return ids >> np.uint64(64 - FILTER_BITS)


def _frequent(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size that knows all ``ids`` (and may take others for them)."""
    slot = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")))
    rows = ids.groupBy(F.shiftright(slot, 6).alias("at")).agg(bits.alias("bits")).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint8)


def _known(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = _slot(ids)
    return bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0


def _longer(bitmap):
    """Pairs of prefix and next word for phrases of three and four words whose pairs are frequent."""

    def pairs(hashes, languages, joined):
        first = np.flatnonzero(joined)
        often = np.zeros(hashes.size + 2, dtype=bool)
        often[first] = _known(bitmap.value, _extend(_extend(languages[first], hashes[first]), hashes[first + 1]))
        at = np.flatnonzero(often[:-1] & often[1:])
        two = _extend(_extend(languages[at], hashes[at]), hashes[at + 1])
        four = often[at + 2]
        return [(two, hashes[at + 2]), (_extend(two[four], hashes[at[four] + 2]), hashes[at[four] + 3])]

    return pairs


def _spellings(texts: DataFrame, bitmap) -> DataFrame:
    """``word, spelling`` of the words in the filter."""

    def spell(batches):
        for hashes, _, _, text, first, end in _words(batches):
            words, at = np.unique(hashes, return_index=True)
            known = _known(bitmap.value, words)
            spelled = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(first[at[known]].tolist(), end[at[known]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words[known].view(np.int64)), pa.array(spelled, pa.string())], names=["word", "spelling"])

    return texts.mapInArrow(spell, "word long, spelling string").dropDuplicates(["word"])


def _phrases(entries: DataFrame) -> DataFrame:
    """``language, words, n`` of all frequent phrases: each prefix is a phrase or a language itself."""
    length = F.col("id").bitwiseAND(3)
    level = entries.where(length == 1).select("id", F.col("prefix").alias("language"), F.array("next").alias("words"), "n")
    phrases = level
    for n in (2, 3, 0):
        shorter = level.select(F.col("id").alias("prefix"), "language", "words")
        longer = entries.where((length == n) & (F.col("id") != 0)).join(shorter, "prefix")
        level = longer.select("id", "language", F.concat("words", F.array("next")).alias("words"), "n")
        phrases = phrases.unionByName(level)
    return phrases.drop("id")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the lowest-scoring cut: ``language, words, a, l, r, score``."""
    lookup = lambda name: phrases.select("language", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = phrases.where(F.size("words") > 1).select(
        "language", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    )
    cuts = cuts.withColumns({
        "l_words": F.slice("words", 1, F.col("k")), "r_words": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    })
    cuts = cuts.join(lookup("l"), ["language", "l_words"]).join(lookup("r"), ["language", "r_words"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    best = cuts.groupBy("language", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("language", "words", "a", "cut.l", "cut.r", "cut.score")


def _around(phrases: DataFrame) -> DataFrame:
    """How often the most frequent longer phrase around a phrase occurs: ``language, words, around``.

    It is enough to look at phrases with one more word, as none around those is more frequent."""
    longer = phrases.where(F.size("words") > 2)
    shorter = [F.slice("words", first, F.size("words") - 1) for first in (1, 2)]
    return longer.select("language", F.explode(F.array(*shorter)).alias("words"), "n").groupBy("language", "words").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together most.

    Reads ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z are read as a-z.
    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and
    tabs; phrases lie within a piece. A phrase must occur ``least`` times. Of all cuts into
    two parts that occur l and r times, the one with the lowest score 2,000,000 a / (l + r)
    counts. A phrase goes if a longer one around it has ``share`` % of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of the language's
    words. Equal scores are ordered by ``a``, then by phrase. Null and empty texts have no
    words, repeated rows count as often as they are there, an empty table gives no rows."""
    spark: SparkSession = docs.sparkSession
    lang = F.coalesce("lang", F.lit("und"))
    language = F.xxhash64(lang).bitwiseAND(-4)
    texts = docs.select(language.alias("language"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // BYTES_IN_GROUP
    short = stored(_merged(texts, _words_and_pairs, groups, least), "short-phrases")
    pairs = spark.sparkContext.broadcast(_frequent(short.where(F.col("id").bitwiseAND(3) == 2)))
    long = stored(_merged(texts, _longer(pairs), groups, least), "long-phrases")
    phrases = stored(_phrases(short.where("next <> 0").unionByName(long)), "phrases")

    kept = _scored(phrases).join(_around(phrases), ["language", "words"], "left")
    kept = stored(kept.where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * share)).drop("around"), "kept")
    words = kept.select(F.explode("words").alias("word")).distinct()
    used = spark.sparkContext.broadcast(_frequent(words.select(F.col("word").alias("id"))))
    spellings = stored(_spellings(texts, used), "spellings")
    spelled = kept.select("language", "words", F.posexplode("words").alias("at", "word")).join(small_side(spellings), "word")
    spelled = spelled.groupBy("language", "words").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("s"))
    spelled = spelled.select("language", "words", F.array_join("s.spelling", " ").alias("phrase"))
    totals = short.where("next = 0").groupBy(F.col("prefix").alias("language")).agg(F.sum("n").alias("n"))
    names = docs.select(language.alias("language"), lang.alias("lang")).distinct()
    ranked = kept.join(spelled, ["language", "words"]).join(totals, "language").join(names, "language")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
