"""The n-gram join equals a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowtally.llm import ngram_join
from flowtally.llm.ngram_join import SharedFragments, ngram_components


def ngrams(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent, size):
    """Set size and smallest linked id of each row; ids may repeat or be null."""
    sets = [ngrams(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((doc, len(s), least.get(find(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=repr)


def made_up_texts(rng, families, copies, longest):
    """Families of texts made up for the test, each a base text with a few words changed."""
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.randint(1, longest))
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, len(text) // 20])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("percent,size,rows_in_block", [(90, 3, 5_000), (80, 5, 5_000), (90, 3, 3)])
def test_join_equals_all_pairs(spark, monkeypatch, percent, size, rows_in_block):
    monkeypatch.setattr(ngram_join, "ROWS_IN_BLOCK", rows_in_block)
    rng = random.Random(percent + rows_in_block)
    texts = made_up_texts(rng, 60, 12, 300)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((tuple(r) for r in ngram_components(docs, percent, size).collect()), key=repr)
    assert got == brute_force(rows, percent, size)


def test_odd_rows_are_documents_of_their_own(spark):
    long = " ".join(f"x{i}" for i in range(30_000))
    rows = [
        (1, "a b c d e"), (None, "A b\tc d\ne"), (1, None), (2, ""), (3, " \n"), (4, "a b"), (4, "a  B"), (9, long),
        (7, long + " y"), (None, "q r s t"), (None, "q r s t"), (5, "é b c"), (6, "É b c"),
    ]
    docs = spark.createDataFrame([(*r, "de", 0) for r in rows], "doc_id long, text string, id string, n int")
    got = sorted((tuple(r) for r in ngram_components(docs, 90, 3).collect()), key=repr)
    assert got == brute_force(rows, 90, 3)
    assert ngram_components(docs.limit(0), 90, 3).collect() == []


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        keys = SharedFragments(percent)
        for _ in range(3000):
            n = int(rng.integers(1, 120))
            whole = np.unique(rng.integers(0, 1 << 63, n + 20, dtype=np.uint64) * np.uint64(2))
            a = np.sort(rng.permutation(whole)[:n])
            b = np.sort(np.concatenate([rng.permutation(a)[: n - int(rng.integers(0, 1 + n // 8))], np.setdiff1d(whole, a)[: int(rng.integers(0, 2 + n // 9))]]))
            common, union = np.intersect1d(a, b).size, np.union1d(a, b).size
            if 100 * common >= percent * union and common < union:
                assert np.intersect1d(keys(a), keys(b)).size
