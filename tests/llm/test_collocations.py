"""Collocations equal those of a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flowtally.llm import collocations as C


def brute_force(rows, least, share, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        inside = any(
            l == lang and len(w) > len(words) and 100 * n >= share * a
            and any(w[i : i + len(words)] == words for i in range(len(w) - len(words) + 1))
            for (l, w), n in frequent.items()
        )
        if not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
            found.append((lang, " ".join(words), a, l, r, totals[lang], score))
    out = []
    for lang in totals:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        out += [(f[0], rank, *f[1:]) for rank, f in enumerate(own[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_a_plain_count(spark, monkeypatch, small):
    if small:  # many groups, and stripes merged bit by bit
        for name, value in {"WORDS_IN_STRIPES": 50, "ENTRIES_HELD": 100, "BYTES_IN_GROUP": 500}.items():
            monkeypatch.setattr(C, name, value)
    rng = random.Random(5)
    words = ["a", "b", "the", "éa", "É", "x\x00y", "ab-c", "Zz"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("one two three four five", "de")] * 40 + [("two three", "de")] * 5 + [(None, "de"), ("", "it"), (" . ", "it")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, language string").repartition(3)
    got = sorted(tuple(r) for r in C.collocations(docs, least=8, top=40).collect())
    assert got == brute_force(rows, 8, 80, 40)
    assert C.collocations(docs.limit(0)).collect() == []
