"""Operators without SQL against plain versions that try every possibility."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np

from flowtally.llm.decontamination import edits_allowed, find_benchmark_items
from flowtally.llm.resharding import transfers
from flowtally.llm.secrets import pattern_spans

ASSIGNED = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|[Ss]ecret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SHAPES = [(ASSIGNED, 2, 6), (re.compile("AKIA[A-Z0-9]+"), 0, 20), (re.compile("[0-9a-f]+"), 0, 24)]


def spans_by_position(text: str) -> list[tuple[int, int, int]]:
    """Tries each pattern at each position and goes on after each match, long enough or not."""
    found = []
    for kind, (shape, group, least) in enumerate(SHAPES):
        at = 0
        while at < len(text):
            match = shape.match(text, at)
            if match and len(match.group(group)) >= least:
                found.append((at, kind, match.end()))
            at = match.end() if match else at + 1
    return sorted(found)


def test_patterns_equal_a_search_at_every_position():
    rng = random.Random(8)
    # parts of made-up credentials
    parts = ["password", "PassWord", "secret", "token", "apikey", "api_key", ":", "=", " ", "\t", "'", '"', "AKIA", "Z9" * 7, "X",
             "0f" * 11, "ab", "c", "hunter", "é", "ſ", "K", ".", "-", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert sorted(pattern_spans(text)) == spans_by_position(text), text


def splits(total: int, parts: int):
    """All ways to deal ``total`` bytes to ``parts`` shards."""
    if parts == 1:
        yield (total,)
        return
    for first in range(total + 1):
        yield from ((first, *rest) for rest in splits(total - first, parts - 1))


def fewest_moved(sizes: tuple[int, ...], capacities: tuple[int, ...]) -> int:
    moved = []
    for plan in product(*(list(splits(size, len(capacities))) for size in sizes)):
        if all(sum(column) <= room for column, room in zip(zip(*plan), capacities)):
            moved.append(sum(n for i, row in enumerate(plan) for j, n in enumerate(row) if i != j))
    return min(moved)


def test_transfers_equal_the_best_of_all_plans():
    rng = random.Random(9)
    for _ in range(150):
        sizes = tuple(rng.randrange(5) for _ in range(rng.randrange(1, 4)))
        capacities = [rng.randrange(5) for _ in range(rng.randrange(1, 4))]
        capacities[rng.randrange(len(capacities))] += max(0, sum(sizes) - sum(capacities))
        flow = transfers(list(sizes), capacities)
        for i, size in enumerate(sizes):
            assert sum(n for (old, _), n in flow.items() if old == i) == size
        for j, room in enumerate(capacities):
            assert sum(n for (_, new), n in flow.items() if new == j) <= room
        assert sum(n for (i, j), n in flow.items() if i != j) == fewest_moved(sizes, tuple(capacities))


def fewest_edits(item: list[str], words: list[str]) -> int:
    """Edits between the item and the stretch of ``words`` most like it, over all stretches."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, int)
    for word in item:
        changed = row[:-1] + np.array([word != other for other in words])
        best = np.concatenate([[row[0] + 1], np.minimum(changed, row[1:] + 1)])
        row = np.minimum.accumulate(best - places) + places
    return int(row.min())


def test_nearly_all_edited_items_are_found_with_their_edits(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = [[word() for _ in range(n)] for n in (9, 15, 24, 40, 80)]
    texts = []
    for i in range(600):
        edited = list(items[i % 5])
        for _ in range(rng.randrange(len(edited) // 4 + 1)):  # some have more edits than allowed
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = [word() for _ in range(rng.randrange(2))]
        texts.append([*(word() for _ in range(rng.randrange(60))), *edited, *(word() for _ in range(rng.randrange(60)))])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_items(table, benchmark).collect()}
    edits = {(d, i): fewest_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {key: n for key, n in edits.items() if n <= edits_allowed(len(items[key[1]]), 0.2)}
    assert found.items() <= expected.items()
    assert len(found) >= 0.98 * len(expected) and len(expected) > 400
