"""The burst trie equals a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from flowtally.llm.conversation_trie import conversation_trie, share_openings


def brute_force(rows):
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns, key=lambda t: (t[0], t[1] or 0))] for c, turns in own.items()}
    members = {}
    for conv in own:
        h = zlib.crc32(str(conv).encode()) % 6
        turns = own.get(conv - conv % 100, [])[:h] + own[conv][h:]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((conv, len(turns) == d))
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up] = leaves.get(up, 0) + leaves[node]
            saved[up] = saved.get(up, 0) + saved[node]
    first = {node: min(c for c, _ in held) for node, held in members.items()}
    return sorted(
        (
            first[node], len(node), first[node[:-1]] if node else -1, len(held), children.get(node, 0), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(c for c, end in held if end))).encode()).hexdigest(),
        )
        for node, held in members.items()
    )


@pytest.mark.parametrize("most", [0, 5, 60, 100_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, most):
    rng = random.Random(most)
    rows = []
    for conv in rng.sample(range(450), 300) + [100, 1_000_000_007]:
        # made-up turns; few texts, so that conversations share openings and whole runs
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9, 30])):
            text = rng.choice(["a", "b", "é", None, ""]) if turn < 8 else "same"
            rows.append((conv, turn if turn or conv % 3 else None, rng.choice(["user", None, "1"]) if turn == 1 else "user", text))
    rng.shuffle(rows)
    talks = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, path int").repartition(3)
    got = conversation_trie(share_openings(talks), most)
    rows_got = sorted(tuple(-1 if v is None else v for v in r) for r in got.collect())
    assert rows_got == brute_force(rows)
    assert conversation_trie(share_openings(talks.limit(0)), most).collect() == []
