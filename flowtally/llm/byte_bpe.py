"""Byte-level BPE encoding and decoding without regular expressions.

Pre-tokenisation splits a text into contractions, words, numbers, other symbols
and white space. It works on whole buffers of code points:

* every code point gets a class, which also says what follows it (a contraction,
  the last white space before a word);
* each class is a transition function of a small automaton. Composing functions
  is associative, so the state before every code point comes from a parallel scan
  over compositions, not from a loop over characters;
* a table of state and class says where pieces start.

Pieces are then merged by pair ranks, with a cache of pieces already seen.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.words import slices, text_buffers

LETTER, NUMBER, OTHER, TWO, THREE, SPACE, LAST_SPACE, LAST_BLANK, BREAK = range(9)
# Classes above: letter; number; other symbol; apostrophe of a contraction with one or
# two letters; white space; the last white space before other text, if not a blank; the
# same, if a blank (it joins the next piece); end of a text.
FREE, JOINED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)
CACHED_PIECES = 250_000
ROWS_DECODED = 500  # rows whose decoded bytes a task holds at once
TOKENS_DECODED = 1 << 16  # tokens of a text that are decoded at once
PART = 1 << 18  # characters of a text that are encoded at once, if it can be cut
# A blank between two Latin letters always starts a piece, and nothing after it changes those before.
CUT = re.compile("(?<=[a-z]) (?=[a-z])")
# White space of the Unicode standard.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers of Unicode 16, for Python versions whose tables end earlier.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE_SPACE] = SPACE
    return table


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start-of-piece flag for each class (row) and state (column)."""
    after = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), dtype=bool)
    for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (SPACE, IN_SPACE)):
        after[kind] = run
        starts[kind, run] = False
        starts[kind, JOINED] = kind == SPACE
    after[LETTER, [ONE_LEFT, TWO_LEFT]] = FREE, ONE_LEFT
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for kind, left in ((TWO, ONE_LEFT), (THREE, TWO_LEFT)):
        after[kind] = left
        after[kind, [JOINED, IN_OTHERS]] = IN_OTHERS
        starts[kind, [JOINED, IN_OTHERS]] = False
    after[LAST_SPACE], after[LAST_BLANK], after[BREAK] = FREE, JOINED, FREE
    return after, starts


class Splitter:
    """Finds where pieces start in a buffer of code points."""

    WIDTH = 64

    def __init__(self):
        self.classes = character_classes()
        after, self.starts = transitions()
        # all functions that compositions of the classes' functions can give, by number
        functions = [tuple(range(8)), *dict.fromkeys(map(tuple, after.tolist()))]
        number = {f: i for i, f in enumerate(functions)}
        for f in functions:  # grows while it runs
            for g in after.tolist():
                if (h := tuple(g[s] for s in f)) not in number:
                    number[h] = len(functions)
                    functions.append(h)
        self.of_class = np.array([number[tuple(f)] for f in after.tolist()], np.uint8)
        self.then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
        self.from_free = np.array([f[FREE] for f in functions], np.uint8)

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Composition of all functions before each place."""
        n = functions.size
        if n == 0:
            return functions
        rows = -(-n // self.WIDTH)
        grid = np.zeros(rows * self.WIDTH, np.uint8)
        grid[:n] = functions
        grid = grid.reshape(rows, self.WIDTH).T.copy()
        before = np.zeros_like(grid)
        for k in range(1, self.WIDTH):
            before[k] = self.then[before[k - 1], grid[k - 1]]
        if rows > 1:
            before = self.then[self.scan(self.then[before[-1], grid[-1]])[None, :], before]
        return before.T.reshape(-1)[:n]

    def __call__(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Start places of the pieces; ``ends`` are the places of the breaks after each text."""
        kind = self.classes[points]
        kind[ends] = BREAK
        after, later = np.append(points[1:], 0), np.append(points[2:], [0, 0])[: points.size]
        space = kind == SPACE
        last = space & ~np.append(space[1:], True) & (np.append(kind[1:], BREAK) != BREAK)
        kind[last] = np.where(points[last] == 32, LAST_BLANK, LAST_SPACE)
        quotes = np.flatnonzero(points == 39)
        quotes = quotes[kind[quotes] == OTHER]
        one, two = after[quotes], later[quotes]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kind[quotes[short]], kind[quotes[long]] = TWO, THREE
        state = self.from_free[self.scan(self.of_class[kind])]
        return np.flatnonzero(self.starts[kind, state] & (kind != BREAK))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the adjacent pair of lowest rank is merged, leftmost first, until none is left."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    if n <= 64:
        parts = [piece[i : i + 1] for i in range(n)]
        pairs = [ranks.get(piece[i : i + 2], 1 << 30) for i in range(n - 1)]
        while pairs:
            best = min(pairs)
            if best == 1 << 30:
                break
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            pairs.pop(i)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
        return [ranks[p] for p in parts]
    # long pieces: the same order of merges from a heap, with linked neighbours
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    gone = bytearray(n)
    while heap:
        _, i, middle, last = heapq.heappop(heap)
        if gone[i] or end[i] != middle or middle >= n or gone[middle] or end[middle] != last:
            continue
        gone[middle], end[i] = 1, last
        if last < n:
            before[last] = i
            if (rank := ranks.get(piece[i : end[last]])) is not None:
                heapq.heappush(heap, (rank, i, last, end[last]))
        if i and (rank := ranks.get(piece[before[i] : last])) is not None:
            heapq.heappush(heap, (rank, before[i], i, last))
    return [ranks[piece[i : end[i]]] for i in range(n) if not gone[i]]


class Encoder:
    """Encodes texts to packed ids; remembers the ids of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, Splitter()
        self.seen: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        if len(self.seen) >= CACHED_PIECES:
            self.seen.clear()
        ids = np.array(merge_pairs(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= 64:
            self.seen[piece] = ids
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = self.split(points, ends)
        stops = np.append(starts[1:], points.size)
        first = np.searchsorted(starts, np.concatenate([[0], ends + 1]))
        if starts.size:  # the last piece of a text ends before its break
            filled = np.flatnonzero(np.diff(first) > 0)
            stops[first[filled + 1] - 1] = ends[filled]
        seen, own = self.seen, self._ids
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        ids = [seen.get(p) or own(p) for p in pieces]
        return [b"".join(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def parts_of(text: str) -> list[str]:
    """A long text cut where pieces start, so that its parts can be encoded apart."""
    parts, at = [], 0
    while len(text) - at > PART and (cut := CUT.search(text, at + PART)):
        parts.append(text[at : cut.start()])
        at = cut.start()
    return [*parts, text[at:]]


def _encoding(ranks: dict[bytes, int]):
    """Turns batches of (doc_id, text) into small batches of (doc_id, ids, offsets)."""

    def work(batches):
        encoder = Encoder(ranks)
        lengths = np.zeros(max(ranks.values()) + 1, np.uint32)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        for batch in batches:
            _, bounds = text_buffers(batch.column(1))
            for first, last in slices(bounds, 1 << 18):
                texts = batch.column(1).slice(first, last - first).to_pylist()
                if last - first == 1:
                    ids = [b"".join(encoder([part])[0] for part in parts_of(texts[0]))]
                else:
                    ids = encoder(texts)
                offsets = [np.cumsum(lengths[np.frombuffer(i, "<u4")], dtype=np.uint32).astype("<u4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())],
                    names=["doc_id", "ids", "offsets"],
                )

    return work


def _decoding(ranks: dict[bytes, int]):
    """Adds the column ``decoded`` to batches with ``ids`` and ``offsets``."""

    def work(batches):
        ordered = sorted(ranks.items(), key=lambda x: x[1])
        table = np.frombuffer(b"".join(t for t, _ in ordered), np.uint8)
        begins = np.zeros(ordered[-1][1] + 1, np.int64)
        begins[[r for _, r in ordered]] = np.cumsum([0, *(len(t) for t, _ in ordered[:-1])])
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_DECODED):
                batch = whole.slice(at, ROWS_DECODED)
                rows = [decode_ids(i, o, table, begins) for i, o in zip(batch.column("ids").to_pylist(), batch.column("offsets").to_pylist())]
                yield batch.append_column("decoded", pa.array(rows, pa.binary()))

    return work


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    """Document ids with texts (null is empty), and the type of the ids."""
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return source, source.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` and ``offsets``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``offsets`` each token's end byte in the text in the same form, so that any
    part of a text can be decoded alone. A null or empty text has no ids. The rank
    file must be readable where the driver runs."""
    source, kind = _texts(docs)
    return source.mapInArrow(_encoding(read_ranks(rank_file)), f"doc_id {kind}, ids binary, offsets binary")


def decode_ids(ids: bytes, offsets: bytes, table: np.ndarray, begins: np.ndarray) -> bytes:
    """Bytes of packed ids: the bytes of many tokens at once are copied to their places."""
    tokens, ends = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4")
    parts, before = [], 0
    for at in range(0, tokens.size, TOKENS_DECODED):
        own = ends[at : at + TOKENS_DECODED].astype(np.int64) - before
        lengths = np.diff(own, prepend=0)
        source = np.repeat(begins[tokens[at : at + TOKENS_DECODED]] - (own - lengths), lengths) + np.arange(own[-1])
        parts.append(table[source].tobytes())
        before += int(own[-1])
    return b"".join(parts)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, to the output of ``encode``."""
    columns = encoded.select("doc_id", "ids", "offsets")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(_decoding(read_ranks(rank_file)), f"doc_id {kind}, ids binary, offsets binary, decoded binary")


def encode_verified(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text and decode its ids again, in one pass over the texts.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (as ``encode`` does) and
    ``decoded_sha256``, the digest of the bytes that the ids decode to: where it
    equals the digest of the text, the ids restore the text. A null or empty text
    has no ids and the digest of no bytes."""
    source, kind = _texts(docs)
    ranks = read_ranks(rank_file)
    encoding, decoding = _encoding(ranks), _decoding(ranks)

    def work(batches):
        for batch in decoding(encoding(batches)):
            counts = pc.divide(pc.binary_length(batch.column("ids")), 4).cast(pa.int64())
            digests = pa.array([hashlib.sha256(text).hexdigest() for text in batch.column("decoded").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, batch.column("ids"), digests], names=["doc_id", "n_tokens", "ids", "decoded_sha256"]
            )

    return source.mapInArrow(work, f"doc_id {kind}, n_tokens long, ids binary, decoded_sha256 string")


def default_rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
