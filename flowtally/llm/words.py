"""Vectorised word hashing over the UTF-8 bytes of many texts at once.

A word's hash is a polynomial over its bytes modulo 2**64. Prefix sums give the
hashes of all words of a buffer in a few NumPy passes, without making a Python
string for any word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 17

# What a character does in a text: stands between words, is part of one, or is one.
BETWEEN, PART, ALONE = 0, 1, 2
# First and last code points of scripts written without spaces between words: Thai and
# Lao, Myanmar, Khmer, Tai Le to Khmer symbols, Tai Tham, Balinese, Javanese to Tai Viet,
# kana and Han with their extensions.
UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0x3005, 0x3007), (0x3021, 0x3029), (0x3031, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF),
]
JOINERS = "\u00ad\u200c\u200d\u2060"  # invisible characters inside words


def space_separated() -> np.ndarray:
    """Byte table for words between white space (space, 0x09-0x0D), A-Z as a-z.

    A value of 0 ends a word. The zero byte, which may be part of a word, takes
    the value of the space, which never is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 32
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


def alphanumeric() -> np.ndarray:
    """Byte table for runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z.

    ``character_kinds`` tells the non-ASCII characters apart."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    keep = np.zeros(256, dtype=bool)
    keep[48:58] = keep[65:91] = keep[97:123] = keep[128:] = True
    table[~keep] = 0
    return table


def character_kinds() -> np.ndarray:
    """``BETWEEN``, ``PART`` or ``ALONE`` for every code point.

    Spaces, punctuation, symbols and control characters stand between words. Each
    character of a script without spaces is a word of its own."""
    kinds = np.full(0x110000, PART, np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] = ALONE
    between = [p for p in range(0x20000) if unicodedata.category(chr(p)) in ("Cc", "Cf") or unicodedata.category(chr(p))[0] in "ZPS"]
    kinds[between] = BETWEEN
    kinds[[ord(c) for c in JOINERS]] = PART
    return kinds


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (two multiply-and-shift steps)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes together (or one longer row)."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class WordHasher:
    """Hashes every word of a buffer of texts; memory is bounded per megabyte of text."""

    def __init__(self, table: np.ndarray, kinds: np.ndarray | None = None):
        """``table`` gives the value of each byte, 0 between words; ``kinds``, if given, says
        what each non-ASCII character does (see ``character_kinds``)."""
        self.table, self.kinds = table, kinds
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def _values(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each byte, and the places where one word ends and the next may start."""
        codes, edges = self.table[data], np.zeros(data.size + 1, dtype=bool)
        for at in range(0, data.size if self.kinds is not None else 0, 1 << 20):
            lead = np.flatnonzero(data[at : at + (1 << 20)] >= 0xC0) + at
            head = data[lead]
            width = 2 + (head >= 0xE0) + (head >= 0xF0)
            point = head & (0x7F >> width).astype(np.uint8)
            point = point.astype(np.int32)
            for k in (1, 2, 3):
                longer = width > k
                point[longer] = point[longer] << 6 | data[lead[longer] + k] & 0x3F
            kind = self.kinds[point]
            alone, between = kind == ALONE, kind == BETWEEN
            edges[lead[alone]] = edges[lead[alone] + width[alone]] = True
            for k in range(4):
                codes[lead[between & (width > k)] + k] = 0
        return codes, edges

    def _cover(self, n: int) -> None:
        if n > self.powers.size:
            n = max(n, _SEGMENT)
            up = np.full(n, _BASE, np.uint64)
            down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self.powers, self.inverses = np.cumprod(up), np.cumprod(down)

    def _end_of_segment(self, codes: np.ndarray, edges: np.ndarray, bounds: np.ndarray, at: int) -> int:
        """A place between words about one segment after ``at``."""
        end, step = at + _SEGMENT, _SEGMENT
        if end >= codes.size:
            return codes.size
        row = int(bounds[np.searchsorted(bounds, end, side="right") - 1])
        gaps = np.flatnonzero((codes[at:end] == 0) | edges[at + 1 : end + 1])
        cut = max(row, at + int(gaps[-1]) + 1 if gaps.size else 0)
        while cut <= at:  # one word fills the segment: look for its end
            row = int(bounds[np.searchsorted(bounds, end, side="right")])
            gaps = np.flatnonzero((codes[end : end + step] == 0) | edges[end + 1 : end + step + 1])
            if gaps.size or row <= end + step:
                cut = min(row, end + int(gaps[0]) + 1 if gaps.size else row)
            end += step
        return cut

    def __call__(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte of each word, and the index of each row's first word."""
        hashes, firsts, ends = [], [], []
        values, edges = self._values(data)
        at = 0
        while at < data.size:
            end = self._end_of_segment(values, edges, bounds, at)
            codes = values[at:end]
            n = codes.size
            self._cover(n)
            inside = codes != 0
            edge = edges[at : end + 1].copy()
            low, high = np.searchsorted(bounds, [at, end], side="left")
            edge[bounds[low:high] - at] = True
            opens, closes = inside.copy(), inside.copy()
            opens[1:] &= ~inside[:-1] | edge[1:n]
            closes[:-1] &= ~inside[1:] | edge[1:n]
            first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(codes * self.powers[:n], out=sums[1:])
            hashes.append(mix((sums[last] - sums[first]) * self.inverses[first]))
            firsts.append(first + at)
            ends.append(last + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(len(bounds), int)
        starts = np.concatenate(firsts)
        return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, bounds)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (empty if there are fewer)."""
    n = hashes.size - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row.

    A row with fewer than ``size`` words has one shingle, its whole sequence; a
    row without words has none."""
    runs = run_hashes(hashes, size)
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if last - first >= size:
            yield np.unique(runs[first : last - size + 1])
        elif last > first:
            yield run_hashes(hashes[first:last], last - first) ^ np.uint64(last - first)
        else:
            yield np.zeros(0, np.uint64)
