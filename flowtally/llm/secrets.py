"""Finding credentials in text by patterns and by compression novelty.

Three patterns find the usual forms: a value assigned to a secret-like name, an
access key id, and a long hexadecimal string. A fourth search finds other secrets:
long unbroken strings close to a sensitive word are compressed by zstandard,
primed with a dictionary of common identifiers and the text around them. Names,
paths and repeated strings cost few further bytes; a random secret costs about as
much as any random string of its length and alphabet. A secret that is wrapped is
followed over its lines, and a private key is one secret from its first to its last line.
"""

from __future__ import annotations

import random
import re
import string

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key|credential|private|bearer|auth", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LINE_END = r"(?:\r?\n|\r|(?:\\r)?\\n)"  # also as written inside quoted strings
NEXT_LINE = re.compile(rf"[\x20\t]*{LINE_END}(?:\s|\\[nrt])*([A-Za-z0-9+/_=-]{{20,}})")
KEY = re.compile(
    rf"BEGIN\x20(?:[A-Z0-9]+\x20){{0,4}}PRIVATE\x20KEY(?:\x20BLOCK)?\x20?-{{4,5}}(?:\s|\\[nrt])*"
    rf"(?:[A-Za-z-]+:\x20[^\r\n\\]*{LINE_END}(?:\s|\\[nrt])*)*"
)
KEY_LINES = re.compile(r"[A-Za-z0-9+/=\s\\]*")
REACH = 60  # characters after a sensitive word in which a candidate may start
AROUND = 1000  # characters of text on each side that prime the compressor
NOVEL = 0.7  # share of a random string's compressed bytes from which a string is novel
ORDINARY = 0.7  # share of usual letter pairs from which a string of letters is made of words
# After each letter, those that often follow it in English, German, French, Spanish and Dutch words.
FOLLOWERS = (
    "abcdfgilmnprstuvy baeiloru caehiklortu daeiorsu eabcdeghilmnprstuvx faefilortu gaehilnrsu haeilnort iabcdefglmnoprstv "
    "kaeinot ladeilostuy mabeimopu nacdefgiknostu obcdfglmnoprstuvw paefhiloprtu qu rabcdefgiklmnorstu sacehikopstu "
    "taehilorstuz uabcdfegilmnprst vaeio waehio xpti yos zeui"
)
USUAL_PAIRS = {letters[0] + after for letters in FOLLOWERS.split() for after in letters[1:]}
# Common identifiers of configuration files and code.
IDENTIFIERS = (
    "access account address application argument authentication authorization bucket certificate client "
    "client_id config configuration connection container content credentials database default description "
    "development document encoding endpoint environment exception execute expires export filename function "
    "getElementById hostname implementation import initialize instance interface javascript localhost "
    "message metadata middleware namespace organization package parameter password permission private_key "
    "processing production properties protocol provider public_key redirect_uri repository request required "
    "resource response return secret_key security server service session settings signature string "
    "subscription template timeout timestamp transaction undefined username validation variable version "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 application/json http://www. https://"
)

# Compressed bytes of random strings, by alphabet and length.
MEASURED: dict[tuple[str, int], int] = {}

SPANS = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the three patterns, leftmost and non-overlapping per kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return spans


def added_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that ``candidate`` adds, given common identifiers and the text around it."""
    prime = (IDENTIFIERS + " " + around).encode("utf-8", "replace")
    primed = zstandard.ZstdCompressionDict(prime, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


def alphabet(candidate: str) -> str:
    """The characters that ``candidate`` seems to be drawn from."""
    own = set(candidate)
    for digits in (string.digits, string.digits + "abcdef", string.digits + "ABCDEF"):
        if own <= set(digits):
            return digits
    kinds = [k for k in (string.ascii_lowercase, string.ascii_uppercase, string.digits) if own & set(k)]
    return "".join(kinds) + "".join(sorted(own & set("+/_=-")))


def random_bytes(letters: str, length: int) -> int:
    """Compressed bytes of a random string; remembers those it has measured."""
    if (letters, length) not in MEASURED:
        if len(MEASURED) >= 10_000:
            MEASURED.clear()
        MEASURED[letters, length] = added_bytes("".join(random.Random(length).choices(letters, k=length)), "")
    return MEASURED[letters, length]


def is_novel(candidate: str, before: str, after: str) -> bool:
    """Whether ``candidate`` is about as hard to compress as a random string.

    Long words can be new to the text too, so a string of letters only must also
    have other letter pairs than words have."""
    if candidate.isalpha():
        lower = candidate.lower()
        usual = sum(a + b in USUAL_PAIRS for a, b in zip(lower, lower[1:]))
        if usual >= ORDINARY * (len(lower) - 1):
            return False
    return added_bytes(candidate, after + " " + before) >= NOVEL * random_bytes(alphabet(candidate), len(candidate))


def novel_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Private keys, and incompressible strings near a sensitive word that no pattern has found."""
    spans: list[tuple[int, int, int]] = []
    taken = bytearray(len(text))  # characters inside a span

    def add(start: int, end: int) -> None:
        spans.append((start, 3, end))
        taken[start:end] = b"\1" * (end - start)

    def reported(start: int, end: int) -> bool:
        """Whether the string is a secret; adds its span if it is a new one."""
        if taken.find(1, start, end) >= 0:
            return True
        if is_novel(text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]):
            add(start, end)
            return True
        return False

    def follow(end: int) -> int:
        """End of the secrets that go on in the lines after ``end``."""
        while (line := NEXT_LINE.match(text, end)) and reported(*line.span(1)):
            end = line.end()
        return end

    for start, _, end in known:
        taken[start:end] = b"\1" * (end - start)
    for key in KEY.finditer(text) if "PRIVATE KEY" in text else ():
        lines = KEY_LINES.match(text, key.end())
        body = re.sub(r"\\[nrt]|\s", "", lines.group())
        if text.startswith("-", lines.end()):
            if len(body) >= 20 and is_novel(body, "", ""):
                end = key.end() + len(re.sub(r"(?:\\[nrt]|\s)+\Z", "", lines.group()))
                add(key.end(), end)
        elif (first := CANDIDATE.match(text, key.end())) and reported(*first.span()):
            follow(first.end())  # cut short: as far as its lines go
    done = 0
    for word in SENSITIVE.finditer(text):
        reach = word.end() + REACH
        # a string that starts within reach has its first 20 characters before this end
        while near := CANDIDATE.search(text, max(word.end(), done), reach + 20):
            done = CANDIDATE.match(text, near.start()).end()
            if reported(near.start(), done):
                done = follow(done)
    return spans


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by start and then kind."""
    if not text:
        return []
    spans = pattern_spans(text)
    return [(KINDS[k], a, b) for a, k, b in sorted(spans + novel_spans(text, spans))]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every whole text.

    Positions are code points, the end exclusive. Kinds: ``assign``, ``access``,
    ``hex`` by pattern, ``novel`` by compression, where a whole private key is one
    span and any other wrapped secret has one for each line. Compression judges strings
    that start within ``REACH`` characters after a sensitive word, and what they go on
    with in the next lines. A null or empty text has none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in texts], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with each secret replaced by ``mask``; every row and column is kept.

    Overlapping spans are replaced together. ``n_chars``, if there is such a
    column, is the length of the new text; a text without secrets is unchanged."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            pieces, at = [], 0
            for _, start, end in secret_spans(text):
                if end > at:
                    if start >= at:
                        pieces += [text[at:start], mask]
                    at = end
            out.append("".join([*pieces, text[at:]]) if pieces else text)
        return pd.Series(out, dtype=object)

    new = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new
