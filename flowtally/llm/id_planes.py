"""Token ids in compressed byte planes, in files with a chunk index.

A file holds the ids of many documents as one sequence, cut into blocks of a fixed
number of ids. A block is transposed: the lowest bytes of all its ids come first,
then the next ones, and so on. Ids are small numbers, so the upper planes hold
almost only zeros and all planes compress well. Each plane is compressed by
zstandard. The index at the end of the file says where each plane lies, so that
any block can be read alone.

Layout: magic, planes of all blocks, document ids, null marks and lengths (compressed
int64; a document without an id has 0 and the mark 1), index (compressed int64: the
bytes of each plane), five int64 (bytes of ids, of marks, of lengths and of index,
number of ids), magic.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storing import stored

MAGIC = b"IDPLANE2"
BLOCK = 1 << 16  # ids in a block
PLANES = 4
TAIL = 5 * 8 + len(MAGIC)  # bytes after the index


def shuffle_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of a block of unsigned 32-bit ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    return [zstandard.compress(p.tobytes(), 3) for p in planes]


def join_planes(planes: list[bytes]) -> np.ndarray:
    """Ids of a block from its compressed planes."""
    raw = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").ravel()


class PlaneWriter:
    """Writes documents to an open stream; holds one block of ids at a time."""

    def __init__(self, stream):
        self.stream, self.held, self.waiting = stream, [], 0
        self.doc_ids: list[int] = []
        self.nulls: list[bool] = []
        self.lengths: list[int] = []
        self.index: list[int] = []
        stream.write(MAGIC)

    def _flush(self, last: bool = False) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, "<u4")
        whole = ids.size if last else ids.size // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            for plane in shuffle_planes(ids[at : min(at + BLOCK, whole)]):
                self.stream.write(plane)
                self.index.append(len(plane))
        self.held, self.waiting = [ids[whole:]], ids.size - whole

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id or 0)
        self.nulls.append(doc_id is None)
        self.lengths.append(ids.size)
        self.held.append(ids)
        self.waiting += ids.size
        if self.waiting >= BLOCK:
            self._flush()

    def close(self) -> None:
        self._flush(last=True)
        parts = [zstandard.compress(np.array(x, "<i8").tobytes(), 3) for x in (self.doc_ids, self.nulls, self.lengths, self.index)]
        for part in parts:
            self.stream.write(part)
        self.stream.write(np.array([*map(len, parts), sum(self.lengths)], "<i8").tobytes() + MAGIC)


def read_planes(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file as (doc_id, ids), in order; holds one block and one document."""
    end = file.size() if callable(file.size) else file.size
    file.seek(end - TAIL)
    tail = file.read(TAIL)
    if tail[-len(MAGIC) :] != MAGIC:
        raise ValueError("not a file of id planes, or cut short")
    *sizes, total = np.frombuffer(tail[: -len(MAGIC)], "<i8").tolist()
    file.seek(end - TAIL - sum(sizes))
    doc_ids, nulls, lengths, index = (np.frombuffer(zstandard.decompress(file.read(n)), "<i8") for n in sizes)
    file.seek(len(MAGIC))
    blocks = (join_planes([file.read(int(n)) for n in index[at : at + PLANES]]) for at in range(0, index.size, PLANES))
    held = np.zeros(0, "<u4")
    for doc_id, null, length in zip(doc_ids.tolist(), nulls.tolist(), lengths.tolist()):
        parts, missing = [], length
        while missing > held.size:
            parts.append(held)
            missing -= held.size
            held = next(blocks)
        parts.append(held[:missing])
        held = held[missing:]
        yield None if null else doc_id, np.concatenate(parts)


# Place before the ASCII marks that end a word after a Latin letter or digit; the tokenizer
# always splits there. The first condition only makes the search fast.
WORD_END = re.compile(r"(?=[!-&(-/:-@\[-^`{-~])(?<=[0-9a-zß-öø-ÿ])(?=[!-&(-/:-@\[-^`{-~]+(?:[ \n]|$))")
LATIN = re.compile(r"[a-zß-öø-ÿ]+")


def byte_characters() -> dict[int, str]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones stand for
    themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of words, as bytes; ``learn`` gives those of a word that is looked up for the first time."""

    def __init__(self, learn: Callable[[str], bytes], end: bytes):
        super().__init__({None: end})  # stands for the end of a text
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.learn(word)
        return ids


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    The tokenizer lowers case, drops white space and never joins text across it, so
    the ids of a text are those of its parts between spaces and line ends. A part of
    Latin letters only needs no normalising or splitting and goes to the tokenizer's
    BPE model directly; any other part takes the tokenizer's whole way."""

    CACHED = 225_000  # words of each of two generations

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.end = np.array([end_id], "<u4").tobytes()
        self.seen = WordIds(self._learn, self.end)
        self.before: dict[str, bytes] = {}  # the last generation, from which words in use are taken over

    @staticmethod
    def of_process(tokenizer_json: str, end_id: int) -> WordEncoder:
        """The encoder that this Python process keeps for all of its tasks."""
        key = zlib.crc32(tokenizer_json.encode()), end_id
        kept = getattr(sys, "_word_encoder", (None, None))
        if kept[0] != key:
            kept = sys._word_encoder = key, WordEncoder(tokenizer_json, end_id)
        return kept[1]

    def _learn(self, word: str) -> bytes:
        if word in self.before:
            return self.before[word]
        if LATIN.fullmatch(word):
            text = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        return array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()

    def _parts(self, text: str) -> list[str]:
        if "\u03a3" not in text and "\u0130" not in text:  # capitals whose lower case depends on the library
            text = text.lower()
        return WORD_END.sub(" ", text).replace("\n", " ").split(" ")

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.seen) > self.CACHED:
            self.before, self.seen = self.seen, WordIds(self._learn, self.end)
        # one pass over the words of a text both finds their ids and encodes the new ones
        return [np.frombuffer(b"".join(itemgetter(*self._parts(t), None)(self.seen)), "<u4") for t in texts]


def write_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> list[tuple[str, int]]:
    """Encode every whole text and write the ids in ascending order of doc_id.

    Documents without a doc_id come first.
    Each id sequence ends with ``end_id``; a null or empty text is that id alone.
    ``folder`` is a URI or an absolute path that all executors can write to. A task
    that runs twice writes two files; only the files returned belong to the result.
    Returns the files in order, each with its number of ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches):
        from pyspark import TaskContext

        encoder, store, stream, writer = WordEncoder.of_process(tokenizer_json, end_id), None, None, None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), 1000):
                if writer is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root)
                    name = f"ids-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.planes"
                    stream = store.open_output_stream(f"{root}/{name}")
                    writer = PlaneWriter(stream)
                for doc_id, ids in zip(batch.column(0)[at : at + 1000].to_pylist(), encoder(texts[at : at + 1000])):
                    writer.add(doc_id, ids)
        if writer:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "n_ids": [sum(writer.lengths)]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # the text's hash spreads documents without an id, or with the same one, over several files
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(write, "name string, n_ids long"), "id-files")
    return [(r["name"], r["n_ids"]) for r in files.orderBy("name").collect()]


def read_ids(
    spark: SparkSession, folder: str, files: list[tuple[str, int]], digest: Callable[[np.ndarray], int] = lambda ids: zlib.crc32(ids)
) -> DataFrame:
    """Documents of the given files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before. ``digest`` turns a document's
    ids into the number in the last column."""
    starts = np.concatenate([[0], np.cumsum([n for _, n in files])]).astype(int).tolist()

    def read(batches: Iterable[pa.RecordBatch]):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: list[tuple[int | None, int, int, int]] = []
                with store.open_input_file(f"{root}/{name}") as file:
                    for doc_id, ids in read_planes(file):
                        rows.append((doc_id, start, ids.size, digest(ids)))
                        start += ids.size
                for at in range(0, len(rows), 50_000):
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows[at : at + 50_000])]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(n, s) for (n, _), s in zip(files, starts)], "name string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
