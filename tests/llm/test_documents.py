"""Operators on documents: odd rows, brute-force comparison and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtally.llm import byte_bpe, id_planes
from flowtally.llm.decontamination import find_benchmark_items, without_benchmark_items
from flowtally.llm.near_duplicates import near_duplicates, without_near_duplicates
from flowtally.llm.resharding import deal_blocks, equal_capacities, reshard, row_bytes, transfers
from flowtally.llm.secrets import find_secrets, mask_secrets, secret_spans
from flowtally.llm.toxicity import ToxicityModel, without_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, row string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def sample_texts() -> list[str | None]:
    base = words(1, 200)
    changed = [*base[:100], "other", *base[101:]]
    return [
        " ".join(base), " ".join(base), " ".join(changed).upper(), " ".join(words(2, 90)), None, "", " \n\t ", "one two",
        "One  two", "x" * 5000, " ".join(words(3, 30_000)), "it's 1,000 ÄÖ ﬁ 漢字 \x00 'll  \n", "a b c d e f",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows under extra columns whose names operators use inside."""
    rows = [(i, t, None, "s", len(t) if t else None, "x", "y") for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(texts, percent):
    sets = []
    for text in texts:
        own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, 85).collect()}
    assert got == brute_components(sample_texts(), 85)


def test_near_duplicate_chains_equal_brute_force(spark):
    base, texts = words(5, 120), []
    for i in range(60):  # neighbours are similar, the ends of the chain are not
        base = [*base[2:], *words(100 + i, 2)]
        texts.append(" ".join(base))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table, 85).collect()}
    assert got == brute_components(texts, 85)


def test_one_document_of_each_group_stays(docs, empty):
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(range(13)) - {1, 2, 8}
    assert without_near_duplicates(empty).count() == 0


def test_filters_judge_rows_without_or_with_repeated_ids(spark):
    item, clean = " ".join(words(9, 40)), [" ".join(words(20 + i, 50)) for i in range(3)]
    rows = [(None, item), (1, item), (1, clean[0]), (None, clean[1]), (None, clean[1]), (2, clean[2]), (2, clean[2]), (None, clean[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = lambda found: sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert left(without_benchmark_items(table, benchmark)) == sorted(rows[2:], key=str)
    assert left(without_toxic(table, ToxicityModel({item.split()[0]: 9.0}, -5.0))) == sorted(rows[2:], key=str)
    assert left(without_near_duplicates(table)) == sorted([rows[1], rows[2], rows[3], rows[5]], key=str)


def test_byte_bpe_equals_the_library(docs, empty):
    path = byte_bpe.default_rank_file()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    texts = sample_texts()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode(empty, path).count() == 0
    for row in byte_bpe.encode_verified(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["n_tokens"] == len(row["ids"]) // 4
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encode_verified(empty, path).count() == 0


def test_byte_bpe_splits_any_mix_of_characters():
    path = byte_bpe.default_rank_file()
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    parts = ["'", "s", "re", "ll", "d", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "!", "-", "\0", "　", "\x1c", "漢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)] + ["ab" * 300, " " * 200]
    for text, ids in zip(texts, byte_bpe.Encoder(ranks)(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text


def test_id_files_hold_the_library_ids_in_order(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = (tmp_path / "ids").as_uri()
    rows = id_planes.read_ids(spark, folder, id_planes.write_ids(docs, path, folder)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, sample_texts(), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, ids.size, zlib.crc32(ids))
        start += ids.size
    assert id_planes.read_ids(spark, folder, id_planes.write_ids(empty, path, folder)).count() == 0


def test_id_files_hold_documents_without_an_id_first(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(0, "zero"), (None, "without an id"), (-3, "below zero"), (None, None)]
    folder = (tmp_path / "ids").as_uri()
    files = id_planes.write_ids(spark.createDataFrame(texts, "doc_id long, text string"), path, folder)
    rows = sorted(id_planes.read_ids(spark, folder, files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, -3, 0]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(4)]
    library = Tokenizer.from_file(path)
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts]
    assert sorted(r["n_tokens"] for r in rows[:2]) == sorted([lengths[1], lengths[3]])


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 70_001, dtype=np.uint64).astype("<u4")
    assert (id_planes.join_planes(id_planes.shuffle_planes(ids)) == ids).all()


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = words(9, 40)
    edited = [*item[:10], "new", *item[10:25], *item[27:]]
    texts = ["", None, "start. " + " ".join(item).upper() + " end", ", ".join(edited), " ".join(item[:20]), " ".join(words(10, 300))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_benchmark_items(table, benchmark).collect()}
    assert {(i, r["item_id"], r["edits"]) for i, r in found.items()} == {(2, 7, 0), (3, 7, 3)}
    assert texts[2][found[2]["start"] : found[2]["end"]] == " ".join(item).upper()
    assert without_benchmark_items(table, benchmark).count() == 4
    assert without_benchmark_items(docs, benchmark).columns == docs.columns
    assert find_benchmark_items(empty, benchmark).count() == find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = ["What is love?", "水的沸点是多少度？", "ภาษาไทยเขียนอย่างไร", "Yes", "...", "one two three four five six seven eight nine"]
    texts = [
        "So: what IS love, what is love", "what is the love", "我想知道，水的沸点是多少度？谢谢。", "水的冰点是多少克？", "ถาม:ภาษาไทยเขียนอย่างไรครับ",
        "one\u00a0two\u2003three four—five six “seven” eight nine", "yesterday", "漢" * 200_000 + "水的沸点是多少度",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (texts[r["doc_id"]][r["start"] : r["end"]], r["edits"]) for r in find_benchmark_items(table, benchmark).collect()}
    assert found == {
        (0, 0): ("what IS love", 0), (2, 1): ("水的沸点是多少度", 0), (4, 2): (items[2], 0),
        (5, 5): (texts[5], 0), (7, 1): ("水的沸点是多少度", 0),
    }


def test_secrets_are_found_and_masked(spark, docs, empty):
    # credentials made up for this test
    key, digest, novel = "AKIA" + "Z9" * 9, "0f" * 14, "q7Xk2Vz9LmP4tRw8Yb3NcD6s"
    texts = [None, "", f"é password: hunter22, {key} {digest}", "token=abc", f"bearer {novel} end", "the secret ingredient is love"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in find_secrets(table).collect()}
    assert found[2] == [("assign", "password: hunter22"), ("access", key), ("hex", digest)]
    assert found[4] == [("novel", novel)]
    assert found[0] == found[1] == found[3] == found[5] == []
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(table).collect()}
    assert masked[2] == "é <secret>, <secret> <secret>" and masked[0] is None and masked[5] == texts[5]
    assert mask_secrets(docs).columns == docs.columns and mask_secrets(empty).count() == 0


def made_up(letters: str, length: int, seed: int = 0) -> str:
    """A random string that stands for a credential in a test."""
    return "".join(random.Random(seed).choices(letters, k=length))


def masked(text: str) -> str:
    for _, start, end in reversed(secret_spans(text)):
        text = text[:start] + "*" + text[end:]
    return text


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", " "])
@pytest.mark.parametrize("head", ["", "Proc-Type: 4,ENCRYPTED\n\n"])
def test_every_line_of_a_private_key_is_a_secret(line_end, head):
    body = made_up(string.ascii_letters + string.digits + "+/", 64 * 24 + 7)  # no real key
    lines = line_end.join([*(body[i : i + 64] for i in range(0, len(body), 64))])
    begin, end = f"-----BEGIN RSA PRIVATE KEY-----{line_end}{head}", f"{line_end}-----END RSA PRIVATE KEY-----"
    assert masked(f"see {begin}{lines}{end} ok") == f"see {begin}*{end} ok"


def test_wrapped_secrets_are_followed():
    first, second, third = (made_up(string.ascii_letters + string.digits, 64, i) for i in range(3))  # made up
    assert masked(f"credential\n{first}\n  {second}\n{third}\nand more text") == "credential\n*\n  *\n*\nand more text"
    assert masked(f"-----BEGIN PRIVATE KEY-----\n{first}\n{second}\n{third}") == "-----BEGIN PRIVATE KEY-----\n*\n*\n*"


@pytest.mark.parametrize("letters", [string.ascii_letters, string.ascii_lowercase, "0123456789ABCDEF", string.digits])
@pytest.mark.parametrize("length", [20, 96, 128, 500])
def test_random_strings_of_any_alphabet_are_secrets(letters, length):
    found = sum(masked(f"bearer {made_up(letters, length, i)} end") == "bearer * end" for i in range(200))  # made up
    assert found >= 197


def test_long_words_are_no_secrets():
    words = (
        "Geschwindigkeitsbegrenzungen Rechtsschutzversicherungsgesellschaften internationalization counterrevolutionaries "
        "anticonstitutionnellement UsernamePasswordAuthenticationFilter SimpleUrlAuthenticationSuccessHandler " + "x" * 40
    )
    for word in words.split():
        assert secret_spans(f"the author of {word} said") == [], word


@pytest.mark.parametrize("files", [1, 5])
def test_resharding_balances_bytes_and_keeps_rows(spark, docs, tmp_path, files):
    rows = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 100)).where("length(text) < 6000 or text is null")
    rows.repartition(files).write.parquet(str(tmp_path / "old"))
    moved = reshard(spark, str(tmp_path / "old"), 4, str(tmp_path / "new")).withColumn("bytes", row_bytes()).collect()
    assert sorted(r["doc_id"] for r in moved) == sorted(r["doc_id"] for r in rows.collect())
    for shard in range(4):
        own = [r for r in moved if r["_shard"] == shard]
        assert sorted(r["_slot"] for r in own) == list(range(len(own)))
    sizes = [sum(r["bytes"] for r in moved if r["_shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= max(r["bytes"] for r in moved)


def test_transfers_move_the_fewest_bytes():
    flow = transfers([10, 2, 7], [5, 5, 5, 4])
    assert sum(flow.values()) == 19
    assert sum(n for (i, j), n in flow.items() if i != j) == 5 + 0 + 2
    assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(4)] == [5, 5, 5, 4]


def test_blocks_move_hardly_more_than_the_fewest_bytes():
    rng = random.Random(6)
    scale = [rng.randrange(900, 1100) for _ in range(40)]
    blocks = [(i, b, scale[i] * rng.randrange(80, 120)) for i in range(40) for b in range(500)]
    sizes = [sum(size for i, _, size in blocks if i == old) for old in range(40)]
    capacities = equal_capacities(sum(sizes), 40)
    flow = transfers(sizes, capacities)
    place = deal_blocks(blocks, flow, capacities)
    fewest = sum(n for (i, j), n in flow.items() if i != j)
    largest = max(size for _, _, size in blocks)
    assert sum(size for i, b, size in blocks if place[i, b] != i) <= fewest + 40 * largest
    filled = [sum(size for i, b, size in blocks if place[i, b] == new) for new in range(40)]
    assert max(filled) - min(filled) <= largest


def test_resharding_an_empty_table(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "old"))
    assert reshard(spark, str(tmp_path / "old"), 4, str(tmp_path / "new")).count() == 0


def test_a_word_is_encoded_once_when_it_is_first_looked_up():
    learned = []
    words = id_planes.WordIds(lambda word: learned.append(word) or word.encode(), b"end")
    assert [words[w] for w in ["a", "b", "a", None]] == [b"a", b"b", b"a", b"end"]
    assert learned == ["a", "b"]
