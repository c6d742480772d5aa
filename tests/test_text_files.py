"""Text sources and sinks: line endings, compression, byte-order marks, hidden
files, byte offsets, ordered output read back with positions."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from flowtally.sources import text as T
from flowtally.sources.text import (
    read_lines,
    read_lines_with_offsets,
    read_numbered_lines,
    write_lines,
)

BOM = b"\xef\xbb\xbf"

# Made-up usage files for the test.
FILES = {
    "dt=1/a/lf.txt": b"1\t2\t3\nx\n",
    "dt=1/a/crlf.txt": b"p\r\nq\r\n\r\nr",
    "dt=1/b/cr.txt": b"m\rn\r",
    "dt=2/bom.txt": BOM + b"first\nsecond\n",
    "dt=2/nested/deep/no_final.txt": b"only line",
    "dt=2/empty.txt": b"",
    "dt=2/bad_utf8.txt": b"ok\n\xff\xfe\n",
}
HIDDEN = {"_junk.txt": b"junk\n", "dt=1/.hidden": b"junk\n"}
EXPECTED = {
    "/dt=1/a/lf.txt": [(0, "1\t2\t3"), (6, "x")],
    "/dt=1/a/crlf.txt": [(0, "p"), (3, "q"), (6, ""), (8, "r")],
    "/dt=1/b/cr.txt": [(0, "m"), (2, "n")],
    "/dt=2/bom.txt": [(0, "first"), (9, "second")],
    "/dt=2/nested/deep/no_final.txt": [(0, "only line")],
    "/dt=2/gz.txt": [(0, "g1"), (3, "g2")],
}


@pytest.fixture()
def tree(tmp_path):
    root = tmp_path / "landing"
    for rel, body in {**FILES, **HIDDEN}.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)
    with gzip.open(root / "dt=2" / "gz.txt.gz", "wb") as fh:
        fh.write(b"g1\ng2\n")
    return str(root)


def test_read_lines_sees_every_visible_line(spark, tree):
    got = sorted((r.src_path, r.value) for r in read_lines(spark, tree).collect())
    want = sorted((p, v) for p, lines in EXPECTED.items() for _, v in lines)
    bad = [r for r in got if r[0] == "/dt=2/bad_utf8.txt"]
    assert [r for r in got if r[0] != "/dt=2/bad_utf8.txt"] == want
    assert len(bad) == 2


def test_offsets_reader_agrees_and_gives_byte_offsets(spark, tree):
    df = read_lines_with_offsets(spark, tree)
    got = {}
    for r in df.collect():
        got.setdefault(r.src_path, []).append((r.line_offset, r.value))
    bad = got.pop("/dt=2/bad_utf8.txt")
    assert [o for o, _ in sorted(bad)] == [0, 3]
    assert {k: sorted(v) for k, v in got.items()} == EXPECTED
    plain = sorted((r.src_path, r.value) for r in read_lines(spark, tree).collect())
    assert sorted((r.src_path, r.value) for r in df.collect()) == plain


def test_mtime_is_the_file_time(spark, tree):
    os.utime(os.path.join(tree, "dt=1/a/lf.txt"), (1_700_000_000, 1_700_000_000))
    rows = read_lines(spark, tree).where(F.col("src_path") == "/dt=1/a/lf.txt").collect()
    assert {str(r.file_mtime)[:10] for r in rows} == {"2023-11-14"}


def test_write_fails_if_path_exists(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "value string")
    target = tmp_path / "out"
    target.mkdir()
    with pytest.raises(FileExistsError):
        write_lines(df, str(target))


def test_written_lines_are_not_quoted_or_trimmed(spark, tmp_path):
    values = [' "q" ', "a,b", "\tx\t", "１２"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    write_lines(df, str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == sorted(values)


def test_ordered_output_reads_back_in_order(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 20000).select(F.format_string("%06d", F.col("id")).alias("value"))
        ordered = df.repartition(5).orderBy(F.col("value").desc())
        write_lines(ordered, str(tmp_path / "out"), lines_per_file=1500)
        parts = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
        assert len(parts) > 5
        back = read_numbered_lines(spark, str(tmp_path / "out")).orderBy("pos").collect()
        assert [r.pos for r in back] == list(range(1, 20001))
        assert [r.value for r in back] == [f"{i:06d}" for i in range(19999, -1, -1)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_single_file_output_keeps_order(spark, tmp_path):
    df = spark.range(0, 5000).select(F.format_string("%05d", F.col("id")).alias("value"))
    write_lines(df.repartition(4).orderBy("value"), str(tmp_path / "one"), single_file=True)
    parts = [f for f in os.listdir(tmp_path / "one") if f.startswith("part-")]
    assert len(parts) == 1
    lines = (tmp_path / "one" / parts[0]).read_text().splitlines()
    assert lines == [f"{i:05d}" for i in range(5000)]


def test_partitioned_output_numbers_lines_per_folder(spark, tmp_path):
    df = spark.range(0, 300).select(
        (F.col("id") % 3).cast("int").alias("area"), F.format_string("%03d", F.col("id")).alias("value")
    )
    write_lines(df.orderBy("area", "value"), str(tmp_path / "areas"), partition_by=["area"])
    names = sorted(n for n in os.listdir(tmp_path / "areas") if not n.startswith("."))
    assert names == ["_SUCCESS", "area=0", "area=1", "area=2"]
    back = read_numbered_lines(spark, str(tmp_path / "areas"), by=["area"])
    for area in range(3):
        rows = back.where(F.col("area") == area).orderBy("pos").collect()
        assert [r.pos for r in rows] == list(range(1, 101))
        assert [r.value for r in rows] == sorted(r.value for r in rows)


@pytest.mark.parametrize("ending", [b"\n", b"\r\n", b"\r", b"\r\r\n"])
@pytest.mark.parametrize("start", [b"", BOM])
def test_offsets_are_right_across_splits(spark, tmp_path, ending, start):
    body = start
    want = []
    for i in range(400):
        text = b"" if i % 7 == 0 else b"line %d" % i * (i % 5 + 1)
        want.append((0 if i == 0 else len(body), text.decode()))
        body += text + ending
        if ending == b"\r\r\n":  # a lone CR ends a line, CRLF then ends an empty one
            want.append((len(body) - 2, ""))
    (tmp_path / "one.txt").write_bytes(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        df = read_lines_with_offsets(spark, str(tmp_path))
        assert sorted((r.line_offset, r.value) for r in df.collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_empty_partitioned_output_reads_back_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "area int, value string")
    write_lines(empty, str(tmp_path / "none"), partition_by=["area"])
    back = read_numbered_lines(spark, str(tmp_path / "none"), by=["area"])
    assert back.columns == ["area", "pos", "value"] and back.count() == 0


def test_numbered_lines_follow_task_and_file_numbers(spark, tmp_path):
    names = ["part-99999-x-c101.txt", "part-99999-x-c1000.txt", "part-100000-x-c000.txt"]
    for n, name in enumerate(names):
        (tmp_path / name).write_text(f"line {n}\n")
    got = read_numbered_lines(spark, str(tmp_path)).orderBy("pos").collect()
    assert [r["value"] for r in got] == ["line 0", "line 1", "line 2"]


def test_single_file_keeps_the_order_after_a_shuffle(spark, tmp_path):
    lines = spark.range(5000).repartition(7).orderBy(F.desc("id")).select(F.col("id").cast("string").alias("value"))
    write_lines(lines, str(tmp_path / "out"), single_file=True)
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_text().split() == [str(i) for i in range(4999, -1, -1)]


def test_no_task_takes_all_lines_of_a_single_file(spark, tmp_path):
    lines = spark.range(5000, numPartitions=6).select(F.col("id").cast("string").alias("value"))
    spark.sparkContext.setJobGroup("one-file", "writes one file")
    try:
        write_lines(lines, str(tmp_path / "a b"), single_file=True, lines_per_file=300)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    (file,) = (tmp_path / "a b").glob("part-*")
    assert file.read_text().split() == [str(i) for i in range(5000)]
    assert [f.name for f in tmp_path.iterdir()] == ["a b"]
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("one-file") for s in tracker.getJobInfo(job).stageIds]
    assert stages and min(tracker.getStageInfo(s).numTasks for s in stages) >= 6


def test_a_single_file_may_be_empty(spark, tmp_path):
    write_lines(spark.createDataFrame([], "value string"), str(tmp_path / "out"), single_file=True)
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_text() == ""


def test_a_file_is_named_once_and_not_for_each_line(spark, tmp_path):
    (tmp_path / "a b.txt").write_text("x\ny\n")
    files = spark.read.format("text").option("wholetext", "true").load(str(tmp_path)).select(*T.whole_file_columns())
    lines = T.lines_from_whole_files(files, str(tmp_path))
    above, _, below = lines._jdf.queryExecution().optimizedPlan().toString().partition("MapInArrow")
    assert "regexp_replace" not in above and "regexp_replace" in below
    assert [(r.src_path, r.line_offset) for r in lines.collect()] == [("/a b.txt", 0), ("/a b.txt", 2)]
