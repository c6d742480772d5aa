"""Jobs on the typed traffic table over small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowtally.plans.daily_usage import DAILY_USAGE_SQL, read_daily_usage, update_daily_usage
from flowtally.plans.sort_audit import audit_sort, out_of_order
from flowtally.operators.prefixes import longest_prefix
from flowtally.plans import jobs
from flowtally.sources.tables import flow_lines
from flowtally.sources.text import write_lines
from tests.oracle import assert_same_rows, spark_rows

LINES = "src_path string, line_offset long, file_mtime timestamp_ntz, value string"


def landed(spark, files):
    """Lines of made-up files ``{path: (landing time, [line, ...])}``."""
    rows = [
        (path, i, dt.datetime.fromisoformat(time), line)
        for path, (time, lines) in files.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_daily_usage_equals_a_single_run_over_all_files(spark, request, tmp_path, table):
    folder, dst = request.getfixturevalue(table), str(tmp_path / "usage")
    lines = flow_lines(spark, folder)
    share = F.crc32("src_path") % 3
    for part in range(3):
        assert update_daily_usage(spark, lines.where(share == part), dst)
    assert_same_rows(read_daily_usage(spark, dst).drop("last_run"), folder, DAILY_USAGE_SQL)
    assert update_daily_usage(spark, lines, dst) == []


def test_daily_usage_touches_only_days_with_new_files(spark, tmp_path):
    dst = str(tmp_path / "usage")
    first = {
        "/dt=2026-10-01/a.txt": ("2026-10-01T08:00", ["136\t1\t1", "137\t5\t5"]),
        "/dt=2026-10-02/b.txt": ("2026-10-02T08:00", ["136\t1\t1"]),
        "/dt=2026-10-03/c.txt": ("2026-10-03T08:00", ["136\t7\t7"]),
        "/none.txt": ("2026-10-03T08:00", ["136\t9\t9"]),
    }
    second = {
        "/dt=2026-10-01/a-resend.txt": ("2026-10-04T08:00", ["136\t2\t2"]),
        "/dt=2026-10-03/c-resend.txt": ("2026-10-04T08:00", ["nothing valid any more"]),
    }
    assert len(update_daily_usage(spark, landed(spark, first), dst)) == 4
    assert len(update_daily_usage(spark, landed(spark, second), dst)) == 2
    # everything once more, with one file that was late but older than the copy that counts
    again = first | second | {"/dt=2026-10-02/b-resend.txt": ("2026-10-01T08:00", ["136\t50\t50"])}
    assert update_daily_usage(spark, landed(spark, again), dst) == [dt.date(2026, 10, 2)]
    got = {(str(r.day), r.phone): (r.n_lines, r.total_flow, r.last_run) for r in read_daily_usage(spark, dst).collect()}
    assert got == {("2026-10-01", "136"): (1, 4, 2), ("2026-10-02", "136"): (1, 2, 3), ("None", "136"): (1, 18, 1)}


def test_audit_names_each_fault(spark, tmp_path):
    lines = landed(spark, {"/a.txt": ("2026-10-01T08:00", [f"13{i}\t{i}\t0" for i in range(9, 0, -1)] + ["bad"])})
    right = [f"13{i}\t{i}\t0\t{i}" for i in range(9, 0, -1)]
    jobs.flow_sort(spark, lines, str(tmp_path / "right"), on_error="drop")
    assert audit_sort(spark, lines, str(tmp_path / "right")).count() == 0
    # 9 8 8 7_ 5 6 3 2 1: 8 twice, 7 with a space, 5 before 6, 4 left out
    written = [right[0], right[1], right[1], right[2] + " ", right[4], right[3], *right[6:]]
    write_lines(spark.createDataFrame([(v,) for v in written], "value string").coalesce(1), str(tmp_path / "wrong"))
    got = {(r.fault, r.value, r.line_no) for r in audit_sort(spark, lines, str(tmp_path / "wrong")).collect()}
    assert got == {
        ("repeated", right[1], 3), ("unexpected", right[2] + " ", 4), ("missing", right[2], None),
        ("misplaced", right[3], 6), ("missing", right[5], None),
    }


@pytest.mark.parametrize("block", [1, 3, 100])
def test_order_is_checked_across_blocks(spark, block):
    keys = [5, 6, 1, 2, 3, 3, 2, 9, 8, 10]
    places = [1, 2, 5, 6, 7, 13, 14, 15, 30, 31]
    lines = spark.createDataFrame(list(zip(places, keys)), "line_no long, key long")
    got = sorted(r.line_no for r in out_of_order(lines, block=block).collect())
    assert got == [p for p, k, before in zip(places[1:], keys[1:], keys) if k < before]


def test_longest_prefix_equals_brute_force(spark):
    day = dt.date(2026, 10, 5)
    plan = [
        ("13", day, None, "A"), ("136", day, dt.date(2026, 10, 9), "B"), ("136", dt.date(2026, 10, 7), None, "C"),
        ("13600000001", day, None, "D"), ("137 ", day, None, "E"), ("1", dt.date(2026, 10, 8), None, "F"),
    ]
    plan += plan[:2]
    numbers = ["13600000001", "13600000002", "13700000000", "137 1", "1", "13", "", "200"]
    asked = [(n, day + dt.timedelta(d) if d < 6 else None) for n in numbers for d in range(-1, 7)]
    asked = list(dict.fromkeys(asked))
    df = spark.createDataFrame(asked, "number string, day date")
    entries = spark.createDataFrame(plan, "prefix string, valid_from date, valid_to date, operator string")

    def holder(number, on):
        fits = [e for e in plan if on and number.startswith(e[0]) and e[1] <= on and (e[2] is None or on < e[2])]
        return max(fits, key=lambda e: (len(e[0]), e[1]))[3] if fits else None

    _, got = spark_rows(longest_prefix(df, entries, "number", "day", "operator"))
    assert len(got) == len(asked)
    assert {(n, d): o for d, n, o in [(r[1], r[0], r[2]) for r in got]} == {(n, d): holder(n, d) for n, d in asked}


def test_a_prefix_lookup_makes_no_copies_of_its_rows(spark):
    df = spark.createDataFrame([("13600000001", dt.date(2026, 10, 5))], "number string, day date")
    plan = [("13", dt.date(2026, 1, 1), None, "A"), ("136", dt.date(2026, 1, 1), None, "B")]
    entries = spark.createDataFrame(plan, "prefix string, valid_from date, valid_to date, operator string")
    held = longest_prefix(df, entries, "number", "day", "operator")
    text = held._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in text and "Aggregate" not in text
    assert [r.operator for r in held.collect()] == ["B"]


def test_an_audit_stores_each_text_once_and_repeats_only(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(f"13{i}\t{i}\t0",) for i in range(10, 30)], "value string")
    right = [f"13{i}\t{i}\t0\t{i}" for i in range(29, 9, -1)]
    write_lines(spark.createDataFrame([(v,) for v in [right[0], *right]], "value string").coalesce(1), str(tmp_path / "out"))
    stored = []

    def counted(df):
        stored.append(df.count())
        return df

    monkeypatch.setattr("flowtally.plans.sort_audit.cut_lineage", counted)
    assert [tuple(r) for r in audit_sort(spark, lines, str(tmp_path / "out")).collect()] == [("repeated", right[0], 2)]
    assert sum(stored) == 20 + 2
