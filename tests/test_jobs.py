"""Whole jobs over small made-up landing folders."""

from __future__ import annotations

import os

import pytest

from flowtally.plans import jobs
from flowtally.sources.text import read_numbered_lines

# Made-up usage files for the test: invented phones and volumes.
GOOD_FILE = (
    "13600000001\t100\t200\n"
    "13700000002\t200\t100\tapn=x\n"
    "13600000001\t100\t200\n"
    "\t15000000005\t400\t600\t\n"
    "13900000004\t4\t5\n"
    "13600000001\t20\t30\n"
)
BAD_FILE = "phone\tup\tdown\n13800000003\t1\t2\n13800000003\t1.5\t2\n\n"


def landing(tmp_path, files):
    root = tmp_path / "landing"
    for rel, body in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return str(root)


def data_files(folder):
    return [n for n in os.listdir(folder) if not n.startswith((".", "_"))]


def test_strict_sort_writes_ordered_distinct_records(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE})
    dst = str(tmp_path / "out")
    jobs.flow_sort(spark, src, dst)
    got = [r.value for r in read_numbered_lines(spark, dst).orderBy("pos").collect()]
    assert got == [
        "15000000005\t400\t600\t1000",
        "13600000001\t100\t200\t300",
        "13700000002\t200\t100\t300",
        "13600000001\t20\t30\t50",
        "13900000004\t4\t5\t9",
    ]


def test_strict_sort_fails_before_writing(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE, "d2/b.txt": BAD_FILE})
    dst = str(tmp_path / "out")
    with pytest.raises(jobs.InvalidLineError) as err:
        jobs.flow_sort(spark, src, dst)
    assert "bad_up_flow" in str(err.value) or "too_few_fields" in str(err.value)
    assert not os.path.exists(dst)
    assert sorted(os.listdir(tmp_path)) == ["landing"]


def test_jobs_refuse_an_existing_output(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE})
    dst = tmp_path / "out"
    dst.mkdir()
    for run in (
        lambda: jobs.flow_sort(spark, src, str(dst)),
        lambda: jobs.area_sort(spark, src, str(dst)),
        lambda: jobs.flow_count(spark, src, str(dst)),
    ):
        with pytest.raises(FileExistsError):
            run()


def test_keep_all_writes_every_valid_line(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE, "d2/b.txt": BAD_FILE})
    dst = str(tmp_path / "out")
    jobs.flow_sort(spark, src, dst, ties="keep_all", on_error="drop")
    got = [r.value for r in read_numbered_lines(spark, dst).orderBy("pos").collect()]
    assert len(got) == 7
    assert got[1] == got[2] == "13600000001\t100\t200\t300"


def test_quarantine_job_is_restartable_and_final(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE, "d2/b.txt": BAD_FILE})
    dst = str(tmp_path / "out")
    jobs.stage_quarantine_sort(spark, src, dst)  # a run stopped before its commit
    assert jobs.committed_attempt(spark, dst) is None
    records, quarantine = jobs.quarantine_sort(spark, src, dst)
    lines = [r.value for r in read_numbered_lines(spark, records).orderBy("pos").collect()]
    assert lines[0] == "15000000005\t400\t600\t1000"
    rejected = {(r.src_path, r.line_offset, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {
        ("/d2/b.txt", 0, "bad_up_flow"),
        ("/d2/b.txt", 30, "bad_up_flow"),
        ("/d2/b.txt", 48, "too_few_fields"),
    }
    with pytest.raises(FileExistsError):
        jobs.quarantine_sort(spark, src, dst)
    assert jobs.committed_paths(spark, dst) == (records, quarantine)


def test_area_sort_writes_one_folder_per_non_empty_area(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE})
    dst = str(tmp_path / "out")
    jobs.area_sort(spark, src, dst)
    assert sorted(n for n in os.listdir(dst) if n.startswith("area=")) == ["area=0", "area=1", "area=3", "area=4"]
    back = read_numbered_lines(spark, dst, by=["area"]).orderBy("area", "pos").collect()
    assert [(r.area, r.pos) for r in back] == [(0, 1), (0, 2), (1, 1), (3, 1), (4, 1)]


def test_count_then_sort_chain(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE})
    jobs.flow_count_then_sort(spark, src, str(tmp_path / "totals"), str(tmp_path / "sorted"))
    got = [r.value for r in read_numbered_lines(spark, str(tmp_path / "sorted")).orderBy("pos").collect()]
    assert got == [
        "15000000005\t400\t600\t1000",
        "13600000001\t220\t430\t650",
        "13700000002\t200\t100\t300",
        "13900000004\t4\t5\t9",
    ]
    assert data_files(tmp_path / "totals")


def test_count_by_area_routes_each_phone_once(spark, tmp_path):
    src = landing(tmp_path, {"d1/a.txt": GOOD_FILE})
    dst = str(tmp_path / "out")
    out = jobs.flow_count_by_area(spark, src, dst)
    assert out.groupBy("phone").count().where("count > 1").count() == 0
    assert len([n for n in os.listdir(dst) if n.startswith("area=")]) <= 5


def test_impossible_produced_day_is_null(spark):
    from flowtally.plans.deliveries import produced_day

    paths = [("/l/dt=2026-02-30/e/f.txt",), ("/l/dt=2026-02-28/e/f.txt",), ("/l/f.txt",)]
    days = spark.createDataFrame(paths, "src_path string").select(produced_day().cast("string")).collect()
    assert [d[0] for d in days] == [None, "2026-02-28", None]
