"""Streaming jobs over a small made-up landing folder, with restarts."""

from __future__ import annotations

import os

import pytest

from flowtally.streaming import jobs as S

# Made-up usage files for the test, delivered in two steps.
FIRST = {
    "dt=1/a.txt": "13600000001\t1\t2\n13700000002\t10\t20\nbad line\n",
    "dt=1/b.txt": "13600000001\t1\t2\n",
}
SECOND = {
    "dt=2/c.txt": "13600000001\t5\t5\n15000000005\t3\t4\n136\tx\t1\n",
    "dt=1/b-resend.txt": "13600000001\t1\t2\n",
}


def deliver(root, files, mtime):
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (mtime, mtime))


def run_twice(tmp_path, start):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    deliver(landing, FIRST, 1_700_000_000)
    start(landing).awaitTermination()
    deliver(landing, SECOND, 1_700_000_100)
    start(landing).awaitTermination()
    start(landing).awaitTermination()  # nothing new: nothing changes


@pytest.fixture()
def paths(tmp_path):
    return str(tmp_path / "chk"), str(tmp_path / "out")


def test_phone_totals_count_each_file_once(spark, tmp_path, paths):
    chk, out = paths
    run_twice(tmp_path, lambda landing: S.phone_totals_stream(spark, landing, chk, out))
    got = {r.phone: (r.n_lines, r.up_flow, r.down_flow, r.total_flow) for r in S.latest_rows(spark, out, ["phone"]).collect()}
    assert got == {
        "13600000001": (4, 8, 11, 19),
        "13700000002": (1, 10, 20, 30),
        "15000000005": (1, 3, 4, 7),
    }


def test_record_counts_stream(spark, tmp_path, paths):
    chk, out = paths
    run_twice(tmp_path, lambda landing: S.record_counts_stream(spark, landing, chk, out))
    row = S.latest_rows(spark, out, []).first()
    assert (row.input_rows, row.rejected_rows, row.valid_rows) == (8, 2, 6)


def test_quarantine_stream_lands_each_line_once(spark, tmp_path):
    chk, rec, quar = (str(tmp_path / n) for n in ("chk", "records", "quarantine"))

    def start(landing):
        q1, q2 = S.quarantine_stream(spark, landing, chk, rec, quar)
        q1.awaitTermination()
        return q2

    run_twice(tmp_path, start)
    rejected = sorted((r.src_path, r.line_offset, r.reason) for r in spark.read.parquet(quar).collect())
    a_offset = FIRST["dt=1/a.txt"].index("bad line")
    c_offset = SECOND["dt=2/c.txt"].index("136\tx")
    assert rejected == [("/dt=1/a.txt", a_offset, "too_few_fields"), ("/dt=2/c.txt", c_offset, "bad_up_flow")]
    assert spark.read.parquet(rec).count() == 6


def test_distinct_records_stream_drops_repeats(spark, tmp_path, paths):
    chk, out = paths
    run_twice(tmp_path, lambda landing: S.distinct_records_stream(spark, landing, chk, out))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [
        ("13600000001", 1, 2, 3),
        ("13600000001", 5, 5, 10),
        ("13700000002", 10, 20, 30),
        ("15000000005", 3, 4, 7),
    ]


def test_compaction_keeps_the_newest_rows(spark, tmp_path, paths):
    chk, out = paths
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    deliver(landing, FIRST, 1_700_000_000)
    deliver(landing, {"only.txt": "15900000009\t1\t1\n"}, 1_699_999_000)
    S.phone_totals_stream(spark, landing, chk, out, max_files_per_trigger=1).awaitTermination()  # several batches
    folder = S.compact_changelog(spark, out, ["phone"])
    assert os.path.basename(os.path.dirname(folder)) == "_compacted"
    deliver(landing, SECOND, 1_700_000_100)
    S.phone_totals_stream(spark, landing, chk, out).awaitTermination()
    got = {r.phone: (r.n_lines, r.total_flow) for r in S.latest_rows(spark, out, ["phone"]).collect()}
    assert got == {"13600000001": (4, 19), "13700000002": (1, 30), "15000000005": (1, 7), "15900000009": (1, 2)}
    S.compact_changelog(spark, out, ["phone"])
    again = {r.phone: (r.n_lines, r.total_flow) for r in S.latest_rows(spark, out, ["phone"]).collect()}
    assert again == got


def test_a_file_much_older_than_the_newest_counts(spark, tmp_path, paths):
    chk, out = paths
    landing = str(tmp_path / "landing")
    deliver(landing, {"new.txt": "136\t1\t2\n"}, 1_700_000_000)
    S.phone_totals_stream(spark, landing, chk, out).awaitTermination()
    deliver(landing, {"old.txt": "136\t1\t2\n"}, 1_700_000_000 - 30 * 86_400)
    S.phone_totals_stream(spark, landing, chk, out).awaitTermination()
    assert [r.n_lines for r in S.latest_rows(spark, out, ["phone"]).collect()] == [2]


def test_lines_without_places_are_read_by_spark_alone(spark, tmp_path, paths):
    chk, out = paths
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up lines with a byte-order mark and all three endings
    (landing / "a.txt").write_bytes(b"\xef\xbb\xbf136\t1\t2\r\n136\t1\t2\r137\t1\t1\n136\t1\t2")
    assert "MapInArrow" not in S.landing_values(spark, str(landing))._jdf.queryExecution().analyzed().toString()
    S.phone_totals_stream(spark, str(landing), chk, out).awaitTermination()
    got = {r.phone: r.n_lines for r in S.latest_rows(spark, out, ["phone"]).collect()}
    assert got == {"136": 3, "137": 1}


def test_many_landed_files_are_looked_up_in_few_tasks(spark, tmp_path):
    landing = str(tmp_path / "landing")
    deliver(landing, {f"dt=1/{i}.txt": "13600000001\t1\t2\n" for i in range(90)}, 1_700_000_000)  # made up
    query = S.area_totals_stream(spark, landing, str(tmp_path / "chk"), str(tmp_path / "out"))
    query.awaitTermination()
    assert [r.n_lines for r in S.latest_rows(spark, str(tmp_path / "out"), ["area"]).collect()] == [90]
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
