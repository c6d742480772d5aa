"""Days are closed once and alike, however their made-up files are batched."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import DataFrame

from flowtally.streaming import days as D
from tests.test_streaming import deliver

START = int(dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc).timestamp())
HOUR = 3600
# Made-up usage files by hour of landing, counted from the start of the first day.
FILES = {
    8: {"dt=2026-10-01/a.txt": "136\t1\t1\n136\t1\t1\nbad\n"},
    9: {"dt=2026-10-01/a-resend.txt": "136\t100\t100\n", "dt=2026-10-01/b.txt": "137\t2\t2\n"},
    12: {"dt=2026-10-03/early.txt": "139\t1\t1\n"},
    24: {"dt=2026-10-01/midnight.txt": "138\t9\t9\n"},
    25: {"dt=2026-10-02/only-bad.txt": "bad\n", "no-day.txt": "150\t3\t3\n"},
    30: {"dt=2026-10-02/only-bad-resend.txt": "136\t7\t7\n"},
    31: {"dt=2026-10-02/c.txt": "136\t5\t5\n"},
    60: {"dt=2026-10-02/c-resend.txt": "136\t5\t5\n", "dt=2026-10-02/late.txt": "136\t6\t6\n"},
    61: {"dt=2026-10-03/d.txt": "136\t-8\t1\n+86136\t0\t0\n"},
}
DAYS = {("2026-10-01", 2, 3, 4, 4, 8), ("2026-10-02", 1, 1, 5, 5, 10), ("2026-10-03", 3, 3, -7, 2, -5)}
LATE = {("/dt=2026-10-01/midnight.txt", "138"), ("/no-day.txt", "150"), ("/dt=2026-10-02/late.txt", "136")}


@pytest.mark.parametrize("batches", ["all at once", "file by file", "stopped"])
def test_days_close_once_whatever_the_batches(spark, tmp_path, batches):
    landing, chk, out = (str(tmp_path / n) for n in ("landing", "chk", "out"))
    size = None if batches == "all at once" else 1
    steps = [list(FILES)] if batches == "all at once" else [list(FILES)[:5], list(FILES)[5:]]
    for hours in steps:
        for hour in hours:
            deliver(landing, FILES[hour], START + hour * HOUR)
        if batches == "stopped":
            query = D.day_close_stream(spark, landing, chk, out, max_files_per_trigger=size)
            time.sleep(3)
            query.stop()
        D.day_close_stream(spark, landing, chk, out, max_files_per_trigger=size).awaitTermination()
    early = {str(r.day) for r in D.closed_days(spark, out).collect()}
    assert early == {"2026-10-01", "2026-10-02"}
    for _ in range(2):
        D.close_remaining_days(spark, chk, out)
    rows = D.closed_days(spark, out).collect()
    assert {(str(r[0]), *r[1:]) for r in rows} == DAYS and len(rows) == len(DAYS)
    late = D.late_lines(spark, out).collect()
    assert {(r.src_path, r.phone) for r in late} == LATE and len(late) == len(LATE)


def test_days_are_worked_out_for_files_and_not_for_lines(spark):
    landed = dt.datetime(2026, 10, 1, 8)
    rows = [(name, landed) for name in ["/dt=2026-10-01/a.txt"] * 3 + ["/no-day.txt"] * 2]  # made-up files
    files = D.landed_files(spark.createDataFrame(rows, "src_path string, file_mtime timestamp_ntz"))
    assert sorted(files.collect()) == [("/dt=2026-10-01/a.txt", landed, dt.date(2026, 10, 1)), ("/no-day.txt", landed, None)]


def test_a_batch_of_files_is_not_cached_line_by_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("the lines of a batch are cached"))
    landing, chk, out = (str(tmp_path / n) for n in ("landing", "chk", "out"))
    deliver(landing, FILES[9] | {"empty.txt": ""}, START + 9 * HOUR)
    D.day_close_stream(spark, landing, chk, out).awaitTermination()
    D.close_remaining_days(spark, chk, out)
    assert [tuple(r)[1:] for r in D.closed_days(spark, out).collect()] == [(2, 2, 102, 102, 204)]


def test_sums_move_once_to_become_totals(spark):
    day = dt.date(2026, 10, 1)
    # made-up sums; the first batch was repeated
    rows = [("136", 1, 2, 3, day, 0), ("136", 1, 2, 3, day, 0), ("136", 1, 2, 3, day, 1), ("137", 4, 5, 6, day, 1)]
    totals = D.day_totals(spark.createDataFrame(rows, D.SUM_COLUMNS))
    assert totals.collect() == [(day, 2, 6, 9, 12)]
    plan = totals._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning(day#") == 2  # by day and phone, then by day
