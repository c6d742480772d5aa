"""Alerts name the line that reaches the limit, however the made-up files are batched."""

from __future__ import annotations

import datetime as dt

import pytest

from flowtally.streaming import quota
from tests.test_day_close import HOUR, START
from tests.test_streaming import deliver

# Made-up usage files in order of landing; the numbers are no real ones.
FILES = [
    {"dt=2026-10-01/z.txt": "13600000001\t40\t0\nbad\n13700000002\t99\t0\n"},
    {"dt=2026-10-02/a.txt": "+8613600000001\t30\t0\n13700000002\t-50\t0\n13700000002\t50\t0\n"},
    {"dt=2026-10-02/a-resend.txt": "13600000001\t500\t0\n"},
    {"dt=2026-10-03/b.txt": "013600000001\t20\t10\n13600000001\t5\t5\n13700000002\t0\t1\n"},
    {"dt=2026-11-01/c.txt": "13600000001\t60\t0\n13600000001\t-60\t0\n13600000001\t99\t0\n", "no-day.txt": "13600000001\t900\t0\n"},
    {"dt=2026-10-04/d.txt": "13600000001\t-500\t0\n13600000001\t900\t0\nodd\t9223372036854775807\t-9223372036854775807\n"},
    {"dt=2026-11-02/e.txt": f"13600000001\t1\t0\n13600000001\t{2**63 - 1}\t{2**63 - 1}\n"},
]
ALERTS = {
    ("13600000001", "2026-10-01", "/dt=2026-10-03/b.txt", 0, 100),
    ("13700000002", "2026-10-01", "/dt=2026-10-03/b.txt", 35, 100),
    ("13600000001", "2026-11-01", "/dt=2026-11-02/e.txt", 0, 100),
}


def run(spark, files, tmp_path, size, restart):
    landing, chk, out = (str(tmp_path / n) for n in ("landing", "chk", "out"))
    for i, step in enumerate(files):
        deliver(landing, step, START + i * HOUR)
        if restart or i == len(files) - 1:
            quota.quota_alert_stream(spark, landing, chk, out, 100, max_files_per_trigger=size).awaitTermination()
    return quota.quota_alerts(spark, out).collect()


@pytest.mark.parametrize(("size", "restart", "whole"), [(None, False, 24), (1, False, 3), (1, True, 24)])
def test_each_alert_comes_once_whatever_the_batches(spark, tmp_path, monkeypatch, size, restart, whole):
    monkeypatch.setattr(quota, "FULL_EVERY", whole)
    rows = run(spark, FILES, tmp_path, size, restart)
    assert sorted((r[0], str(r[1]), *r[2:]) for r in rows) == sorted(ALERTS)


def test_sums_outside_64_bits_before_the_alert_fail(spark, tmp_path):
    files = [{"dt=2026-10-01/a.txt": f"13600000001\t{-(2**63)}\t-1\n"}]
    with pytest.raises(Exception, match="outside 64 bits"):
        run(spark, files, tmp_path, None, False)


def test_lines_are_put_in_order_only_where_the_limit_may_be_reached(spark):
    month, landed = dt.date(2026, 10, 1), dt.datetime(2026, 10, 2)
    # made-up traffic of one subscriber in three files
    rows = [("1", month, name, landed, flow) for name, flow in [("a", 60), ("b", 70), ("b", -20), ("c", 500)]]
    lines = spark.createDataFrame(rows, "number string, month date, src_path string, file_mtime timestamp_ntz, flow long")
    lines = lines.withColumn("flow", lines.flow.cast("decimal(21,0)"))
    earlier = spark.createDataFrame([], "number string, month date, before decimal(38,0), reached boolean")
    files = quota._file_sums(lines, earlier, 100).where("may").collect()
    assert [(f.src_path, f.before) for f in files] == [("b", 60)]
