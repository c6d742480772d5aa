"""The command-line entry runs the jobs on a made-up landing folder."""

from __future__ import annotations

from flowtally.__main__ import main
from flowtally.sources.text import read_numbered_lines


def test_cli_sort_and_strict_failure(spark, tmp_path):
    src = tmp_path / "in" / "dt=1"
    src.mkdir(parents=True)
    # made-up usage lines for the test
    (src / "a.txt").write_text("13600000001\t1\t2\n13700000002\t5\t5\n")
    assert main(["sort", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    got = [r.value for r in read_numbered_lines(spark, str(tmp_path / "out")).orderBy("pos").collect()]
    assert got == ["13700000002\t5\t5\t10", "13600000001\t1\t2\t3"]
    (src / "b.txt").write_text("not a record\n")
    assert main(["sort", str(tmp_path / "in"), str(tmp_path / "out2")]) == 2
    assert not (tmp_path / "out2").exists()
