"""Run a flowtally job from the command line, e.g. with spark-submit:

    spark-submit --py-files flowtally.zip -m flowtally sort <input> <output>

Jobs: ``sort`` (strict, fails on an invalid line), ``sort-lenient``,
``sort-all`` (keep repeats), ``sort-single-file``, ``quarantine-sort``
(restartable), ``area-sort``, ``count``, ``count-by-area`` and
``count-sort <input> <intermediate> <output>``. The input is a file, folder
or glob of usage text files; outputs must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from flowtally.plans import jobs

JOBS = {
    "sort": lambda s, a: jobs.flow_sort(s, a.input, a.output),
    "sort-lenient": lambda s, a: jobs.flow_sort(s, a.input, a.output, on_error="drop"),
    "sort-all": lambda s, a: jobs.flow_sort(s, a.input, a.output, ties="keep_all", on_error="drop"),
    "sort-single-file": lambda s, a: jobs.flow_sort(s, a.input, a.output, on_error="drop", single_file=True),
    "quarantine-sort": lambda s, a: jobs.quarantine_sort(s, a.input, a.output),
    "area-sort": lambda s, a: jobs.area_sort(s, a.input, a.output),
    "count": lambda s, a: jobs.flow_count(s, a.input, a.output),
    "count-by-area": lambda s, a: jobs.flow_count_by_area(s, a.input, a.output),
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and return the exit status (2 when a
    strict job met an invalid line)."""
    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in JOBS:
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    chain = sub.add_parser("count-sort")
    chain.add_argument("input")
    chain.add_argument("intermediate")
    chain.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flowtally-{args.job}").getOrCreate()
    try:
        if args.job == "count-sort":
            jobs.flow_count_then_sort(spark, args.input, args.intermediate, args.output)
        else:
            JOBS[args.job](spark, args)
    except jobs.InvalidLineError as exc:
        print(f"flowtally: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
