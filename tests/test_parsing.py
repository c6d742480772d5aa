"""Line parsing: tokens, strict integers, reasons, strict and lenient modes."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from flowtally.operators.parsing import (
    cast_longs,
    first_invalid_line,
    label_lines,
    parse_flows,
    reject_lines,
    split_fields,
    validate_flows,
)

# Made-up lines for the test: phones and volumes are invented.
GOOD = [
    ("136\t10\t20", ("136", 10, 20)),
    ("\t136\t\t10\t20\t", ("136", 10, 20)),
    ("136\t\t20\t30", ("136", 20, 30)),
    ("136\t10\t20\t999\tx", ("136", 10, 20)),
    ("0136\t+10\t-020", ("0136", 10, -20)),
    (' a"b \t1\t2', (' a"b ', 1, 2)),
    ("136\t9223372036854775807\t-9223372036854775808", ("136", 9223372036854775807, -9223372036854775808)),
    ("１３６\t0\t-0", ("１３６", 0, 0)),
]
BAD = [
    ("", "too_few_fields"),
    ("136\t10", "too_few_fields"),
    ("136 10 20", "too_few_fields"),
    ("\t\t\t", "too_few_fields"),
    ("phone\tup\tdown", "bad_up_flow"),
    ("136\t1.0\t2", "bad_up_flow"),
    ("136\t3e3\t2", "bad_up_flow"),
    ("136\t 1\t2", "bad_up_flow"),
    ("136\t１２\t2", "bad_up_flow"),
    ("136\t9223372036854775808\t2", "bad_up_flow"),
    ("136\t1\t2 ", "bad_down_flow"),
    ("136\t1\t5 KB", "bad_down_flow"),
    ("136\t1\tNULL", "bad_down_flow"),
    ("136\t1\t-", "bad_down_flow"),
    ("136\t1\t-9223372036854775809", "bad_down_flow"),
]


def lines_df(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_offset long, value string")


def test_good_lines_parse(spark):
    df = lines_df(spark, [v for v, _ in GOOD])
    got = parse_flows(df, on_error="fail", keep=["line_offset"]).orderBy("line_offset").collect()
    assert [(r.phone, r.up_flow, r.down_flow) for r in got] == [rec for _, rec in GOOD]


def test_bad_lines_get_their_reason(spark):
    df = lines_df(spark, [v for v, _ in BAD])
    got = reject_lines(df, keep=["line_offset"]).orderBy("line_offset").collect()
    assert [r.reason for r in got] == [reason for _, reason in BAD]


def test_label_lines_agrees_with_rejects(spark):
    df = lines_df(spark, [v for v, _ in GOOD + BAD])
    labelled = {r.line_offset: r.reason for r in label_lines(df).collect()}
    rejects = {r.line_offset: r.reason for r in reject_lines(df, keep=["line_offset"]).collect()}
    assert {k: v for k, v in labelled.items() if v is not None} == rejects
    assert sum(v is None for v in labelled.values()) == len(GOOD)


@pytest.mark.parametrize("line,reason", BAD)
def test_strict_mode_raises_even_when_counting(spark, line, reason):
    df = lines_df(spark, ["136\t1\t2", line])
    with pytest.raises(Exception) as err:
        parse_flows(df, on_error="fail").count()
    assert reason in str(err.value)


def test_lenient_mode_drops_invalid_lines(spark):
    df = lines_df(spark, [v for v, _ in GOOD + BAD])
    assert parse_flows(df, on_error="drop").count() == len(GOOD)


def test_validate_splits_every_line_once(spark):
    df = lines_df(spark, [v for v, _ in GOOD + BAD])
    valid, rejects = validate_flows(df, keep=["line_offset"])
    ids = [r.line_offset for r in valid.collect()] + [r.line_offset for r in rejects.collect()]
    assert sorted(ids) == list(range(len(GOOD) + len(BAD)))


def test_first_invalid_line(spark):
    assert first_invalid_line(lines_df(spark, [v for v, _ in GOOD])) is None
    assert first_invalid_line(lines_df(spark, ["136\t1\t2", "x"])).startswith("too_few_fields")


def test_split_fields_drops_empty_pieces(spark):
    df = lines_df(spark, ["\t a \t\tb\t", "", "x"])
    got = split_fields(df).orderBy("line_offset").collect()
    assert [r.fields for r in got] == [[" a ", "b"], [], ["x"]]
    assert [r.n_fields for r in got] == [2, 0, 1]


def test_cast_longs_converts_each_field_on_its_own(spark):
    df = lines_df(spark, ["p\t12", "p\tx\t+7", "p\t007\t1.5", "p"])
    got = [(r.up_flow, r.down_flow) for r in cast_longs(df).orderBy("line_offset").collect()]
    assert got == [(12, None), (None, 7), (7, None), (None, None)]


def test_unknown_error_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        parse_flows(lines_df(spark, ["a\t1\t2"]), on_error="skip")


def test_missing_line_column_is_an_analysis_error(spark):
    with pytest.raises(AnalysisException):
        parse_flows(lines_df(spark, ["a\t1\t2"]), line="text").count()
