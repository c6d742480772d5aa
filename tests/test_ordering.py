"""Report order, tie modes, parallel positions and top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowtally.operators.ordering import record_order, spread_ties, top_n, with_position
from flowtally.operators.records import collapse_ties, format_lines, with_total

# Made-up records for the test.
ROWS = {
    "a": ("13700000002", 200, 100),
    "b": ("13600000001", 100, 200),
    "c": ("13600000001", 100, 200),
    "d": ("15000000005", 400, 600),
    "e": ("13900000004", 4, 5),
    "f": ("13600000001", 20, 30),
}


def records(spark):
    return spark.createDataFrame(list(ROWS.values()), "phone string, up_flow long, down_flow long")


def names_in_order(rows):
    by_value = {}
    for k, v in ROWS.items():
        by_value.setdefault(v, k)
    return [by_value[(r.phone, r.up_flow, r.down_flow)] for r in rows]


def test_keep_all_order(spark):
    df = with_total(records(spark)).orderBy(*record_order())
    assert names_in_order(df.collect()) == ["d", "b", "b", "a", "f", "e"]


def test_distinct_order(spark):
    df = collapse_ties(with_total(records(spark)), "distinct").orderBy(*record_order())
    assert names_in_order(df.collect()) == ["d", "b", "a", "f", "e"]


def test_one_per_key_keeps_first_in_order(spark):
    df = collapse_ties(with_total(records(spark)), "one_per_key").orderBy(*record_order())
    assert names_in_order(df.collect()) == ["d", "b", "f", "e"]


def test_totals_sort_as_numbers(spark):
    totals = [r.total_flow for r in with_total(records(spark)).orderBy(*record_order()).collect()]
    assert totals == [1000, 300, 300, 300, 50, 9]


def test_with_position_over_many_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("string").alias("phone"),
        (F.col("id") % 13).alias("up_flow"),
        (F.col("id") % 7).alias("down_flow"),
    ).repartition(7)
    ordered = with_total(spread_ties(df))
    pos = with_position(ordered, [*record_order(), F.col("_tie").asc()])
    got = pos.orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    keys = [(-r.total_flow, r.phone, r.up_flow) for r in got]
    assert keys == sorted(keys)


def test_with_position_within_groups(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("int").alias("area"),
        F.col("id").cast("string").alias("phone"),
        F.col("id").alias("total_flow"),
        F.lit(0).cast("long").alias("up_flow"),
    )
    pos = with_position(df, [F.col("total_flow").desc(), F.col("phone").asc()], within=["area"])
    for area in range(3):
        rows = pos.where(F.col("area") == area).orderBy("pos").collect()
        assert [r.pos for r in rows] == list(range(1, 1001))
        assert [r.total_flow for r in rows] == sorted((r.total_flow for r in rows), reverse=True)


def test_top_n(spark):
    got = top_n(with_total(records(spark)), 3, record_order()).orderBy("pos").collect()
    assert [r.pos for r in got] == [1, 2, 3]
    assert names_in_order(got) == ["d", "b", "b"]


def test_format_lines_plain_decimal(spark):
    df = spark.createDataFrame([(" 0136 ", -5, 7)], "phone string, up_flow long, down_flow long")
    assert format_lines(with_total(df)).first().value == " 0136 \t-5\t7\t2"


def test_format_lines_rejects_nulls(spark):
    df = spark.createDataFrame([("x", None, 7)], "phone string, up_flow long, down_flow long")
    try:
        format_lines(with_total(df)).count()
    except Exception as exc:
        assert "null field" in str(exc)
    else:
        raise AssertionError("a null field was formatted")


def test_total_overflow_fails(spark):
    df = spark.createDataFrame([("x", 2**62, 2**62)], "phone string, up_flow long, down_flow long")
    try:
        with_total(df).collect()
    except Exception as exc:
        assert "overflow" in str(exc).lower()
    else:
        raise AssertionError("an overflowing total did not fail")
