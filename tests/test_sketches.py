"""Bounded-memory estimates against exact answers on built rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtally.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def skewed_keys(spark, n=20000):
    # made-up keys: one holds 40% of rows, one 5%, one 1.2%, the rest spread over 2,000 keys
    df = spark.range(n).select(
        F.when(F.col("id") % 100 < 40, F.lit("hot"))
        .when(F.col("id") % 100 < 45, F.lit("warm"))
        .when(F.col("id") % 1000 < 462, F.lit("mild"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 2000).cast("string")))
        .alias("key")
    )
    return df.repartition(6)


@pytest.mark.parametrize("counters", [50, 500])
def test_heavy_hitters_guarantees(spark, counters):
    df = skewed_keys(spark)
    exact = Counter(r.key for r in df.collect())
    n = sum(exact.values())
    got = {r.key: r.est_rows for r in heavy_hitters(df, "key", one_in=100, counters=counters).collect()}
    slack = n / (counters + 1)
    for key, c in exact.items():
        if c * 100 >= n:
            assert key in got
    for key, est in got.items():
        assert exact[key] - slack <= est <= exact[key]
        assert exact[key] >= n / 100 - slack


def test_approx_distinct_within_bounds(spark):
    df = spark.range(50000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7919).alias("k"))
    got = {r.g: r.n for r in approx_distinct(df, "k", ["g"], "n").collect()}
    for g in range(3):
        exact = len({i % 7919 for i in range(g, 50000, 3)})
        assert abs(got[g] - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark):
    values = [(i * 7919) % 10007 for i in range(10007)]
    df = spark.createDataFrame([(0, v) for v in values], "g int, v long")
    row = approx_quantiles(df, "v", ["g"], {"p50": 0.5, "p99": 0.99}, count_name="n").first()
    ordered = sorted(values)
    assert row.n == len(values)
    for q, col in ((0.5, "p50"), (0.99, "p99")):
        rank = ordered.index(row[col]) + 1
        assert abs(rank - math.ceil(q * len(values))) <= 0.01 * len(values)
