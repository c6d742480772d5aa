"""Area routing: fixed map, dictionary table, partition placement."""

from __future__ import annotations

import pytest

from flowtally.operators.areas import assign_area, join_dictionary, partition_by_area, with_prefix

# Made-up routing keys for the test.
KEYS = [
    ("13600000001", 0),
    ("13700000002", 1),
    ("138", 2),
    ("139abc", 3),
    ("13500000000", 4),
    ("+8613600000001", 4),
    (" 136", 4),
    ("１３６00000000", 4),
    ("0136", 4),
]


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "phone string")


def test_fixed_map(spark):
    got = dict((r.phone, r.area) for r in assign_area(keys_df(spark, [k for k, _ in KEYS])).collect())
    assert got == dict(KEYS)


@pytest.mark.parametrize("key", ["13", "", None])
def test_short_or_null_key_fails(spark, key):
    with pytest.raises(Exception) as err:
        assign_area(keys_df(spark, ["13600000001", key])).count()
    assert "shorter than 3" in str(err.value)


def test_short_key_default_mode_goes_to_default_area(spark):
    got = assign_area(keys_df(spark, ["13"]), on_short="default").first()
    assert got.area == 4


def test_prefix_counts_code_points(spark):
    got = with_prefix(keys_df(spark, ["１３６00", "+8613"])).collect()
    assert sorted(r.prefix for r in got) == ["+86", "１３６"]


def test_dictionary_join_never_multiplies_rows(spark):
    # made-up dictionary: a repeated row, a trailing-space prefix, a two-character prefix
    table = spark.createDataFrame(
        [("136", 7, "River"), ("136", 7, "River"), ("137 ", 1, None), ("13", 9, "X"), ("138", 2, None)],
        "prefix string, area int, area_name string",
    )
    df = keys_df(spark, ["13600000001", "13700000002", "13800000003", "13900000004"])
    got = {r.phone: (r.prefix, r.area, r.area_name, r.matched) for r in join_dictionary(df, table).collect()}
    assert got == {
        "13600000001": ("136", 7, "River", True),
        "13700000002": ("137", None, None, False),
        "13800000003": ("138", 2, None, True),
        "13900000004": ("139", None, None, False),
    }


def test_dictionary_with_conflicting_rows_fails(spark):
    table = spark.createDataFrame([("136", 1, "A"), ("136", 2, "B")], "prefix string, area int, area_name string")
    with pytest.raises(Exception) as err:
        join_dictionary(keys_df(spark, ["13600000001"]), table).count()
    assert "maps a key twice" in str(err.value)


def test_partition_by_area_places_each_area_in_its_partition(spark):
    df = partition_by_area(assign_area(keys_df(spark, [k for k, _ in KEYS] * 3)))
    assert df.rdd.getNumPartitions() == 5
    from pyspark.sql import functions as F

    placed = df.select("area", F.spark_partition_id().alias("pid")).distinct().collect()
    assert all(r.area == r.pid for r in placed)
