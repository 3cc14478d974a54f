"""Distributed numbering and running sums against plain Python on random data."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import insert_missing, number_rows, running_sum


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_number_rows_is_a_dense_rank_in_order(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(50), i) for i in range(3000)]  # many ties on the first column
    df = spark.createDataFrame(rows, "k int, id int").repartition(7)
    got = number_rows(df, [F.desc("k"), F.col("id")], "n", start=100).collect()
    expected = {r[1]: i + 101 for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert {r.id: r.n for r in got} == expected


@pytest.mark.parametrize("seed", [0, 1])
def test_running_sum_matches_cumulative_sum(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.randrange(-5, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos int, v int").repartition(5)
    got = {r.pos: r.total for r in running_sum(df, [F.col("pos")], "v", "total").collect()}
    total, expected = 0, {}
    for pos, v in rows:
        total += v
        expected[pos] = total
    assert got == expected


def test_insert_missing_never_updates(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    rows = spark.createDataFrame([(2, "changed"), (3, "c")], "id int, name string")
    assert sorted(tuple(r) for r in insert_missing(existing, rows, "id").collect()) == [(3, "c")]


def test_keys_and_sums_stay_gap_free_over_many_partitions_with_extra_columns(spark, scratch):
    rows = spark.range(1_000_000).select(
        F.xxhash64("id").alias("sort"), (F.col("id") % 7).alias("amount"), F.repeat(F.lit("x"), F.lit(20)).alias("extra")
    )
    numbered = number_rows(rows, [F.col("sort")], "key")
    numbered.write.parquet(f"{scratch}/numbered")
    keys = spark.read.parquet(f"{scratch}/numbered").agg(F.count_distinct("key"), F.min("key"), F.max("key")).first()
    assert tuple(keys) == (1_000_000, 1, 1_000_000)
    summed = running_sum(rows, [F.col("sort")], "amount", "so_far").agg(F.max("so_far")).first()[0]
    assert summed == rows.agg(F.sum("amount")).first()[0]
