import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dailyfacts.operators.ranking import approx_rank, rank_whole_groups, rank_within


def brute_force(rows, by_key=0, value=1):
    """Ranks by definition: a = 1 + larger values in the group, b = values greater or equal."""
    out = []
    for r in rows:
        if r[value] is None:
            out.append((None, None, None))
            continue
        group = [x[value] for x in rows if x[by_key] == r[by_key] and x[value] is not None]
        a = 1 + sum(v > r[value] for v in group)
        b = sum(v >= r[value] for v in group)
        dense = 1 + len({v for v in group if v > r[value]})
        out.append(((a + b) // 2, a, dense))
    return out


def ranked(spark, rows, **kw):
    df = spark.createDataFrame(rows, "g string, v long, id int")
    res = rank_within(df, ["g"], "v", methods=("average", "min", "dense"), **kw)
    got = {r["id"]: (r["rank_average"], r["rank_min"], r["rank_dense"]) for r in res.collect()}
    return [got[r[2]] for r in rows]


def test_truncated_average_ties(spark):
    values = [90, 70, 70, 70, 50, 50, 10, 5, 5, 5, 5]
    rows = [("d", v, i) for i, v in enumerate(values)]
    got = [r[0] for r in ranked(spark, rows)]
    assert got == [1, 3, 3, 3, 5, 5, 7, 9, 9, 9, 9]


def test_methods_and_nulls(spark):
    rows = [("d", 90, 0), ("d", 70, 1), ("d", 70, 2), ("d", 70, 3), ("d", 50, 4), ("d", None, 5), ("e", 1, 6)]
    got = ranked(spark, rows)
    assert [g[0] for g in got] == [1, 3, 3, 3, 5, None, 1]
    assert [g[1] for g in got] == [1, 2, 2, 2, 5, None, 1]
    assert [g[2] for g in got] == [1, 2, 2, 2, 3, None, 1]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_matches_brute_force_with_many_buckets(spark, bits):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = rnd.choice(["hot", "hot", "hot", "a", "b"])
        v = None if rnd.random() < 0.03 else rnd.choice([rnd.randint(0, 40), rnd.randint(0, 10**6), 7])
        rows.append((g, v, i))
    assert ranked(spark, rows, bucket_bits=bits) == brute_force(rows)


def test_null_group_key_is_a_group(spark):
    rows = [(None, 5, 0), (None, 3, 1), ("x", 3, 2)]
    assert [g[0] for g in ranked(spark, rows)] == [1, 2, 1]


def test_approx_rank_bound_and_order(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(5000):
        g = "big" if i < 4200 else "small"
        v = None if rnd.random() < 0.01 else (100 if rnd.random() < 0.3 else rnd.randint(0, 100000))
        rows.append((g, v, i))
    df = spark.createDataFrame(rows, "g string, v long, id int")
    got = {r["id"]: r["approx_rank"] for r in approx_rank(df, ["g"], "v").collect()}
    exact = brute_force(rows)
    for g in ("big", "small"):
        members = [(r, e[0]) for r, e in zip(rows, exact) if r[0] == g]
        n = sum(1 for r, _ in members if r[1] is not None)
        tolerance = max(1, -(-n * 5 // 1000))
        for r, e in members:
            if r[1] is None:
                assert got[r[2]] is None
            else:
                assert abs(got[r[2]] - e) <= tolerance
        present = sorted((r[1], got[r[2]]) for r, _ in members if r[1] is not None)
        for (v1, r1), (v2, r2) in zip(present, present[1:]):
            if v2 > v1:
                assert r2 <= r1


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [("d", v % 37, v) for v in range(300)]
    df = spark.createDataFrame(rows, "g string, v long, id int")
    a = sorted(rank_within(df.repartition(1), ["g"], "v").select("id", "rank_average").collect())
    b = sorted(rank_within(df.repartition(13), ["g"], "v").select("id", "rank_average").collect())
    assert a == b


@pytest.mark.parametrize("tasks", [1, 20])
def test_ranks_of_rows_dealt_out_in_order(spark, tasks):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(30)]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v long, id int")
    dealt = rank_within(df, ["g"], "v", methods=("average", "min"), tasks=tasks)
    assert dealt.orderBy("id").collect() == rank_within(df, ["g"], "v", methods=("average", "min")).orderBy("id").collect()
    held = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.min(F.struct("g", "v")).alias("first"), F.max(F.struct("g", "v")).alias("last"))
    bounds = held.select("first", "last", F.lead("first").over(Window.orderBy("task")).alias("next"))
    assert bounds.where("last >= next").count() == 0


def test_whole_groups_are_ranked_alike(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b"]), rng.choice([None, *range(30)]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v long, id int")
    found = rank_whole_groups(df, "g", "v", "rank_average", tasks=20)
    assert found.orderBy("id").collect() == rank_within(df, ["g"], "v").orderBy("id").collect()


def test_many_rows_keep_their_tasks_in_a_session_with_many_partitions(spark):
    df = spark.range(2000).selectExpr("'a' AS g", "id AS v")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        dealt = rank_within(df, ["g"], "v", tasks=20)
        assert dealt.select(F.spark_partition_id()).distinct().count() == 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
