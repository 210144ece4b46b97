"""Shards against the published loop of the jump hash; manifests against a tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dailyfacts.llm import manifest
from dailyfacts.llm.numbering import numbered
from dailyfacts.llm.sharding import MULTIPLIER, jump_hash, with_shards, write_shards


def _jump(key, shards):
    key, shard, following = key % 2**64, -1, 0
    while following < shards:
        shard = following
        key = (key * MULTIPLIER + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000])
def test_jump_hash(spark, shards):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(n * 0x1E3779B97F4A7 for n in range(300))]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", jump_hash(F.col("k"), shards).alias("s")).collect()
    assert all(r.s == _jump(r.k, shards) for r in found)


def test_shards_of_odd_rows(spark):
    rows = [(n % 50 if n % 3 else None, f"text {n}", "old", n) for n in range(400)] + [(7, None, None, 9)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, `_part` int")
    found = with_shards(docs, "doc_id", 5).toPandas()
    assert sorted(found.columns) == ["_part", "doc_id", "shard", "slot", "text"] and len(found) == len(rows)
    assert found.groupby(found.doc_id.fillna(-1)).shard.nunique().eq(1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert with_shards(docs.where("false")).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, scratch):
    keys = spark.range(2000).select(F.xxhash64("id").alias("k"))
    moved = keys.select(jump_hash(F.col("k"), 7).alias("old"), jump_hash(F.col("k"), 8).alias("new")).where("old <> new").collect()
    assert {r.new for r in moved} == {7} and 150 < len(moved) < 350
    write_shards(spark.range(100).withColumnRenamed("id", "doc_id"), f"{scratch}/shards", shards=3)
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == 3


def test_numbers_of_ordered_rows(spark):
    rows = [("a", n * 7 % 100) for n in range(100)] + [("b", None), ("b", 1), ("b", 1)]
    found = numbered(spark.createDataFrame(rows, "g string, v int").repartition(5), ["g"], ["v"]).collect()
    assert sorted((r.v, r.place, r.of) for r in found if r.g == "a") == [(n, n, 100) for n in range(100)]
    assert sorted((r.v or 0, r.place, r.of) for r in found if r.g == "b") == [(0, 0, 3), (1, 1, 3), (1, 2, 3)]


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][n : n + 2]) for n in range(0, len(levels[-1]), 2)])
    return levels


def test_manifest_and_proofs(spark):
    # 2,500 rows need two tables of records; the others are a lone leaf, a nameless partition and repeated rows.
    rows = [("big", n) for n in range(2500)] + [("lone", 5), (None, 1), (None, None), ("twice", 3), ("twice", 3), ("twice", 4)]
    docs = spark.createDataFrame(rows, "part string, id long").withColumn("leaf", manifest.row_digest(F.col("part"), F.col("id")))
    leaf = {(p, i): _h(*("-" if v is None else f"{len(str(v))}:{v}" for v in (p, i))) for p, i in rows}
    trees = [_levels([leaf[r] for r in sorted((r for r in rows if r[0] == p), key=lambda r: -1 if r[1] is None else r[1])]) for p in (None, "big", "lone", "twice")]
    top = _levels([t[-1][0] for t in trees])

    built = manifest.build(docs, "part", "id")
    assert built.root == top[-1][0]
    proofs = manifest.prove(built, built.leaves)
    found = proofs.select("row.*", "place", "digest", "subroot", "path", manifest.folded(F.col("digest"), F.col("path")).alias("root"), manifest.folded(F.lit("other"), F.col("path")).alias("wrong")).collect()
    assert len(found) == len(rows)
    for r in found:
        tree = [None, "big", "lone", "twice"].index(r.part)
        steps = [(level, r.place >> n) for n, level in enumerate(trees[tree][:-1])] + [(level, tree >> n) for n, level in enumerate(top[:-1])]
        beside = [level[at ^ 1] if at ^ 1 < len(level) else "" for level, at in steps]
        assert [s.left + s.right for s in r.path] == beside
        assert r.digest == r.leaf == leaf[r.part, r.id] and r.root == built.root != r.wrong and r.subroot == trees[tree][-1][0]

    some = manifest.prove(built, built.leaves.where("row.id = 2047")).collect()
    assert len(some) == 1 and some[0].digest == leaf["big", 2047]


def test_manifest_of_no_rows(spark):
    built = manifest.build(spark.createDataFrame([], "part string, id long, leaf string"), "part", "id")
    assert built.root == _h() and manifest.prove(built, built.leaves).count() == 0
