"""Dealing documents out to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone, so there is
no table of shards to keep. With one more shard, each key either stays or
moves to the new one, and only the new shard's fair share moves.

The hash draws numbers from a generator started with the key. Each draw says
at how many shards the key moves next; the last such number within the given
one is its shard. Everything runs as built-in functions on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm.numbering import numbered
from dailyfacts.tables import load

SHARDS = 8
#: The generator: state * MULTIPLIER + 1, modulo 2**64, of which the upper 31 bits are the draw.
MULTIPLIER = 2862933555777941757


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key among ``shards`` ones; of a null key, that of key 0."""
    wrap, multiplier = (F.expr(f"{n}BD").cast("decimal(20,0)") for n in (1 << 64, MULTIPLIER))
    key = F.coalesce(key.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))

    def draw(state: Column, _: Column) -> Column:
        number = ((state["number"] * multiplier + 1) % wrap).cast("decimal(20,0)")
        leap = F.lit(float(1 << 31)) / (F.call_function("div", number, F.lit(1 << 33)) + 1)
        moved = F.struct(number.alias("number"), state["next"].alias("shard"), F.floor((state["next"] + 1) * leap).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.pmod(key, wrap).cast("decimal(20,0)").alias("number"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Every draw moves on by a shard at least. Two nested loops allow for that many, and finished ones cost nothing.
    side = math.isqrt(shards - 1) + 1
    turns = F.sequence(F.lit(1), F.lit(side))
    final = F.aggregate(turns, start, lambda outer, _: F.when(outer["next"] < shards, F.aggregate(turns, outer, draw)).otherwise(outer))
    return final["shard"].cast("int")


def with_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``, the shard of their key, and ``slot``, their gapless place in it from 0.

    Keys may be of any type that can be hashed; rows with equal keys share a
    shard, and so do all rows without a key. Slots follow the order in which
    rows are read, so that a shard of any size is numbered by many tasks. Older
    columns of these two names are replaced, all others are kept. An empty
    table stays empty.
    """
    others = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in others), F.lit(True).alias("a row"))
    dealt = rows.select(row.alias("row"), jump_hash(hashed(F.col(f"`{key}`")), shards).alias("shard"))
    return numbered(dealt, ["shard"]).select(*(F.col("row").getField(c).alias(c) for c in others), "shard", F.col("place").alias("slot"))


def hashed(key: Column) -> Column:
    """A key of any type as 64 evenly spread bits; a null key stays null."""
    return F.when(key.isNotNull(), F.xxhash64(key))


def write_shards(rows: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS) -> None:
    """Write ``rows`` as Parquet with one folder per shard; a large shard gets several files."""
    placed = rows.drop("shard").withColumn("shard", jump_hash(hashed(F.col(f"`{key}`")), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents out to eight shards by their doc_id.

    Per document: doc_id, size (UTF-8 bytes of the text, and one for its end),
    text_crc32, law ("key": doc_id and the number of shards decide), shard,
    slot, and grown_shard, its shard if there were one more. A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = with_shards(docs).withColumn("grown_shard", jump_hash(hashed(F.col("doc_id")), SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
