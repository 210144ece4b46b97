"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits.

Two fingerprints at most ``r`` bits apart meet half-way: some value lies within
``r / 2`` bits of both. So each fingerprint is sent to every value that near,
and those that arrive at the same value are candidates. Over all 64 bits that
takes 2,081 values for r = 4. Instead each half of the fingerprint is treated
alone: of two linked fingerprints one half differs in at most ``r / 2`` bits, so
33 values per half are enough, and each candidate pair is checked in full. Where
so many fingerprints meet that their pairs would multiply, all 64 bits are used
after all: whatever meets there is linked for certain, and a link to the
smallest of them replaces all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.components import components
from dailyfacts.llm.storage import stored
from dailyfacts.tables import load

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints at one place whose pairs are still compared one by one. A fingerprint is at 66 places of its
#: halves: at about this many, its pairs there get more than the 2,081 values around all of it.
PAIRED = 64
_AT_ONCE = 1 << 16


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and the signed 64-bit ``fingerprint`` of every row of ``docs`` (doc_id, text).

    Each bit is the majority of that bit in the XXH64 hashes of all runs of
    ``shingle`` words in lower case; a tie gives 0. A text with fewer words is
    hashed whole, one without words, or null, has fingerprint 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long"
    )


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    lower = bytes(ta.LOWER)
    for batch in ta.portions(batches, "text"):
        values = np.zeros(batch.num_rows, np.uint64)
        data, offsets = ta.text_bytes(batch["text"])
        for row in range(batch.num_rows):
            words = data[offsets[row] : offsets[row + 1]].tobytes().translate(lower).split()
            if words:
                values[row] = _fingerprint(words, shingle)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])


def _fingerprint(words: list[bytes], shingle: int) -> int:
    text = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = [0, *(end[:-1] + 1).tolist()]
    end = end[min(shingle, len(words)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(end), _AT_ONCE):
        found = [digest(text[a:b], SEED) for a, b in zip(start[at:], end[at : at + _AT_ONCE])]
        bits = np.unpackbits(np.array(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(end), bitorder="little").view("<u8")[0])


def _ball(value: Column, bits: int, radius: int) -> Column:
    """All values at most ``radius`` (1 or 2) of the low ``bits`` bits away, in an array."""
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))
    places = F.sequence(F.lit(0), F.lit(bits - 1))
    flipped = F.transform(places, lambda i: value.bitwiseXOR(one(i)))
    if radius == 2:
        later = F.transform(places, lambda i: F.transform(F.slice(places, i + 2, bits), lambda j: value.bitwiseXOR(one(i).bitwiseOR(one(j)))))
        flipped = F.concat(flipped, F.flatten(later))
    return F.concat(F.array(value), flipped)


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct longs in column ``fingerprint`` that differ in at most ``max_bits`` bits.

    Whatever is linked directly or through others in truth is so in the result;
    crowded places get links to one common neighbour instead of all pairs.
    ``max_bits`` is 4 at most. Spark sizes a table by its files, not by the many
    places that each fingerprint is expanded to, so every join here asks for a
    merge: else those places would be sent through the driver.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    half = lambda k: F.shiftrightunsigned("fingerprint", 32) if k else F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    radius = (max_bits // 2 + 1) // 2
    around = lambda k: F.transform(_ball(half(k), 32, 1) if radius else F.array(half(k)), lambda v: v * 2 + k)
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = values.repartition(tasks, "fingerprint").select("fingerprint", F.explode(F.concat(around(0), around(1))).alias("place"))
    met = places.groupBy("place").count().where("count > 1")
    met = stored(places.join(met.hint("merge"), "place"), "simhash-places")
    few = met.where(F.col("count") <= PAIRED)
    pairs = few.select("place", F.col("fingerprint").alias("a")).join(few.select("place", F.col("fingerprint").alias("b")).hint("merge"), "place")
    links = pairs.where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")
    crowd = met.where(F.col("count") > PAIRED).select("fingerprint").distinct().repartition(tasks, "fingerprint")
    spread = crowd.select("fingerprint", F.explode(_ball(F.col("fingerprint"), 64, max_bits // 2) if max_bits > 1 else F.array("fingerprint")).alias("place"))
    centre = spread.groupBy("place").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = spread.join(centre.hint("merge"), "place").select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    return links.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (long), component_id (smallest doc_id reachable).

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; equal fingerprints are handled once. Rows with a null doc_id keep their
    fingerprint, and take their group's id if another member has one.
    """
    found = stored(fingerprints(docs, shingle), "simhash")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = stored(distinct.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "simhash-groups")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = grouped.join(named.hint("merge"), "component").select("fingerprint", "component_id")
    return found.join(grouped.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(load(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates only the document with the smallest id; documents without an id stay."""
    found = near_duplicates(docs)
    copies = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)
