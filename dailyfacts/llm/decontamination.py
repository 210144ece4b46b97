"""Find passages of benchmark items in training texts by winnowed word-run fingerprints.

Of every ``w`` successive runs of ``k`` words the one with the smallest hash is
kept as a fingerprint, on both sides. A stretch of ``k + w - 1`` shared words
then always shares a fingerprint, so only places with a matching fingerprint
are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.tables import load

WINDOW = 10
GRAM = 5
#: Benchmark text compared at a time; a larger benchmark is compared in several passes.
BLOCK_BYTES = 16 << 20


class _Windows(NamedTuple):
    """The item windows of one length: their fingerprints, hashes, and the items that hold each one."""

    length: int
    gram: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, the words that lie in a window of some benchmark item, and those items.

    ``docs`` has doc_id and text, ``items`` item_id and text. Words are runs of
    digits, letters and non-ASCII characters, without regard to ASCII case. A
    window is ``window`` successive words of an item; an item with fewer words is
    one window, an item without words has none. Returns doc_id, n_words, hit_words
    (positions of the words in some occurrence of a window, ascending) and items
    (ids as text, distinct). Null text has no words. Items without an id mark
    words but aren't listed. Repeated rows count as they stand.
    """
    found, indexes = docs.select("doc_id", "text"), list(_indexes(items, window))
    for k, index in enumerate(indexes, 1):
        text = k < len(indexes)
        kind = "doc_id long, n_words long, hit_words array<int>, items array<string>" + ", text string" * text
        found = found.mapInArrow(lambda batches, index=index, text=text: _hits(batches, index.value, text), kind)
    return found


def drop_overlapping(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item, with all their columns unchanged."""
    for index in _indexes(items, window):
        docs = docs.mapInArrow(lambda batches, index=index: _clean(batches, index.value), docs.schema)
    return docs


def _indexes(items: DataFrame, window: int) -> Iterator[Broadcast]:
    """The benchmark's windows, as many items at a time as BLOCK_BYTES allows."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = items.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    for k in range(blocks):
        yield items.sparkSession.sparkContext.broadcast(_index(items.where(F.col("block") == k).toArrow(), window))


def _index(items: pa.Table, window: int) -> tuple[list[_Windows], np.ndarray]:
    """Windows by length, and the item ids that they point to."""
    texts = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    words = ta.split_words(texts, ta.NOT_ALPHANUMERIC, lower=True)
    hashes, counts = ta.hash_words(words), np.diff(words.first)
    found = []
    for length in sorted({int(min(n, window)) for n in counts if n}):
        gram = min(GRAM, length) if length == window else length
        own = (counts == length) if length < window else counts >= length
        rows = np.repeat(np.arange(len(counts)), counts)
        runs = ta.hash_runs(hashes, length)
        good = ta.starts_within(words.first, length)[: len(runs)] & own[rows[: len(runs)]]
        runs, row = runs[good], rows[: len(runs)][good]
        grams = ta.hash_runs(hashes, gram)
        kept = ta.least_in_windows(grams, length - gram + 1) & own[rows[: len(grams)]]
        pairs = np.unique(np.stack([runs, row.astype(np.uint64)], 1), axis=0)
        keys, first = np.unique(pairs[:, 0], return_index=True)
        found.append(_Windows(length, gram, np.unique(grams[kept]), keys, np.r_[first, len(pairs)], pairs[:, 1].astype(np.int64)))
    return found, np.array(items["item_id"].to_pylist(), object)


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _compare(texts: pa.Array, by_length: list[_Windows]) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words, the text of each word, which words are hit, and pairs of text and item row."""
    words = ta.split_words(texts, ta.NOT_ALPHANUMERIC, lower=True)
    hashes, doc = ta.hash_words(words), np.repeat(np.arange(len(texts)), np.diff(words.first))
    cover = np.zeros(len(hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for own in by_length:
        grams = ta.hash_runs(hashes, own.gram)
        spare = own.length - own.gram
        kept = np.flatnonzero(ta.least_in_windows(grams, spare + 1))
        kept = kept[_find(own.fingerprints, grams[kept]) >= 0]
        runs = ta.hash_runs(hashes, own.length)
        start = np.unique(kept[:, None] - np.arange(spare + 1))
        start = start[(start >= 0) & (start < len(runs))]
        start = start[ta.starts_within(words.first, own.length)[start]]
        at = _find(own.hashes, runs[start])
        start, at = start[at >= 0], at[at >= 0]
        np.add.at(cover, start, 1)
        np.add.at(cover, start + own.length, -1)
        both = np.unique(np.stack([doc[start], at], 1), axis=0)
        first, many = own.first_item[both[:, 1]], own.first_item[both[:, 1] + 1] - own.first_item[both[:, 1]]
        member = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        pairs.append(np.stack([np.repeat(both[:, 0], many), own.items[member]], 1))
    return words, doc, np.flatnonzero(np.cumsum(cover)[:-1] > 0), np.unique(np.concatenate(pairs), axis=0)


def _clean(batches: Iterator[pa.RecordBatch], index: tuple[list[_Windows], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in ta.portions(batches, "text"):
        _, doc, hit, _ = _compare(batch["text"], index[0])
        clean = np.ones(batch.num_rows, bool)
        clean[doc[hit]] = False
        yield batch.filter(pa.array(clean))


def _hits(batches: Iterator[pa.RecordBatch], index: tuple[list[_Windows], np.ndarray], text: bool) -> Iterator[pa.RecordBatch]:
    """Each row's hits, with those that it brings from an earlier pass; its text too if another pass follows."""
    by_length, ids = index
    for batch in ta.portions(batches, "text"):
        words, doc, hit, pairs = _compare(batch["text"], by_length)
        named: list[set[str]] = [set() for _ in range(batch.num_rows)]
        if "hit_words" in batch.schema.names:
            earlier = batch["hit_words"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(earlier.offsets.to_numpy()))
            hit = np.union1d(hit, words.first[row] + earlier.flatten().to_numpy())
            named = [set(x) for x in batch["items"].to_pylist()]
        for row, item in pairs:
            if ids[item] is not None:
                named[row].add(ids[item])
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(np.diff(words.first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, words.first), pa.int32()), pa.array(hit - words.first[doc[hit]], pa.int32())),
                pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                *([batch["text"]] if text else []),
            ],
            ["doc_id", "n_words", "hit_words", "items", *(["text"] if text else [])],
        )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, with a digest of the items' ids."""
    found = find_overlaps(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents without any benchmark passage, unchanged."""
    return drop_overlapping(docs, load(spark, sf_dir, "benchmark"))
