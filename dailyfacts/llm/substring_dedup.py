"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

All documents together are the reference. Its index holds, for each text, the
stretches around sampled word runs (the least hash of each ``window``), so two
equal windows always lie in stretches with the same sample. Where a whole
stretch stands in an earlier document, all its windows do. Only where a match
begins or ends do stretches differ though their sample is the same; there each
window is looked up by itself. Every document is then parsed greedily into
factors, each one as long a copy as goes on at one place of the reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyfacts.llm import textarrays as ta
from dailyfacts.llm.codebook import spread
from dailyfacts.llm.storage import pack, stored, unpack
from dailyfacts.tables import load

WINDOW = 50
#: Words in a sampled run; the least of ``window - SAMPLE + 1`` runs is the sample of a window.
SAMPLE = 12

_STRETCH = "sample long, stretch long, doc_id long, start int, count int"


def _stretches(words: ta.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of successive windows with the same sample: sample place, first window, number of windows."""
    runs = ta.hash_runs(hashes, SAMPLE)
    least = ta.least_places(runs, window - SAMPLE + 1)
    start = np.flatnonzero(ta.starts_within(words.first, window)[: len(least)])
    least = least[start]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)][: len(start)])
    return runs[least[new]], start[new], np.diff(np.r_[new, len(start)]), least[new]


def _index(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in ta.portions(batches, "text"):
        words = ta.split_words(batch["text"])
        hashes, doc = ta.hash_words(words), np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        sample, start, count, place = _stretches(words, hashes, window)
        shape = (place - start).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)
        stretch = ta.mixed(ta.hash_stretches(hashes, start, start + count + window - 1) ^ ta.mixed(shape))
        own = doc[start]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(sample.view(np.int64)),
                pa.array(stretch.view(np.int64)),
                batch["doc_id"].take(pa.array(own)),
                pa.array(start - words.first[own], pa.int32()),
                pa.array(count, pa.int32()),
            ],
            ["sample", "stretch", "doc_id", "start", "count"],
        )


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hash of each window named by the column ``open`` (start, count)."""
    for batch in ta.portions(batches, "text"):
        words = ta.split_words(batch["text"])
        runs = ta.hash_runs(ta.hash_words(words), window)
        lists = batch["open"]
        doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        start, count = (lists.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
        at, own = spread(start + words.first[doc], count), np.repeat(doc, count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs[at].view(np.int64)), batch["doc_id"].take(pa.array(own)), pa.array(at - words.first[own], pa.int32())], ["stretch", "doc_id", "start"]
        )


def find_copies(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) repeat ``window`` or more words of a document with a smaller id.

    Returns doc_id and ``copies``, an array of (start, count, source_id,
    source_start): ``count`` successive windows from word ``start`` on stand in
    document ``source_id`` from word ``source_start`` on, the first such place of
    all. Documents without copies have no row. Words are runs of anything but
    ASCII white space. Rows with a null id or text take no part. A doc_id stands
    for one text; repeated rows of it change nothing.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    index = stored(docs.mapInArrow(lambda b: _index(b, window), _STRETCH), "stretches")
    place = F.struct("doc_id", "start")
    shared = index.groupBy("sample").agg(
        F.min(place).alias("source"), F.max("doc_id").alias("last"), (F.min("stretch") == F.max("stretch")).alias("alike")
    )
    shared = stored(shared.where("source.doc_id < last").drop("last"), "shared-samples")  # before the join, so that a common one can be split
    shared = stored(index.join(shared, "sample"), "shared-stretches")
    alike, others = shared.where("alike"), shared.where("not alike").drop("source")
    first = others.groupBy("sample", "stretch").agg(F.min(place).alias("source"))
    others = stored(others.join(first, ["sample", "stretch"]), "other-stretches")
    copied = alike.union(others.select(alike.columns)).where("source.doc_id < doc_id")

    single = others.where("source.doc_id = doc_id").groupBy("doc_id").agg(F.collect_set(F.struct("start", "count")).alias("open"))
    single = stored(single, "open-stretches")
    windows = docs.join(single, "doc_id").mapInArrow(lambda b: _windows(b, window), "stretch long, doc_id long, start int")
    windows = stored(windows, "windows")
    first = windows.groupBy("stretch").agg(F.min(place).alias("source"), F.max("doc_id").alias("last")).where("source.doc_id < last")
    first = stored(first, "shared-windows")
    found = windows.join(first, "stretch").where("source.doc_id < doc_id").withColumn("count", F.lit(1))

    columns = ["doc_id", "start", "count", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start")]
    found = copied.select(columns).union(found.select(columns))
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "count", "source_id", "source_start")).alias("copies"))


def factors(copies: list[tuple[int, int, int, int]], window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """Greedy factors (start, words, source_id, source_start) of one text from its copies, in their order.

    A factor goes on as long as the next window stands one word further in the same source.
    """
    found: list[list[int]] = []
    for start, count, source, at in sorted(copies):
        if found and found[-1][2] == source and start - found[-1][0] == at - found[-1][3] and start <= found[-1][0] + found[-1][1] - window + 1:
            found[-1][1] = max(found[-1][1], start + count + window - 1 - found[-1][0])
        else:
            found.append([start, count + window - 1, source, at])
    return [tuple(f) for f in found]


def remove_copies(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words inside copies from earlier documents, and three columns on what was removed.

    ``text`` loses each removed word and the white space after it; a text without
    copies stays as it is, null included. ``n_words`` counts the words there were,
    ``n_removed`` those removed, and ``factors`` lists the copied passages as
    (start, words, source_id, source_start).
    """
    found = stored(find_copies(docs, window), "copies")
    joined = docs.join(found, "doc_id", "left")
    at, names = docs.columns.index("text"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.portions(batches, "text"):
            words = ta.split_words(batch["text"])
            texts, removed, parsed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64), []
            _, offsets = ta.text_bytes(batch["text"])
            for row, copies in enumerate(batch["copies"].to_pylist()):
                parsed.append(factors([tuple(c.values()) for c in copies or ()], window))
                if copies:
                    first, size = words.first[row], words.first[row + 1] - words.first[row]
                    gone = np.zeros(size + 1, np.int64)
                    for start, length, _, _ in parsed[-1]:
                        gone[start] += 1
                        gone[start + length] -= 1
                    gone = np.flatnonzero(np.cumsum(gone)[:-1])
                    removed[row] = len(gone)
                    ends = np.r_[words.start[first + 1 : first + size], offsets[row + 1]]
                    keep = np.zeros(offsets[row + 1] - offsets[row] + 1, np.int64)
                    np.add.at(keep, words.start[first + gone] - offsets[row], 1)
                    np.add.at(keep, ends[gone] - offsets[row], -1)
                    data = words.data[offsets[row] : offsets[row + 1]]
                    texts[row] = data[np.cumsum(keep)[:-1] == 0].tobytes().decode()
            columns = [*batch.columns[: len(names)], pa.array(np.diff(words.first), pa.int64()), pa.array(removed), pa.array([[dict(zip(("start", "words", "source_id", "source_start"), f)) for f in p] for p in parsed], _FACTORS)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed", "factors"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.select(*names, "copies").mapInArrow(cut, f"{kind}, n_words long, n_removed long, factors array<struct<start: int, words: int, source_id: long, source_start: int>>")


_FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())]))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of the words that stay."""
    found = remove_copies(load(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.btrim(words, F.lit(" ")), 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that earlier ones have; those of which nothing is left go."""
    found = remove_copies(pack(docs))
    return unpack(found.where("n_removed = 0 or n_removed < n_words"), docs.columns)
